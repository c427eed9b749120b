"""The hand-checked transcript: taxonomy, TEI file, vertical file, and both routes to it."""

from __future__ import annotations

import os
import xml.etree.ElementTree as ET

from mundart.operators import taxonomy as tx
from mundart.plans import export as ex
from mundart.session import fresh_dir
from mundart.operators import vertical as vt
from tests.golden import EXPECTED_TAXONOMY, EXPECTED_TEI, EXPECTED_VERTICAL, golden_corpus


def canonical(el: ET.Element):
    """Element as (tag, attributes, text, children), whitespace between elements ignored."""
    text = (el.text or "")
    if len(el):
        text = text.strip()
    return (el.tag, tuple(sorted(el.attrib.items())), text, tuple(canonical(c) for c in el))


def test_taxonomy_paths_ids_and_vocabulary(spark):
    c = golden_corpus(spark)
    got = [(list(r.path), r.xml_id, r.name, r.label) for r in c.occurrences.orderBy("path").collect()]
    assert got == EXPECTED_TAXONOMY
    assert {r.tag_key for r in c.vocabulary.collect()} == {"mod", "peri", "nah", "laut"}
    missing = tx.missing_children(c.resolved_edges, c.reached_entries, c.catalog).collect()
    assert [(r.parent_id, r.child_id) for r in missing] == [(1, 77)]


def test_rejected_tags(spark):
    c = golden_corpus(spark)
    got = {(r.scope, r.owner_id, r.tag_name) for r in c.rejected_tags.collect()}
    assert got == {("token", 102, "Fremd"), ("tokenset", 11, "Fremd")}


def test_tei_transcript_matches_hand_derived_tree(spark):
    c = golden_corpus(spark)
    out = fresh_dir(spark, "golden-tei")
    rows = ex.export_tei_transcripts(c, out, speaker_file="people.xml").collect()
    assert [(r.file_id, r.n_utterances, r.n_nodes, r.n_features, r.n_times) for r in rows] == [
        ("transcript_7.xml", 3, 9, 3, 5)]
    with open(os.path.join(out, "transcript_7.xml"), "rb") as f:
        written = ET.fromstring(f.read())
    assert canonical(written) == canonical(ET.fromstring(EXPECTED_TEI))


def test_long_transcripts_are_written_in_pieces_with_equal_bytes(spark):
    c = golden_corpus(spark)
    whole, pieces = fresh_dir(spark, "whole"), fresh_dir(spark, "pieces")
    expected = ex.export_tei_transcripts(c, whole).collect()
    assert ex.export_tei_transcripts(c, pieces, piece_tokens=2).collect() == expected
    with open(os.path.join(whole, "transcript_7.xml"), "rb") as a, open(os.path.join(pieces, "transcript_7.xml"), "rb") as b:
        assert a.read() == b.read()


def test_vertical_from_tables_is_byte_exact(spark):
    c = golden_corpus(spark)
    path = os.path.join(fresh_dir(spark, "golden-vert"), ex.VERTICAL_FILE)
    ex.export_vertical(c, path)
    with open(path, encoding="utf-8") as f:
        assert f.read() == EXPECTED_VERTICAL
    assert os.listdir(os.path.dirname(path)) == [ex.VERTICAL_FILE]


def test_vertical_through_tei_equals_direct_route(spark):
    c = golden_corpus(spark)
    tei_dir = fresh_dir(spark, "golden-route")
    ex.export_personography(c, tei_dir)
    ex.export_tei_transcripts(c, tei_dir)
    conv = ex.TeiToVertical(spark, tei_dir, os.path.join(tei_dir, ex.SPEAKER_FILE))
    lines = [r.line for r in conv.lines().orderBy(*vt.LINE_ORDER).collect()]
    assert "\n".join(lines) + "\n" == EXPECTED_VERTICAL
    assert conv.errors.count() == 0
