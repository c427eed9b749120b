"""Exports of the hand-checked transcript that are read back, resumed or compared."""

from __future__ import annotations

import os
from mundart.operators import validation
from mundart.plans import export as ex
from mundart.plans import jobs
from mundart.session import fresh_dir
from tests.golden import golden_corpus


def content(path):
    with open(path, "rb") as f:
        return f.read()


def replace(path, data):
    with open(path, "wb") as f:
        f.write(data)


def test_outdated_files_are_reported_and_left_alone(spark):
    corpus = golden_corpus(spark)
    out = fresh_dir(spark, "tei")
    ex.export_tei_transcripts(corpus, out)
    path = os.path.join(out, "transcript_7.xml")
    fresh = content(path)

    def report():
        return {r.file_id: r.status for r in ex.report_outdated_tei(corpus, out).collect()}

    assert report() == {"transcript_7.xml": "current"}
    # Changes made for the test: another word, a cut file, a file of a transcript that the tables lack.
    replace(path, fresh.replace(b"</w>", b"x</w>", 1))
    replace(os.path.join(out, "transcript_8.xml"), fresh)
    assert report() == {"transcript_7.xml": "outdated", "transcript_8.xml": "orphaned"}
    replace(path, fresh[:-20])
    assert report()["transcript_7.xml"] == "damaged"
    assert content(path) == fresh[:-20]
    os.rename(path, os.path.join(out, "transcript_7.xml.old"))
    assert report()["transcript_7.xml"] == "missing"


def test_broken_references_are_counted(spark):
    tables = dict(golden_corpus(spark).tables)
    before = {(r.table_name, r.rule): r.n_rows for r in validation.rule_counts(validation.broken_rows(tables)).collect()}
    tables["set_members"] = tables["set_members"].unionByName(tables["set_members"].limit(1)).unionByName(
        spark.createDataFrame([(1, -99)], "tokenset_id long, token_id long"))
    after = {(r.table_name, r.rule): r.n_rows for r in validation.rule_counts(validation.broken_rows(tables)).collect()}
    assert {k: after[k] - before[k] for k in before if after[k] != before[k]} == {
        ("set_members", "repeated_row"): 1, ("set_members", "unknown_token"): 1}


def test_files_are_placed_by_name(spark, sf0001):
    rows = jobs.corpus_order(spark, sf0001).orderBy("file_no").collect()
    assert [r.file_id for r in rows] == sorted(r.file_id for r in rows)
    assert rows[0].first_line == 1
    assert all(b.first_line == a.first_line + a.n_lines for a, b in zip(rows, rows[1:]))
