"""Tables that grow with the corpus are shuffled for their joins, however small their files look."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from mundart.corpus import Corpus
from mundart.operators import annotations, search, validation
from mundart.schemas import TABLES
from mundart.sinks.subtitles import subtitle_cues

TOKENS = [(i, 1, 1 + i % 2, i, i, "ja", None, None, "INTJ", None, "ja", None, None) for i in range(1, 9)]


@pytest.fixture(scope="module")
def corpus(spark):
    rows = {"tokens": TOKENS, "speech_events": [(i, i * 10, i * 10 + 5) for i in range(1, 9)],
            "annotations": [(1, 1, None), (2, None, 5)], "annotation_tags": [(1, 3, 1, 0), (2, 3, 1, 0)],
            "tokensets": [(5, None, None)], "set_members": [(5, 2), (5, 3)], "tags": [(3, "A", 0)],
            "tag_layers": [(1, "layer")]}
    return Corpus(spark, {n: spark.createDataFrame(rows.get(n, []), schema) for n, schema in TABLES.items()})


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# Broadcasts that remain: the carries of numbered slices, and the tags and layers.
@pytest.mark.parametrize("step, broadcasts, rows", [("timed", 0, 8), ("touched", 0, 1), ("members", 0, 2),
                                                    ("segmented", 1, 8), ("token_links", 2, 1)])
def test_growing_tables_are_never_broadcast(corpus, step, broadcasts, rows):
    df = getattr(corpus, step)
    assert plan(df).count("BroadcastHashJoin") == broadcasts
    assert df.count() == rows


@pytest.mark.parametrize("step", ["linked_sets", "definitions", "token_sets", "set_features", "annotation_refs",
                                  "feature_declarations", "annotation_columns", "anchored", "spans"])
def test_tables_derived_from_growing_ones_are_never_broadcast(corpus, step):
    """Only the carries of numbered slices, the tags, their layers and the vocabulary may be."""
    df = getattr(corpus, step, None) if step != "spans" else annotations.annotation_spans(
        annotations.tokenset_members(corpus.tokensets, corpus.set_members, corpus.tokens, corpus.positions),
        corpus.positions, corpus.set_features)
    df.collect()  # Spark decides on broadcasts while it runs
    keys = re.findall(r"BroadcastHashJoin \[([\w(]+)", plan(df))
    assert set(keys) <= {"_part", "cast(_part", "tag_id", "layer_id", "lower(tag_name"}


@pytest.mark.parametrize("step, joins", [("token_lines", 8), ("annotation_refs", 4), ("resolved_annotations", 6)])
def test_annotation_tables_are_planned_once(spark, corpus, step, joins):
    """Plans are held by the driver; repeating every annotation table down to its source takes 50 joins."""
    assert plan(getattr(Corpus(spark, corpus.tables), step)).count("Join ") <= joins


def test_a_new_vocabulary_replaces_the_features_written_before(spark, corpus):
    own = Corpus(spark, corpus.tables)
    features = {}
    for name in ("b", "a"):
        own.use_vocabulary(spark.createDataFrame([(name,)], "tag_key string"))
        features[name] = [r.feats for r in own.resolved_annotations.collect()]
    assert features["b"] == [] and features["a"] and set(features["a"]) == {"#A"}


def test_carries_are_broadcast_by_one_number(corpus):
    """More keys would reserve a whole memory page on the driver for a few rows."""
    keys = re.findall(r"BroadcastHashJoin \[([^\]]*)\]", plan(corpus.positions))
    assert len(keys) == 1 and "," not in keys[0]


def test_corpus_positions_number_the_tokens_once(corpus):
    """The tokens meet their events, then their positions; no second numbering is joined back."""
    files = corpus.tokens.select("transcript_id", F.lit("a").alias("file_id")).distinct()
    placed = search.corpus_positions(corpus.placed_token_lines, files, lines=corpus.line_positions)
    assert plan(placed.select("corpus_pos", "word")).count("SortMergeJoin") == 1
    assert sorted(r.corpus_pos for r in placed.collect()) == list(range(8))


def test_utterances_need_no_second_pass_over_the_tokens(corpus):
    assert "SortMergeJoin" not in plan(corpus.utterances)


def test_time_pointers_are_looked_up_without_doubling_the_tokens(corpus):
    assert "Generate" not in plan(corpus.anchor_times)
    rows = {(r.item, r.item_id): (r.start_ref, r.end_ref) for r in corpus.anchor_times.collect()}
    assert rows["token", 2] == rows["utterance", 1] == ("#TL_2", "#TL_3")


def test_subtitle_texts_are_put_together_once(corpus):
    cues = subtitle_cues(corpus.utterances.select("transcript_id", "utt_no", "start_us", F.col("end_us") + 10_000,
                                                  F.lit("A").alias("name"), F.lit("ja").alias("text"))
                         .toDF("transcript_id", "utt_no", "start_us", "end_us", "name", "text"))
    assert plan(cues.select("text", "start_ms")).count("Join [") == 1  # the carries of numbered slices
    assert sorted(r.cue_no for r in cues.collect()) == list(range(8))


def test_context_is_found_without_a_lookup_across_blocks_and_files(spark):
    words = spark.createDataFrame([(i, "a" if i < 7 else "b", str(i)) for i in range(12)],
                                  "corpus_pos long, file_id string, word string")
    found = search.with_context(words, F.lit(True), 2, block=3)
    assert "Join" not in plan(found)
    sides = {r.corpus_pos: (r.left, r.right) for r in found.collect()}
    assert len(sides) == 12 and sides[0] == ("", "1 2") and sides[6] == ("4 5", "") and sides[8] == ("7", "9 10")


def test_rows_without_a_reference_are_spread_over_the_tasks(spark):
    rows = spark.range(1000).select("id", F.lit(None).cast("long").alias("ref"))
    known = validation._known(rows, "ref", validation._keys(spark.range(2000), "id", "_k"), "_k")
    assert known.where("_k").count() == 0
    assert known.groupBy(F.spark_partition_id()).count().count() > 1
