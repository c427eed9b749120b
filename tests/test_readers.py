"""Readers and limits on small hand-written files and tables."""

from __future__ import annotations

import json
import os
import tracemalloc

import pytest
from pyspark.sql import functions as F

from mundart.functions.text import xml_text
from mundart.operators import summaries as sm
from mundart.operators import taxonomy as tx
from mundart.operators.speakers import with_speaker_labels
from mundart.schemas import TABLES
from mundart.session import forget_sizes, fresh_dir, sized_broadcast
from mundart.sources.catalog import read_tag_catalog
from mundart.sources.tables import as_microseconds, import_speech_events, key_ranges, read_table


def write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


# --- tag hierarchy -------------------------------------------------------------------------


def test_a_chain_of_130_entries_unfolds(spark):
    rows = [(i, i, f"t{i}", None, i, None, f"{{{i + 1}}}" if i < 129 else "{}") for i in range(130)]
    catalog = spark.createDataFrame(rows, TABLES["tag_catalog"])
    resolved = tx.resolve_children(tx.taxonomy_edges(catalog), catalog)
    paths = tx.unfold(spark, tx.taxonomy_roots(catalog), resolved)
    assert paths.agg(F.count("*"), F.max(F.size("path"))).first()[:] == (130, 130)


# --- line files ----------------------------------------------------------------------------


# --- tables and the tag catalog ------------------------------------------------------------


def test_a_table_without_a_column_is_refused(spark):
    folder = fresh_dir(spark, "tables")
    spark.createDataFrame([(1, "x")], "layer_id long, renamed string").write.parquet(f"{folder}/tag_layers.parquet")
    with pytest.raises(ValueError, match="layer_name"):
        read_table(spark, folder, "tag_layers")


def test_times_are_read_from_numbers_intervals_and_text(spark):
    rows = [("5", 5), ("00:00:01.5", 1_500_000), ("-01:00:00", -3_600_000_000), ("1 day 00:00:02", 86_402_000_000),
            ("2 days 10:00:00.000001", 208_800_000_001), ("soon", None), (None, None),
            ("-1 day, 23:59:59.99", -10_000)]
    df = spark.createDataFrame(rows, "value string, expected long")
    assert df.where(~as_microseconds(F.col("value")).eqNullSafe(F.col("expected"))).count() == 0
    spans = spark.sql("SELECT INTERVAL '1 02:03:04.5' DAY TO SECOND AS value")
    assert spans.select(as_microseconds(F.col("value"))).first()[0] == 93_784_500_000


def test_only_whole_catalog_lists_are_read(spark):
    folder = fresh_dir(spark, "catalog")
    good = json.dumps([{"tags": [{"tag_id": 4, "tag_abbrev": "a"}, {"tag_id": 5, "tag_name": "B"}]}])
    rows = read_tag_catalog(spark, write(f"{folder}/good.json", "\n\t " + good)).orderBy("catalog_pos").collect()
    assert [(r.catalog_pos, r.tag_id, r.tag_abbrev, r.tag_name) for r in rows] == [(0, 4, "a", None), (1, 5, None, "B")]
    for name, text in (("object.json", '{"tags": []}'), ("cut.json", good[:-9])):
        with pytest.raises(Exception, match="(?i)catalog|malformed|parse"):
            read_tag_catalog(spark, write(f"{folder}/{name}", text)).collect()


# --- TEI files -----------------------------------------------------------------------------

TRANSCRIPT = """<TEI><teiHeader><title>One</title></teiHeader>
<standOff><fs xml:id="f1"><f name="c"><fs feats="#old"/></f></fs><fs xml:id="f1"><f name="c"><fs feats="#new"/></f></fs></standOff>
<timeline><when xml:id="T1" absolute="0:01"/><when xml:id="T1" absolute="0:02"/></timeline>
<text><u who="#a" start="#T1"><w xml:id="t1" lemma="x">so</w><pause duration="2s"/></u><u/></text></TEI>"""


EVERY_KIND = """<TEI{0}><teiHeader><title/><title>Talk &amp; more</title></teiHeader>
<standOff><fs xml:id="a"><f name="x"><fs feats="#1"/></f><f name="y"/></fs><fs xml:id="b"><f/></fs><fs><f/></fs>
<fs xml:id="none"/></standOff><timeline><when xml:id="t" absolute="1"/><when xml:id="u"/></timeline>
<text><body><u who="#p" start="#t"><w xml:id="w1" lemma="l">a<b/>c</w><pc/><pause duration="2"/>
<incident><desc>laughs</desc></incident></u><u/></body></text></TEI>
"""


def test_characters_that_xml_cannot_hold_are_replaced(spark):
    text = spark.createDataFrame([("a\x0b<b\x01",)], "t string").select(xml_text(F.col("t"))).first()[0]
    assert text == "a�&lt;b�"


# --- overlaps and broadcast proofs ---------------------------------------------------------


def test_overlaps_match_all_pairs(spark):
    spans = [(t, u, s, 7 * u % 40, 7 * u % 40 + (u * 5 + t) % 23 - 2) for t in (1, 2)
             for u, s in enumerate([1, 2, None, 1, 3, None, 2, 2, 1, 3] * 3)] + [(1, 90, 1, None, 5), (1, 91, 2, 3, None)]
    df = spark.createDataFrame(spans, "transcript_id long, utt_no int, speaker_id long, start_us long, end_us long")
    expected = set()
    for t, a, sa, a0, a1 in spans:
        for t2, b, sb, b0, b1 in spans:
            if t == t2 and a < b and sa != sb and None not in (a0, a1, b0, b1) and a1 > a0 and b1 > b0:
                start, length = max(a0, b0), min(a1, b1) - max(a0, b0)
                if length > 0:
                    expected.add((t, a, b, sa, sb, start, length))
    rows = [tuple(r) for r in sm.speaker_overlaps(df, bucket_us=8).collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_one_damaged_end_time_overlaps_all_later_speech(spark):
    spans = [(1, u, u % 3, 40_000_000 * u, 40_000_000 * u + 50_000_000) for u in range(50)]
    spans[2] = (1, 2, 9, 80_000_000, 9_000_000_000_000_000_000)
    df = spark.createDataFrame(spans, "transcript_id long, utt_no int, speaker_id long, start_us long, end_us long")
    expected = {(a[1], b[1], min(a[4], b[4]) - max(a[3], b[3])) for a in spans for b in spans
                if a[1] < b[1] and a[2] != b[2] and max(a[3], b[3]) < min(a[4], b[4])}
    assert {(r.utt_a, r.utt_b, r.overlap_us) for r in sm.speaker_overlaps(df).collect()} == expected


def test_a_speaker_with_half_of_all_rows_is_spread_over_tasks(spark):
    rows = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 5 == 0, F.lit(None)).otherwise(
        F.col("id")).cast("long").alias("speaker_id")).repartition(6)
    profiles = spark.range(3000).select(F.col("id").alias("speaker_id"), F.lit("male").alias("sex"), F.lit("").alias("age"),
                                        F.concat(F.lit("Informant "), "id").alias("name"))
    few = with_speaker_labels(rows, profiles)
    many = with_speaker_labels(rows, profiles, limit=10, hot_rows=1000)
    assert sorted(map(str, few.select(*many.columns).collect())) == sorted(map(str, many.collect()))
    assert many.where("speaker_id = 7").select(F.spark_partition_id()).distinct().count() == 6


def test_ranges_of_ids_with_gaps_hold_every_row_once(spark):
    ids = [None, -5, 1, 1, 2, 3, 1_000_000, 1_000_001, 9_000_000_000]
    spark.createDataFrame([(i,) for i in ids], "token_id long").createOrReplaceTempView("gappy")
    for starts in ([], [-5], [-5, 2, 1_000_000], [1, 1, 3]):
        counts = [spark.sql(f"SELECT token_id FROM gappy WHERE {c}").count() for c in key_ranges("token_id", starts)]
        assert sum(counts) == len(ids) and len(counts) == max(1, len(set(starts)))
    spark.catalog.dropTempView("gappy")


def test_size_proofs_end_with_their_corpus(spark):
    folder = fresh_dir(spark, "grown") + "/t.parquet"
    spark.range(3).write.parquet(folder)

    def hinted():
        plan = sized_broadcast(spark.read.parquet(folder), limit=5)._jdf.queryExecution().logical().toString()
        return "broadcast" in plan.lower()
    assert hinted()
    spark.range(100).write.mode("append").parquet(folder)
    forget_sizes(spark)
    assert not hinted()


def test_event_times_are_read_from_text_and_from_intervals(spark):
    # Made-up times: the readable ones with their microseconds, then damaged ones.
    cases = [("0:00:01.500000", 1_500_000), ("-1 day, 23:59:59.990000", -10_000), ("2 days, 1:00:00", 176_400_000_000),
             (None, None), ("0", None), ("-1 day, 23", None), ("0:75:00", None), ("0:00:01\n", None), ("", None)]
    source = spark.createDataFrame([(i, t, t) for i, (t, _) in enumerate(cases)],
                                   "id long, start_time string, end_time string")
    got = import_speech_events(source).orderBy("event_id").collect()
    assert [tuple(r) for r in got] == [(i, us, us, t is not None and us is None) for i, (t, us) in enumerate(cases)]
    times = [us for _, us in cases[:4]]
    spans = spark.createDataFrame([(i, us) for i, us in enumerate(times)], "id long, us long").selectExpr(
        "id", "make_dt_interval(0, 0, 0, us / 1000000) AS start_time", "CAST(NULL AS INTERVAL DAY TO SECOND) AS end_time")
    assert [tuple(r) for r in import_speech_events(spans).orderBy("event_id").collect()] == [
        (i, us, None, False) for i, us in enumerate(times)]
    with pytest.raises(ValueError):
        import_speech_events(source.drop("end_time"))
