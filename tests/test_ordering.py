"""Positions and runs within groups, split across many range partitions.

One group holds most rows, so its rows are cut across partitions and every
slice needs the carry from the slices before it. The expected values come
from a plain sequential numbering in pandas.
"""

from __future__ import annotations

import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from mundart.operators.ordering import sequence_within


def rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    out = []
    rid = 0
    sizes = {7: 3000, 1: 5, 2: 1, 3: 40, 9: 200}
    for group, size in sizes.items():
        for _ in range(size):
            rid += 1
            # Null values and long runs of one value, as speaker ids have them.
            value = rng.choice([None, 1, 1, 1, 2, 3])
            out.append((rid, group, rng.randint(0, 50), value))
    rng.shuffle(out)
    return out


def expected(data: list[tuple]) -> dict[int, tuple[int, int]]:
    df = pd.DataFrame(data, columns=["id", "grp", "t", "v"]).sort_values(["grp", "t", "id"])
    result = {}
    for _, part in df.groupby("grp", sort=False):
        previous, run = object(), -1
        for pos, (rid, value) in enumerate(zip(part["id"], part["v"])):
            value = None if pd.isna(value) else int(value)
            if pos == 0 or value != previous:
                run += 1
            previous = value
            result[int(rid)] = (pos, run)
    return result


@pytest.mark.parametrize("partitions", [1, 3, 16, 40])
def test_positions_and_runs_match_sequential_numbering(spark, partitions):
    data = rows(partitions)
    df = spark.createDataFrame(data, "id long, grp long, t long, v long")
    got = sequence_within(df, ["grp"], ["t", "id"], pos="pos", run="run", change_of="v", partitions=partitions)
    assert {r.id: (r.pos, r.run) for r in got.collect()} == expected(data)


def test_positions_are_dense_within_groups(spark):
    df = spark.createDataFrame(rows(5), "id long, grp long, t long, v long")
    got = sequence_within(df, ["grp"], ["t", "id"], pos="pos", partitions=16)
    stats = got.groupBy("grp").agg(F.count("*").alias("n"), F.min("pos").alias("lo"), F.max("pos").alias("hi"),
                                   F.count_distinct("pos").alias("d")).collect()
    assert all(r.lo == 0 and r.hi == r.n - 1 and r.d == r.n for r in stats)


@pytest.mark.parametrize("partitions", [1, 16])
def test_ranks_count_the_marked_rows_before(spark, partitions):
    data = rows(3)
    df = spark.createDataFrame(data, "id long, grp long, t long, v long").withColumn("marked", F.col("v") == 1)
    got = sequence_within(df, ["grp"], ["t", "id"], pos="pos", rank="rank", rank_of="marked", keep=["id"],
                          partitions=partitions)
    assert got.columns == ["id", "pos", "rank"]
    seen, want = Counter(), {}
    for rid, group, _, value in sorted(data, key=lambda r: (r[1], r[2], r[0])):
        want[rid] = seen[group]
        seen[group] += value == 1
    assert {r.id: r["rank"] for r in got.collect()} == want


def test_input_straight_from_a_shuffle(spark):
    # Rows arrive in a different order on every evaluation, so the range cut
    # must be taken once for both the slice totals and the rows.
    data = rows(11)
    df = spark.createDataFrame(data, "id long, grp long, t long, v long").repartition(5, "t")
    got = sequence_within(df, ["grp"], ["t", "id"], pos="pos", run="run", change_of="v", partitions=12)
    assert {r.id: (r.pos, r.run) for r in got.collect()} == expected(data)


def test_filter_transcripts_keeps_chosen_ids_once(spark, sf0001):
    from mundart.operators.transcripts import filter_transcripts
    from mundart.sources.tables import read_table
    tokens = read_table(spark, sf0001, "tokens")
    first = tokens.agg(F.min("transcript_id")).first()[0]
    # The chosen list repeats an id and names one that no token has.
    got = filter_transcripts(tokens, [first, first, -424242])
    assert got.count() == tokens.where(F.col("transcript_id") == first).count()
    assert got.select("transcript_id").distinct().collect()[0][0] == first
    assert filter_transcripts(tokens, []).count() == 0


def test_results_do_not_depend_on_partition_count(spark, sf0001):
    from mundart.plans import jobs
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([Counter(tuple(r) for r in job(spark, sf0001).collect())
                            for job in (jobs.who_said_what, jobs.feature_declarations)])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_empty_input_and_null_group(spark):
    empty = spark.createDataFrame([], "id long, grp long, t long, v long")
    assert sequence_within(empty, ["grp"], ["t", "id"], pos="pos", run="run", change_of="v").count() == 0
    # A null group key is a group of its own.
    data = [(1, None, 1, 5), (2, None, 2, 5), (3, None, 3, 6), (4, 1, 1, 5)]
    df = spark.createDataFrame(data, "id long, grp long, t long, v long")
    got = sequence_within(df, ["grp"], ["t", "id"], pos="pos", run="run", change_of="v", partitions=3)
    assert {r.id: (r.pos, r.run) for r in got.collect()} == {1: (0, 0), 2: (1, 0), 3: (2, 1), 4: (0, 0)}
