"""Positions in an order without gathering a whole group in one task.

A window partitioned by transcript sorts every row of a transcript in one
task, so one very large transcript would stall the job. Here the rows are
range-partitioned by (group, order) instead: Spark samples the full key, so
a large group is cut across many partitions of about equal size. Each
partition numbers its own slice of a group, and a carry table with at most
one row per partition (only the first group of a partition can continue
from earlier partitions) adds what came before. The same scheme gives whole
tables their global positions (``prefix_sums``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mundart.session import work_root


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    return int(partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sequence_within(df: DataFrame, by: Sequence[str], order: Sequence[str | Column], *, pos: str = "pos",
                    run: str | None = None, change_of: str | None = None, rank: str | None = None,
                    rank_of: str | None = None, keep: Sequence[str] | None = None,
                    partitions: int | None = None) -> DataFrame:
    """``+ pos``: the 0-based position of each row within its ``by`` group in ``order``.

    With ``change_of`` and ``run`` it also adds ``run``: the number of times
    ``change_of`` changed value (null equal to null) between the group's first
    row and this one, so consecutive rows with the same value share a run
    number counted from 0. With ``rank_of`` (a boolean column) and ``rank`` it
    adds ``rank``: how many earlier rows of the group have ``rank_of`` true.
    ``order`` must be total within a group. ``keep`` names the columns of
    ``df`` that the result needs; others are not written to the checkpoint.

    Plan: a range exchange on (by, order); a hash exchange on (range
    partition, group), whose keys each hold at most one range partition's
    rows, for the window; a checkpoint of the numbered slices; an aggregate
    of the slices; and a broadcast of the carry table, whose size is bounded
    by the number of partitions. It is joined by the partition number alone, as
    Spark reserves a whole memory page on the driver for a broadcast with
    several keys. The exchanges and the checkpoint move every
    row, so callers pass a narrow projection (keys and ids) and join the
    result back by a unique id.
    """
    n = _partition_count(df, partitions)
    keys = [F.col(c) for c in by] + [F.col(c) if isinstance(c, str) else c for c in order]
    parts = df.repartitionByRange(n, *keys).withColumn("_part", F.spark_partition_id())
    w = Window.partitionBy("_part", *by).orderBy(*order)
    cols = ["*", (F.row_number().over(w) - 1).alias("_lpos")]
    if run:
        cols.append(F.lag(change_of).over(w).alias("_prev"))
    local = parts.select(*cols)
    if run:
        flip = F.when((F.col("_lpos") > 0) & ~F.col(change_of).eqNullSafe(F.col("_prev")), 1)
        local = local.withColumn("_lrun", F.count(flip).over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("_prev")
    if rank:
        ranked = F.count(F.when(F.col(rank_of), 1)).over(w.rowsBetween(Window.unboundedPreceding, 0))
        local = local.withColumn("_lrank", ranked - F.when(F.col(rank_of), 1).otherwise(0))
    if keep is not None:
        needed = {*keep, *by, *([change_of] if run else []), *([rank_of] if rank else [])}
        local = local.drop(*[c for c in df.columns if c not in needed])
    # The range bounds come from a sample whose seed depends on the RDD, so two
    # evaluations could cut the rows differently. The numbered slices are
    # written once to the shared work folder; both the slice totals and the
    # final rows read that copy, and a lost executor never re-cuts them.
    work_root(df.sparkSession)
    local = local.checkpoint()

    # One row per slice (partition, group); slices of one group are numbered by partition.
    aggs = [F.count(F.lit(1)).alias("_n")]
    if run:
        aggs += [F.min_by(change_of, "_lpos").alias("_first"), F.max_by(change_of, "_lpos").alias("_last"),
                 F.max("_lrun").alias("_runs")]
    if rank:
        aggs.append(F.count(F.when(F.col(rank_of), 1)).alias("_ranked"))
    slices = local.groupBy("_part", *by).agg(*aggs)
    chain = Window.partitionBy(*by).orderBy("_part")
    before = chain.rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_k", F.row_number().over(chain) - 1)
    carry_cols = [F.sum("_n").over(before).alias("_cpos")]
    if run:
        boundary = (F.col("_k") > 0) & ~F.col("_first").eqNullSafe(F.lag("_last").over(chain))
        slices = slices.withColumn("_bc", boundary.cast("long"))
        carry_cols += ["_bc", F.sum(F.col("_runs") + F.col("_bc")).over(before).alias("_crun")]
    if rank:
        carry_cols.append(F.sum("_ranked").over(before).alias("_crank"))
    carry = (slices.select("_part", *[F.col(c).alias(f"_by_{c}") for c in by], "_k", *carry_cols)
             .where(F.col("_k") > 0).drop("_k").withColumnRenamed("_part", "_cpart"))
    # Only a partition's first group can have a slice in an earlier partition:
    # at most one carry row per partition. A null group is a group like any other.
    same = F.col("_cpart").isNotNull()
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    placed = local.join(F.broadcast(carry), F.col("_part") == F.col("_cpart"), "left")

    def carried(value: Column) -> Column:
        return F.coalesce(F.when(same, value), F.lit(0))
    added = {pos: F.col("_lpos") + carried(F.col("_cpos"))}
    if run:
        added[run] = carried(F.col("_crun") + F.col("_bc")) + F.col("_lrun")
    if rank:
        added[rank] = carried(F.col("_crank")) + F.col("_lrank")
    kept = [c for c in df.columns if keep is None or c in keep]
    return placed.select(*kept, *[value.alias(name) for name, value in added.items()])


def prefix_sums(df: DataFrame, order: Sequence[str | Column], sizes: dict[str, Column],
                rank: str | None = None) -> DataFrame:
    """``+ <name>`` for each of ``sizes``: the sum of that size over all earlier rows in ``order``.

    ``rank`` adds the 0-based position of the row in the order. ``order`` must
    be total. The range-partitioned table is checkpointed to the shared work
    folder, so both of its uses see the same partitions, and lineage is cut.
    """
    work_root(df.sparkSession)
    names = list(sizes)
    sized = df.withColumns({f"_sz_{n}": c for n, c in sizes.items()})
    if rank:
        sized = sized.withColumn(f"_sz_{rank}", F.lit(1))
        names.append(rank)
    parts = (sized.repartitionByRange(*order).sortWithinPartitions(*order)
             .withColumn("_part", F.spark_partition_id()).checkpoint())
    local = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy("_part").agg(*[F.sum(f"_sz_{n}").alias(f"_t_{n}") for n in names])
    offsets = totals.select("_part", *[F.coalesce(F.sum(f"_t_{n}").over(earlier), F.lit(0)).alias(f"_o_{n}")
                                       for n in names])
    within = parts.select("*", *[F.coalesce(F.sum(f"_sz_{n}").over(local), F.lit(0)).alias(f"_l_{n}")
                                 for n in names])
    out = within.join(F.broadcast(offsets), "_part")
    return out.select(*df.columns, *[(F.col(f"_o_{n}") + F.col(f"_l_{n}")).cast("long").alias(n) for n in names])
