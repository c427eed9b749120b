"""Mix sources to target weights by fitting each source's budget of words.

A source's target is met in two steps: whole passes over the source as often
as they fit, and a subset of its documents for the budget that remains. The
subset is fitted on the count of documents of each exact length. Most of the
budget is shared out over the lengths in proportion; a bounded knapsack over
the shortest documents then fits the rest. Which documents of a length are
taken is drawn by a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mundart.operators.ordering import prefix_sums, sequence_within
from mundart.session import ship_package, work_root

# The last words of a budget, which the knapsack fits; all before are shared out over the lengths.
KNAPSACK_WORDS = 65_536
WORD = r"[^\x20\x09-\x0D]+"


def close_gap(left: dict[int, int], gap: int) -> dict[int, int]:
    """How many documents of each length to take from ``left`` so that their lengths sum nearest to ``gap``.

    A bounded knapsack over bit sets: bit ``b`` of a state says that ``b``
    words can be reached. Counts are split into powers of two.
    """
    if gap <= 0 or not left:
        return {}
    limit = 2 * gap  # taking nothing is as near as that
    mask = (1 << (limit + 1)) - 1
    states, items = [1], []
    for length in sorted(left, reverse=True):
        copies, part = min(left[length], limit // length), 1
        while copies > 0 and not states[-1] >> gap & 1:
            part = min(part, copies)
            items.append((length, part))
            states.append((states[-1] | states[-1] << length * part) & mask)
            copies -= part
            part *= 2
    below = (states[-1] & ((1 << (gap + 1)) - 1)).bit_length() - 1
    above = states[-1] >> (gap + 1)
    over = gap + (above & -above).bit_length() if above else None
    at = over if over is not None and over - gap < gap - below else below
    taken: dict[int, int] = {}
    for (length, part), state in zip(reversed(items), reversed(states[:-1]), strict=True):
        if not state >> at & 1:
            taken[length] = taken.get(length, 0) + part
            at -= length * part
    return taken


def fit_budget(counts: dict[int, int], budget: int) -> dict[int, int]:
    """How many documents of each length to take so that their lengths sum nearest to ``budget``.

    ``counts`` has the number of documents of each length above 0. A budget
    of all words or more takes every document.
    """
    total = sum(length * n for length, n in counts.items())
    if budget >= total:
        return dict(counts)
    # Each length gives its share; what rounding leaves over passes to the next shorter one.
    taken: dict[int, int] = {}
    words = done = 0
    for length in sorted(counts, reverse=True):
        words += length * counts[length]
        due = words * budget // total - done
        taken[length] = min(counts[length], max(0, (2 * due + length) // (2 * length)))
        done += length * taken[length]
    # The knapsack then decides anew on the shortest documents.
    gap, left = budget - done, {}
    for length in sorted(counts):
        freed = min(taken[length], max(0, -(-(KNAPSACK_WORDS - gap) // length)))
        taken[length] -= freed
        gap += freed * length
        left[length] = counts[length] - taken[length]
        if gap >= KNAPSACK_WORDS:
            break
    for length, n in close_gap({length: n for length, n in left.items() if n}, gap).items():
        taken[length] += n
    return taken


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """Per ``source``: ``source_size`` and ``target``, the words it gives to a mix as large as all sources.

    Sources take ``weights`` in turn, in code point order with null last. No
    target exceeds ``most_repeats`` times its source's size; the excess goes
    to the other sources by weight, until none is above.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = prefix_sums(sources, [F.col("source").asc_nulls_last()], {}, rank="_rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("_rank") % len(weights) + 1).cast("int"))
    weighed = ranked.select("source", "source_size", weight.alias("_weight"),
                            (F.col("source_size") * most_repeats).alias("_cap")).checkpoint()
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0  # words per unit of weight; rises as capped sources pass on their excess
    while True:
        capped = F.col("_cap") <= F.lit(level) * F.col("_weight")
        fixed, free = weighed.agg(F.sum(F.when(capped, F.col("_cap"))),
                                  F.sum(F.when(~capped, F.col("_weight")))).first()
        if not free or (total - (fixed or 0)) / free <= level:
            break
        level = (total - (fixed or 0)) / free
    return weighed.select("source", "source_size",
                          F.least(F.col("_cap").cast("double"), F.lit(level) * F.col("_weight")).alias("target"))


def _fitted(group: pd.DataFrame) -> pd.DataFrame:
    """Whole passes and the number of further documents for each length of one source."""
    size, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
    passes = int(target // size) if size else 1
    counts = {int(s): int(n) for s, n in zip(group["size"], group["n"], strict=True) if s > 0}
    more = fit_budget(counts, round(target - passes * size)) if size else {}
    return pd.DataFrame({"source": group["source"], "size": group["size"], "source_size": size, "target": target,
                         "passes": passes, "more": [more.get(int(s), 0) for s in group["size"]]})


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3, seed: int = 7) -> DataFrame:
    """How often each document of ``docs`` (``doc_id``, ``text``, ``source``) enters the mix.

    Columns: ``doc_id``, ``size`` (words of the text), ``source_size``,
    ``target`` (both of its source), ``copies`` and ``taken`` (words it gives,
    repeats counted). Documents without words cost nothing and are kept once.
    Repeated rows count as documents of their own. A null source is a source.
    The same seed and documents give the same mix; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work_root(spark)
    words = F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD)), F.lit(0)).cast("long")
    sizes = docs.select("doc_id", "source", words.alias("size")).checkpoint()
    targets = source_targets(sizes, weights, most_repeats).withColumnRenamed("source", "_source")
    lengths = sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    plan = (lengths.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .groupBy("source").applyInPandas(_fitted, "source string, size long, source_size long, target double, "
                                                      "passes int, more long")
            .withColumnsRenamed({"source": "_source", "size": "_size"}))
    drawn = sequence_within(sizes.withColumn("_draw", F.xxhash64(F.lit(seed), "doc_id")), ["source", "size"],
                            ["_draw", "doc_id"], pos="_nth")
    placed = drawn.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("passes") + (F.col("_nth") < F.col("more")).cast("int"))
    return placed.select("doc_id", "size", "source_size", "target", copies.alias("copies"),
                         (copies * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3,
                    seed: int = 7) -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` takes them, with all their columns.

    Rows that share a ``doc_id`` are each taken as often as the one among them that is taken most.
    """
    copies = mix(docs, weights, most_repeats, seed).groupBy(F.col("doc_id").alias("id")).agg(
        F.max("copies").alias("copies")).where("copies > 0")
    rows = docs.select(F.struct(*docs.columns).alias("document"))
    taken = rows.join(copies, F.col("document.doc_id").eqNullSafe(F.col("id")))
    return taken.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")
