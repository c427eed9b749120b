"""Groups of near-identical embeddings by random-hyperplane hashing.

A table hashes a vector to the signs of its products with random hyperplanes;
vectors at a small angle often share all signs. Several tables together find
almost every pair above the threshold. Pairs that share a bucket are verified
by their exact cosine, and connected components join the links to groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mundart.llm.components import connected_components
from mundart.llm.runs import runs
from mundart.llm.vectors import by_length, packed, units, unpacked, usable_vectors
from mundart.session import ship_package, work_root

# Vectors that a bucket should hold on average, and that one task compares with one another at most.
BUCKET_ROWS = 32
BLOCK_ROWS = 1024


def hash_plan(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """Signs per table and number of tables.

    Signs grow with the logarithm of the rows, which keeps buckets small;
    tables are as many as a pair exactly at the threshold needs to share a
    bucket with probability ``recall``.
    """
    bits = min(62, max(1, round(math.log2(max(rows, 1) / BUCKET_ROWS)) if rows > BUCKET_ROWS else 1))
    share = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log(1 - share)))


@lru_cache(maxsize=4)
def _planes(dimensions: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dimensions]).standard_normal((dimensions, count))


def _hashed(batches: Iterator[pa.RecordBatch], bits: int, tables: int, seed: int) -> Iterator[pa.RecordBatch]:
    powers = 1 << np.arange(bits, dtype=np.int64)
    for batch, matrix in by_length(batches):
        n, width = matrix.shape
        vectors = units(matrix)
        signs = (vectors @ _planes(width, bits * tables, seed) > 0).reshape(n, tables, bits)
        buckets = signs @ powers
        every = [packed(buckets), packed(vectors)]
        for table in range(tables):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, table, np.int32)), pa.array(np.full(n, width, np.int32)),
                 pa.array(buckets[:, table]), batch.column("vec_id"), batch.column("copies"), *every],
                ["table", "width", "bucket", "vec_id", "copies", "buckets", "vector"])


def _join(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the trees of linked positions in place; every position then points at its smallest root."""
    while True:
        a, b = roots[i], roots[j]
        if (a == b).all():
            return
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _compared(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Per block of a bucket: each vector's number of new links, and links that connect its groups."""
    for group in runs(batches, keys=5):
        table = group.column("table")[0].as_py()
        within = group.column("low")[0].as_py() == group.column("high")[0].as_py()
        ids, copies = group.column("vec_id").to_numpy(), group.column("copies").to_numpy()
        block = group.column("block").to_numpy()
        vectors, buckets = unpacked(group.column("vector"), "f8"), unpacked(group.column("buckets"), "i8")
        links, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for start in range(0, len(ids), BLOCK_ROWS):
            part = slice(start, start + BLOCK_ROWS)
            i, j = np.nonzero(vectors[part] @ vectors.T >= cosine)
            i += start
            # Each pair once: in its first shared table, and in the one block that holds both or joins theirs.
            fresh = (i < j) & (within | (block[i] != block[j]))
            i, j = i[fresh], j[fresh]
            fresh = ~(buckets[i, :table] == buckets[j, :table]).any(axis=1)
            i, j = i[fresh], j[fresh]
            links += np.bincount(i, copies[j], len(ids)).astype(np.int64)
            links += np.bincount(j, copies[i], len(ids)).astype(np.int64)
            _join(roots, i, j)
        found = links > 0
        if found.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[found]), pa.array(ids[roots[found]]), pa.array(links[found])], ["a", "b", "links"])


def similar_groups(table: DataFrame, cosine: float = 0.95, recall: float = 0.995, seed: int = 11) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``table`` (``vec_id``, ``embedding``).

    ``n_links`` counts the other vectors at ``cosine`` or more,
    ``component_id`` is the smallest ``vec_id`` that links lead to, and
    ``kept`` marks the one vector of each group that has it. Equal vectors are
    hashed once and counted as often as they occur. Vectors that are null,
    zero, or hold null or non-finite components have no links, and vectors of
    different lengths are never linked. No pair below the threshold is linked;
    a pair exactly at it is found with probability ``recall``, closer pairs
    more often. An empty table gives no rows.
    """
    spark = table.sparkSession
    ship_package(spark)
    work_root(spark)
    rows = usable_vectors(table)
    classes = rows.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    members = rows.join(classes.withColumnsRenamed({"vec_id": "class"}), "embedding").select("vec_id", "class", "copies")
    classes = classes.checkpoint()
    bits, tables = hash_plan(classes.count(), cosine, recall)
    hashed = classes.mapInArrow(
        lambda b: _hashed(b, bits, tables, seed), "table int, width int, bucket long, vec_id long, copies long, "
                                                  "buckets binary, vector binary")
    # A large bucket is cut into blocks, and every two blocks are compared in a task of their own.
    key = ["table", "width", "bucket"]
    large = hashed.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > BLOCK_ROWS).select(
        *key, F.ceil(F.col("_n") / BLOCK_ROWS).cast("int").alias("_blocks"))
    cut = hashed.join(large, key, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    cut = cut.withColumn("block", F.pmod(F.hash("vec_id"), "_blocks")).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    blocks = cut.select(*key, F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high"),
                        "block", "vec_id", "copies", "buckets", "vector")
    key += ["low", "high"]
    compared = blocks.repartition(*key).sortWithinPartitions(*key).mapInArrow(
        lambda b: _compared(b, cosine), "a long, b long, links long").checkpoint()
    links = compared.groupBy("a").agg(F.sum("links").alias("_links")).withColumnRenamed("a", "class")
    groups = connected_components(compared.select("a", "b")).withColumnsRenamed({"node": "class"})
    found = members.join(links, "class", "left").join(groups, "class", "left").select(
        F.col("vec_id").alias("_id"), (F.col("copies") - 1 + F.coalesce("_links", F.lit(0))).alias("_n"),
        F.coalesce("component", "class").alias("_component"))
    component = F.coalesce("_component", "vec_id")
    return table.select(F.col("vec_id").cast("long")).join(found.distinct(), F.col("vec_id") == F.col("_id"), "left").select(
        "vec_id", F.coalesce("_n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))
