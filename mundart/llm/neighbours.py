"""Nearest neighbours of embeddings through a tree of k-means clusters.

The tree is fitted on a bounded sample, and every vector is filed under one of
its leaves. A query walks the tree best bin first: a priority queue holds the
branches seen so far, and the nearest one is opened next. How many leaves a
query visits is calibrated: on the sample, visits widen until the neighbours
found agree with an exhaustive search to the recall that is asked for.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mundart.llm.runs import runs
from mundart.llm.vectors import by_length, packed, units, unpacked, usable_vectors
from mundart.session import ship_package, work_root

# Rows the tree is fitted on at most, and sample vectors the search is calibrated with.
SAMPLE_ROWS = 20_000
CALIBRATION_QUERIES = 400
BRANCHES = 8
LEAF_ROWS = 64
# Vectors and queries of a leaf that one task compares at most.
BLOCK_ROWS = 4096


class ClusterTree:
    """Nested k-means clusters of unit vectors. Nodes are rows of ``centres``; leaves are numbered from 0."""

    def __init__(self, sample: np.ndarray, seed: int) -> None:
        self.centres = np.zeros((1, sample.shape[1]))
        self.children: dict[int, range] = {}
        self.leaf: dict[int, int] = {}
        random = np.random.default_rng(seed)
        open_nodes = [(0, sample)]
        while open_nodes:
            node, rows = open_nodes.pop()
            groups = _clusters(rows, random) if len(rows) > LEAF_ROWS else []
            if len(groups) < 2:
                self.leaf[node] = len(self.leaf)
                continue
            first = len(self.centres)
            self.centres = np.vstack([self.centres, *[centre[None] for centre, _ in groups]])
            self.children[node] = range(first, first + len(groups))
            open_nodes += [(first + i, members) for i, (_, members) in enumerate(groups)]

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest centre at every level."""
        node = np.zeros(len(vectors), np.int64)
        leaves = np.full(len(vectors), -1, np.int64)
        for parent in [0, *(c for kids in self.children.values() for c in kids)]:
            here = np.flatnonzero(node == parent)
            if parent in self.leaf:
                leaves[here] = self.leaf[parent]
            elif len(here):
                kids = self.children[parent]
                node[here] = kids.start + np.argmax(vectors[here] @ self.centres[kids.start:kids.stop].T, axis=1)
        return leaves

    def nearest_leaves(self, query: np.ndarray, visits: int) -> list[int]:
        """Leaves in the order of a best-bin-first walk, the first ``visits`` of them."""
        closeness = self.centres @ query
        queue, found = [(0.0, 0)], []
        while queue and len(found) < visits:
            _, node = heapq.heappop(queue)
            if node in self.leaf:
                found.append(self.leaf[node])
            else:
                for child in self.children[node]:
                    heapq.heappush(queue, (-closeness[child], child))
        return found


def _clusters(rows: np.ndarray, random: np.random.Generator) -> list[tuple[np.ndarray, np.ndarray]]:
    """Centres and members of up to ``BRANCHES`` spherical k-means clusters."""
    centres = rows[random.choice(len(rows), BRANCHES, replace=False)]
    for _ in range(8):
        nearest = np.argmax(rows @ centres.T, axis=1)
        sums = [rows[nearest == k].sum(axis=0) for k in range(len(centres))]
        centres = np.array([s / np.sqrt(s @ s) if s @ s > 0 else c for s, c in zip(sums, centres, strict=True)])
    nearest = np.argmax(rows @ centres.T, axis=1)
    return [(centres[k], rows[nearest == k]) for k in range(len(centres)) if (nearest == k).any()]


def calibrated_visits(tree: ClusterTree, sample: np.ndarray, neighbours: int, recall: float) -> int:
    """The fewest leaf visits at which sample queries find ``recall`` of their true neighbours in the sample."""
    leaves = tree.file(sample)
    step = max(1, len(sample) // CALIBRATION_QUERIES)
    needed: list[int] = []
    for q in range(0, len(sample), step):
        closeness = sample @ sample[q]
        closeness[q] = -np.inf
        true = np.argsort(-closeness, kind="stable")[:min(neighbours, len(sample) - 1)]
        order = {leaf: i + 1 for i, leaf in enumerate(tree.nearest_leaves(sample[q], len(tree.leaf)))}
        needed += [order[leaf] for leaf in leaves[true].tolist()]
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def _filed(batches: Iterator[pa.RecordBatch], trees: dict[int, tuple[ClusterTree, int]], every: int
           ) -> Iterator[pa.RecordBatch]:
    """Each vector under its own leaf and, if it is a query, under every leaf that it visits."""
    for batch, matrix in by_length(batches):
        tree, visits = trees.get(matrix.shape[1], (None, 0))
        vectors, ids = units(matrix), batch.column("vec_id").to_numpy()
        leaves = tree.file(vectors) if tree else np.zeros(len(ids), np.int64)
        asking = np.flatnonzero(ids % every == 0)
        visited = [tree.nearest_leaves(vectors[q], visits) if tree else [0] for q in asking]
        at = np.concatenate([np.arange(len(ids)), np.repeat(asking, [len(v) for v in visited])]).astype(np.int64)
        leaf = np.concatenate([leaves, *visited]).astype(np.int64)
        query = np.arange(len(at)) >= len(ids)
        for start in range(0, len(at), BLOCK_ROWS):
            part = slice(start, start + BLOCK_ROWS)
            n = len(at[part])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, matrix.shape[1], np.int32)), pa.array(leaf[part]), pa.array(query[part]),
                 pa.array(ids[at[part]]), packed(matrix[at[part]])], ["width", "leaf", "query", "vec_id", "vector"])


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``; equal rows give equal values wherever they stand."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def _searched(batches: Iterator[pa.RecordBatch], neighbours: int) -> Iterator[pa.RecordBatch]:
    """The best candidates of every query in one block of a leaf."""
    for group in runs(batches, keys=4):
        query = group.column("query").to_numpy()
        ids, vectors = group.column("vec_id").to_numpy(), unpacked(group.column("vector"), "f8")
        asking, filed = np.flatnonzero(query), np.flatnonzero(~query)
        if not len(asking) or not len(filed):
            continue
        scaled = units(vectors)
        for start in range(0, len(asking), 256):
            part = asking[start:start + 256]
            closeness = scaled[part] @ scaled[filed].T
            closeness[ids[part][:, None] == ids[filed][None, :]] = -np.inf
            k = min(neighbours, len(filed))
            # The product orders candidates; ties and near ties with the last place are scored exactly.
            last = np.partition(closeness, len(filed) - k, axis=1)[:, len(filed) - k]
            i, j = np.nonzero((closeness >= last[:, None] - 1e-9) & (closeness > -np.inf))
            scores = cosines(vectors[part[i]], vectors[filed[j]])
            order = np.lexsort((ids[filed[j]], -scores, i))
            i, j, scores = i[order], j[order], scores[order]
            place = np.arange(len(i)) - np.searchsorted(i, i)
            best = place < k
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[part[i[best]]]), pa.array(ids[filed[j[best]]]), pa.array(scores[best])],
                ["query_id", "vec_id", "score"])


def nearest(table: DataFrame, every: int = 50, neighbours: int = 5, recall: float = 0.97, seed: int = 5) -> DataFrame:
    """The ``neighbours`` nearest other rows of every row whose ``vec_id`` is divisible by ``every``.

    Columns: ``query_id``, ``rank`` (from 1, ties to the smaller ``vec_id``),
    ``vec_id`` and ``score`` (the cosine in double precision). All rows of
    ``table`` (``vec_id``, ``embedding``) are candidates. ``recall`` is the
    share of true neighbours that a search of the fitting sample finds. Rows
    whose vector is null, zero or holds null or non-finite components take no
    part, and vectors of different lengths are not compared; a query with
    fewer candidates gets all that it finds. Of repeated ids each row is a
    candidate, but never for its own id. An empty table gives no rows.
    """
    spark = table.sparkSession
    ship_package(spark)
    work_root(spark)
    rows = usable_vectors(table)
    # A bounded sample, drawn by hash, for each length of vector that it holds.
    sample = rows.orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(SAMPLE_ROWS).toArrow()
    trees: dict[int, tuple[ClusterTree, int]] = {}
    parts: dict[int, list[np.ndarray]] = {}
    for _, matrix in by_length(iter(sample.combine_chunks().to_batches())):
        parts.setdefault(matrix.shape[1], []).append(units(matrix))
    for width, matrices in parts.items():
        vectors = np.concatenate(matrices)
        tree = ClusterTree(vectors, seed)
        trees[width] = tree, calibrated_visits(tree, vectors, neighbours, recall)
    shared = spark.sparkContext.broadcast(trees)

    filed = rows.mapInArrow(lambda b: _filed(b, shared.value, every),
                            "width int, leaf long, query boolean, vec_id long, vector binary").checkpoint()
    # A large leaf is cut into blocks of vectors and of queries; every two meet in one group.
    sizes = filed.groupBy("width", "leaf").agg(
        F.ceil(F.count_if(~F.col("query")) / BLOCK_ROWS).cast("int").alias("_vectors"),
        F.ceil(F.count_if("query") / BLOCK_ROWS).cast("int").alias("_queries"))
    own = F.when(F.col("query"), F.col("_queries")).otherwise(F.col("_vectors"))
    other = F.when(F.col("query"), F.col("_vectors")).otherwise(F.col("_queries"))
    cut = filed.join(sizes, ["width", "leaf"]).where(other > 0).select(
        "width", "leaf", "query", "vec_id", "vector", F.pmod(F.hash("vec_id"), own).alias("_own"),
        F.explode(F.sequence(F.lit(0), other - 1)).alias("_other"))
    blocks = cut.select("width", "leaf", F.when(F.col("query"), F.col("_own")).otherwise(F.col("_other")).alias("asking"),
                        F.when(F.col("query"), F.col("_other")).otherwise(F.col("_own")).alias("answering"),
                        "query", "vec_id", "vector")
    key = ["width", "leaf", "asking", "answering"]
    found = blocks.repartition(*key).sortWithinPartitions(*key).mapInArrow(
        lambda b: _searched(b, neighbours), "query_id long, vec_id long, score double")
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score")
