"""Pack tokenised documents into sequences of a fixed length.

Documents are cut into pieces no longer than a sequence. The packing plan is
made on the histogram of piece lengths alone, shortest pack first: lengths are
placed longest first, each into the least filled packs that still have room,
and packs that hold the same lengths are one pattern with a count. The plan's
size depends on the sequence length, not on the number of documents. Pieces
then find their place by their rank among the pieces of the same length.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mundart.llm.tokenizers import ByteTokenizer
from mundart.session import ship_package, work_root

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "_task int, _local long")


def plan_packs(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces: rows of (length, first rank, number of ranks, first sequence, offset).

    A row says that the pieces of ``length`` whose rank lies in the given range
    go to consecutive sequences from ``first sequence``, each at ``offset``.
    """
    filled: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    levels: list[int] = []

    def put(total: int, count: int, slots: list[tuple[int, int]]) -> None:
        if total not in filled:
            filled[total] = []
            heapq.heappush(levels, total)
        filled[total].append((count, slots))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            while levels and not filled[levels[0]]:
                del filled[heapq.heappop(levels)]
            if levels and levels[0] + length <= capacity:
                total = levels[0]
                count, slots = filled[total].pop()
                used = min(count, left)
                if count > used:
                    filled[total].append((count - used, [(size, first + used) for size, first in slots]))
                put(total + length, used, [*slots, (length, rank)])
            else:
                # No pack has room: open new ones, each full of this length.
                each = min(capacity // length, left)
                packs = left // each
                used = packs * each
                put(each * length, packs, [(length, rank + i * packs) for i in range(each)])
            rank += used
            left -= used

    places, sequence = [], 0
    for total in sorted(filled):
        for count, slots in filled[total]:
            offset = 0
            for length, first in slots:
                places.append((length, first, count, sequence, offset))
                offset += length
            sequence += count
    return sorted(places)


def piece_lengths(n_tokens: int, capacity: int) -> list[int]:
    """Where a document of ``n_tokens`` is cut: whole sequences, then a half sequence, then the rest.

    The half keeps every remaining piece at no more than half a sequence, so
    that packs fill up with little padding whatever the lengths of documents.
    """
    whole, rest = divmod(n_tokens, capacity)
    half = capacity // 2
    tail = [half, rest - half] if rest > half > 0 else [rest]
    return [capacity] * whole + [n for n in tail if n]


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: ByteTokenizer, capacity: int,
            end_id: int) -> Iterator[pa.RecordBatch]:
    seen: dict[int, int] = {}
    task = TaskContext.get().partitionId()
    for batch in batches:
        rows: list[tuple] = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = np.append(tokenizer.ids(text.as_py() or ""), end_id).astype("<u4")
            start = 0
            for length in piece_lengths(len(ids), capacity):
                rank = seen.get(length, 0)
                seen[length] = rank + 1
                rows.append((doc_id, start, length, zlib.crc32(ids[start:start + length]), len(ids), task, rank))
                start += length
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "_task", "_local"]
        types = [pa.int64()] * 5 + [pa.int32(), pa.int64()]
        columns = list(zip(*rows, strict=True)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def pack(docs: DataFrame, tokenizer: ByteTokenizer, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece of every document of ``docs`` (``doc_id``, ``text``), with its place in a sequence.

    A document is its token ids and then ``end_id``; a null text is empty and
    so becomes the end id alone. Columns: ``doc_id``, ``start`` (ids of the
    document before the piece), ``length``, ``ids_crc32`` (of the piece's ids
    as little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (in the sequence). Repeated documents are packed each time.
    Other columns of ``docs`` are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work_root(spark)
    # Tokenised once; each task numbers its pieces of each length as it goes.
    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: _pieces(batches, tokenizer, capacity, end_id), PIECE_SCHEMA).checkpoint()

    by_task = pieces.groupBy("_task", "length").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("_task", "length", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    ranked = pieces.join(before, ["_task", "length"]).withColumn("_rank", F.col("_before") + F.col("_local"))

    # At most one row per possible length.
    histogram = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    places = np.array(plan_packs(histogram, capacity), dtype=np.int64).reshape(-1, 5)
    return ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "_rank").mapInArrow(
        lambda batches: _placed(batches, places),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def _placed(batches: Iterator[pa.RecordBatch], places: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Look up each piece's (length, rank) among the places, which are sorted by (length, first rank)."""
    starts = (places[:, 0] << 48) | places[:, 1]
    for batch in batches:
        length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
        place = places[np.searchsorted(starts, (length << 48) | rank, side="right") - 1]
        sequence = place[:, 3] + rank - place[:, 1]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:5], pa.array(sequence), pa.array(place[:, 4])],
            [*batch.schema.names[:5], "sequence_id", "offset"])
