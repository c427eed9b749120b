"""Near-duplicate documents by SimHash fingerprints of word shingles.

Two fingerprints of 64 bits that differ in at most four bits share at least
four of their eight bytes, position by position. An inverted index over byte
positions finds such pairs: its keys combine three positions, so that lists
stay short, and cover every pair that can qualify. In a list, the shared bytes
of each pair are counted, pairs below the guaranteed minimum are dropped, and
the rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mundart.llm.components import connected_components
from mundart.llm.runs import runs
from mundart.session import ship_package, work_root

BYTES = 8
KEY_BYTES = 3
SEED = 42
# Shingles whose bits are summed at a time.
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a UTF-8 text: a bit is set where over half of the shingles' hashes have it set.

    Words are separated by ASCII white space and A-Z is lower-cased. A text
    with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), "<u8", n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, BLOCK):
        bits = np.unpackbits(hashes[i:i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)), np.uint64,
                             batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64)), batch.column(2)],
                                         ["doc_id", "print", "mark"])


def text_mark(text: Column) -> Column:
    """A hash that tells texts with the same ``doc_id`` apart."""
    return F.xxhash64(text.cast("string"))


def document_prints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``print`` (the fingerprint as a signed long) and ``mark`` of every document; null texts are empty."""
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), text_mark(F.col("text"))).mapInArrow(
        lambda batches: _fingerprints(batches, shingle), "doc_id long, print long, mark long")


def posting_masks(max_bits: int) -> list[int]:
    """Bit masks of the byte positions that make up the index keys.

    At least ``8 - max_bits`` bytes agree. Leaving out all but ``KEY_BYTES``
    of that minimum still leaves a whole key among the remaining positions.
    """
    least = BYTES - max_bits
    if least < 1:
        raise ValueError("fingerprints further apart than 7 bits need not share a byte")
    key = min(KEY_BYTES, least)
    positions = range(BYTES - (least - key))
    return [sum(0xFF << 8 * p for p in chosen) for chosen in combinations(positions, key)]


def spanning_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect what is connected in one posting list: (position, positions linked to it).

    Walks the list's groups breadth first. A fingerprint is compared with
    those not yet reached only, so a group of near copies costs one pass.
    """
    rest = np.arange(1, len(prints))
    reached = [0]
    while len(rest):
        if not reached:
            reached, rest = [int(rest[0])], rest[1:]
            continue
        at = reached.pop()
        differing = prints[rest] ^ prints[at]
        shared = np.count_nonzero(differing.view(np.uint8).reshape(-1, BYTES) == 0, axis=1)
        candidates = np.flatnonzero(shared >= BYTES - max_bits)
        near = candidates[np.bitwise_count(differing[candidates]) <= max_bits]
        if len(near):
            yield at, rest[near]
            reached.extend(rest[near].tolist())
            rest = np.delete(rest, near)


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    a: list[int] = []
    b: list[int] = []
    for group in runs(batches, keys=2):
        nodes = group.column("print").to_numpy()
        prints = nodes.view(np.uint64)
        for at, near in spanning_links(prints, max_bits):
            a += [int(nodes[at])] * len(near)
            b += nodes[near].tolist()
        if len(a) >= 100_000:
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
            a, b = [], []
    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _grouped(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """The rows of ``document_prints`` with ``group``, a fingerprint of theirs, and the group's smallest ``doc_id``."""
    work_root(docs.sparkSession)
    prints = document_prints(docs, shingle).checkpoint()
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("smallest"))
    keys = F.array(*[F.struct(F.lit(i).alias("list"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("key"))
                     for i, m in enumerate(posting_masks(max_bits))])
    postings = nodes.select(F.explode(keys).alias("k"), "print")
    links = (postings.select("k.list", "k.key", "print").repartition("list", "key")
             .sortWithinPartitions("list", "key").mapInArrow(lambda b: _links(b, max_bits), "a long, b long"))
    linked = connected_components(links).withColumnRenamed("node", "print")
    members = nodes.join(linked, "print", "left").withColumn("group", F.coalesce("component", "print"))
    smallest = members.groupBy("group").agg(F.min("smallest").alias("component_id"))
    return prints.join(members.select("print", "group").join(smallest, "group"), "print")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` that links lead to. Equal
    fingerprints count as one node, so copies are never paired up. Texts that
    are null, empty or blank have fingerprint zero and are linked like others.
    Repeated rows are returned as often as they occur; an empty table gives no
    rows; columns besides the two are ignored.
    """
    return _grouped(docs, shingle, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest ``doc_id``.

    Ids need not be unique: different texts with one ``doc_id`` are each judged
    by their own group. Of repeated rows one stays; rows without an id cannot be
    told apart and all stay. All columns are kept; null and empty texts make one
    group, and an empty table gives no rows.
    """
    named = _grouped(docs, shingle, max_bits).where("doc_id IS NOT NULL")
    chosen = named.groupBy("group").agg(F.min(F.struct("doc_id", "mark")).alias("first")).select(
        F.col("first.doc_id").alias("id"), F.col("first.mark").alias("mark"))
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.col("doc_id").cast("long").alias("id"),
                       text_mark(F.col("text")).alias("mark"))
    kept = rows.join(chosen, ["id", "mark"]).dropDuplicates(["id", "mark"])
    return kept.select("document.*").unionAll(docs.where(F.col("doc_id").isNull()))
