"""Spread records over weighted shards by rendezvous hashing.

Every shard draws a score for a record from the hash of (key, shard), scaled
by the shard's weight, and the highest score wins. A record's shard depends on
nothing but its key and the shards, so a further shard takes records only into
itself and leaves all others where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mundart.operators.ordering import sequence_within


def _bid(key: Column, shard: int, weight: float) -> Column:
    """A shard's score for a key; of equal scores the smaller shard number wins."""
    draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / float(2 ** 53)
    return F.struct((-F.lit(float(weight)) / F.log(draw)).alias("score"), F.lit(-shard).alias("shard"))


def _winner(bids: Sequence[Column]) -> Column:
    return F.greatest(*bids) if len(bids) > 1 else bids[0]


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) of a key; shares of the keys follow ``weights``. Null keys share one shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    return -_winner([_bid(key, s, w) for s, w in enumerate(weights)])["shard"]


def shard_records(records: DataFrame, key: str, weights: Sequence[float], *, order: Sequence[str] = (),
                  added_weight: float = 1.0) -> DataFrame:
    """``records`` with ``shard``, ``slot`` and ``grown_shard``.

    ``slot`` is the record's position in its shard, from 0 without gaps, in
    the order of the key (then of ``order``, for keys that repeat);
    ``grown_shard`` is where the record goes once a shard of ``added_weight``
    is added. Records should be narrow: large columns stay in their table and
    are joined by key when the shards are written. Null keys all fall into one
    shard; repeated keys always share one. An empty table gives no rows.
    """
    placed = records.withColumns({
        "shard": rendezvous_shard(F.col(key), weights),
        "grown_shard": rendezvous_shard(F.col(key), [*weights, added_weight]),
    })
    return sequence_within(placed, ["shard"], [key, *order], pos="slot")


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Every document's place in ``shards`` equal shards, keyed by ``doc_id``.

    ``size`` is the text's UTF-8 length plus 16 bytes for the record (a null
    text has none) and ``text_crc32`` the checksum of those bytes.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    records = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                          F.crc32(text).alias("text_crc32"))
    return shard_records(records, "doc_id", [1.0] * shards, order=["text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), "grown_shard")
