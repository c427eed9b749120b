"""Merge conversations that begin alike into a trie, to see what their shared beginnings save.

Conversations are sorted by their turns and cut into shards of consecutive
ones. A shard indexes (position, turn) to the bitset of its conversations that
have this turn there. Starting from the bitset of all, a depth-first search
intersects a node's bitset with the postings of the next position: each
result that is not empty is a child, and its population count the number of
conversations below it.

Sorting puts all conversations of a node side by side. So a shard shares with
its neighbours only the beginnings that its first and last conversation have
in common with them, and nothing but these few nodes has to be merged.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mundart.session import ship_package, sized_broadcast, work_root

# A shard ends at so many conversations, or before the one that would bring it above so many turns.
SHARD_CONVERSATIONS = 1024
SHARD_TURNS = 1 << 18

NODE_SCHEMA = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
               "n_children long, n_leaves long, saved_bytes long, shard long, ends array<long>")
ARROW_TYPES = [pa.binary()] * 2 + [pa.int64()] * 8 + [pa.list_(pa.int64())]
SUMS = ("n_convs", "n_children", "n_leaves", "saved_bytes")


class Trie(NamedTuple):
    """``nodes`` has a row per node; ``ends`` lists the conversations that end at a node, in parts.

    ``conv_id`` is the smallest conversation of a node and names it together
    with ``depth``. Further columns of ``nodes``: ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in the
    subtree, itself included) and ``saved_bytes`` (over the subtree, the bytes
    of each turn for every conversation but the first). ``ends`` has
    ``conv_id``, ``depth``, ``shard`` and ``ends``; taken by ``shard``, the ids
    of a node ascend.
    """

    nodes: DataFrame
    ends: DataFrame


class _Conversation(NamedTuple):
    conv_id: int
    turns: list[bytes]
    sizes: list[int]


def _common(a: list[bytes], b: list[bytes]) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _keys(turns: list[bytes], depth: int) -> list[bytes]:
    """A digest of each beginning of ``turns``, from no turn to ``depth`` turns."""
    keys = [b""]
    for turn in turns[:max(depth, 0)]:
        keys.append(hashlib.md5(keys[-1] + turn).digest())
    return keys


def shard_nodes(shard: list[_Conversation], before: int, after: int) -> Iterator[tuple]:
    """The trie of one shard of sorted conversations, a tuple per node in depth-first order.

    ``before`` and ``after`` say how many turns the first and the last
    conversation share with the neighbouring shards (-1: no neighbour). Nodes
    that a neighbour has too get a key; their numbers sum up over the shards.
    """
    first_id, last_id = shard[0].conv_id, shard[-1].conv_id
    first_keys, last_keys = _keys(shard[0].turns, before), _keys(shard[-1].turns, after)
    shard = sorted(shard)
    postings: list[dict[bytes, int]] = [{} for _ in range(max(len(c.turns) for c in shard))]
    ended = [0] * (len(postings) + 1)
    first = last = 0
    for i, conversation in enumerate(shard):
        bit = 1 << i
        first |= bit if conversation.conv_id == first_id else 0
        last |= bit if conversation.conv_id == last_id else 0
        ended[len(conversation.turns)] |= bit
        for posting, turn in zip(postings, conversation.turns):
            posting[turn] = posting.get(turn, 0) | bit

    nodes: list[list] = []
    waiting = [((1 << len(shard)) - 1, 0, -1)]
    while waiting:
        members, depth, parent = waiting.pop()
        ends = members & ended[depth]
        left = members ^ ends
        lowest = shard[(members & -members).bit_length() - 1]
        begun = depth <= before and members & first != 0
        goes_on = depth <= after and members & last != 0
        key = first_keys[depth] if begun else last_keys[depth] if goes_on else None
        size = lowest.sizes[depth - 1] if depth else 0
        # A node counts where it begins, and as a leaf where it ends.
        count = members.bit_count()
        here = len(nodes)
        nodes.append([key, nodes[parent][0] if depth else None, lowest.conv_id, depth,
                      nodes[parent][2] if depth else None, count, 0, int(not left and not goes_on),
                      (count - (not begun)) * size, [shard[i].conv_id for i in _bits(ends)]])
        if depth and not begun:
            nodes[parent][6] += 1
        while left:
            turn = shard[(left & -left).bit_length() - 1].turns[depth]
            child = members & postings[depth][turn]
            left ^= child
            waiting.append((child, depth + 1, here))
        nodes[here].append(parent)
    for node in reversed(nodes):
        parent = node.pop()
        if parent >= 0:
            nodes[parent][7] += node[7]
            nodes[parent][8] += node[8]
    return map(tuple, nodes)


def _bits(bitset: int) -> Iterator[int]:
    while bitset:
        low = bitset & -bitset
        yield low.bit_length() - 1
        bitset ^= low


def _shards(batches: Iterator[pa.RecordBatch], edges: dict[int, tuple[int, int]], most: int
            ) -> Iterator[tuple[int, list[_Conversation], int, int]]:
    """Consecutive conversations of a partition with a number for the shard and what it shares with its neighbours."""
    shard: list[_Conversation] = []
    number = turns = before = part = 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("part", "conv_id", "turns", "sizes")), strict=True):
            part, conversation = row[0], _Conversation(*row[1:])
            if not shard:
                before = edges[part][0]
            elif len(shard) == most or turns + len(conversation.turns) > SHARD_TURNS:
                shared = _common(shard[-1].turns, conversation.turns)
                yield part << 32 | number, shard, before, shared
                shard, number, turns, before = [], number + 1, 0, shared
            shard.append(conversation)
            turns += len(conversation.turns)
    if shard:
        yield part << 32 | number, shard, before, edges[part][1]


def _searched(batches: Iterator[pa.RecordBatch], edges: dict[int, tuple[int, int]], most: int
              ) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in NODE_SCHEMA.split(", ")]
    for number, shard, before, after in _shards(batches, edges, most):
        found = shard_nodes(shard, before, after)
        while rows := list(itertools.islice(found, 50_000)):
            columns = list(zip(*rows, strict=True))
            columns.insert(9, [number] * len(rows))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, ARROW_TYPES, strict=True)], names)


def _sorted_conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row per conversation with a digest and the bytes of each turn, sorted by these over the partitions."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary")))
    number = F.col("turn").cast("long")
    step = F.struct(number.isNotNull().alias("numbered"), F.coalesce(number, F.lit(0)).alias("number"),
                    digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), step.alias("step"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")),
                                allowMissingColumns=True)
    listed = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list("step")).alias("steps"))
    paths = listed.select("conv_id", F.col("steps.digest").alias("turns"), F.col("steps.size").alias("sizes"))
    partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ("turns", "conv_id")
    return (paths.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
            .withColumn("part", F.spark_partition_id()).checkpoint())


def _shared(a: Column, b: Column) -> Column:
    """How many first elements two arrays have in common; -1 if one is null."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False))
    return F.coalesce(F.when(differs > 0, differs - 1).otherwise(F.size(a)), F.lit(-1)).cast("long")


def _edges(paths: DataFrame) -> dict[int, tuple[int, int]]:
    """How many turns each partition's first and last conversation share with its neighbours: a row per partition."""
    ends = paths.groupBy("part").agg(F.min(F.struct("turns", "conv_id"))["turns"].alias("first"),
                                     F.max(F.struct("turns", "conv_id"))["turns"].alias("last"))
    order = Window.orderBy("part")
    before, after = F.lag("last").over(order), F.lead("first").over(order)
    rows = ends.withColumns({"before": before, "after": after}).select(
        "part", F.when(F.col("before").isNotNull(), _shared(F.col("first"), F.col("before"))).otherwise(-1).alias("b"),
        F.when(F.col("after").isNotNull(), _shared(F.col("last"), F.col("after"))).otherwise(-1).alias("a"))
    return {row["part"]: (row["b"], row["a"]) for row in rows.collect()}


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD_CONVERSATIONS) -> Trie:
    """The trie of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn``, null first; turns with equal numbers, such
    as repeated rows, all stay, in the order of a digest of role and text. Two
    turns are equal if role and text are; null and empty are the same.
    ``conversations`` may name further conversations by ``conv_id``, which have
    no turns and end at the root. Rows without a ``conv_id`` are left out,
    other columns are ignored, and without conversations there are no nodes.
    A task holds one shard of at most ``shard`` conversations; a conversation
    must fit with 24 bytes per turn.
    """
    spark = turns.sparkSession
    ship_package(spark)
    work_root(spark)
    paths = _sorted_conversations(turns, conversations)
    edges = _edges(paths)
    found = paths.mapInArrow(lambda batches: _searched(batches, edges, shard), NODE_SCHEMA).checkpoint()

    shared = found.where("key IS NOT NULL")
    merged = shared.groupBy("key").agg(F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"),
                                       F.first("depth").alias("depth"), *[F.sum(c).alias(c) for c in SUMS]).checkpoint()
    named = merged.select("key", F.col("conv_id").alias("named"))
    parents = sized_broadcast(named.withColumnRenamed("key", "parent_key"))
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS]
    own = found.where("key IS NULL")
    below = own.where("parent_key IS NOT NULL").select("parent_key", "conv_id", "depth", *SUMS).unionByName(
        merged.where("parent_key IS NOT NULL").drop("key"))
    # Only the root has no parent at all; it is shared unless there is one shard.
    nodes = own.where("parent_key IS NULL").select(*columns).unionByName(
        merged.where("parent_key IS NULL").withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns)).unionByName(
        below.join(parents, "parent_key").withColumnRenamed("named", "parent_conv_id").select(*columns))

    ended = ["conv_id", "depth", "shard", "ends"]
    some = F.size("ends") > 0
    ends = own.where(some).select(*ended).unionByName(
        shared.where(some).drop("conv_id").join(sized_broadcast(named), "key").withColumnRenamed("named", "conv_id")
        .select(*ended))
    return Trie(nodes, ends)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's ids, read part by part."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for (conv_id, depth), parts in itertools.groupby(rows, key=lambda row: row[:2]):
        digest = hashlib.sha256()
        for i, part in enumerate(parts):
            digest.update((b"," if i else b"") + ",".join(map(str, part[3])).encode())
        yield pa.RecordBatch.from_pydict({"conv_id": [conv_id], "depth": [depth], "ends_sha256": [digest.hexdigest()]})


def with_end_digests(trie: Trie) -> DataFrame:
    """The trie's nodes with ``ends_sha256``, the digest of the comma-joined ids of conversations that end there."""
    key = ["conv_id", "depth"]
    digests = trie.ends.repartition(*key).sortWithinPartitions(*key, "shard").mapInArrow(
        _digests, "conv_id long, depth long, ends_sha256 string")
    return trie.nodes.join(digests, key, "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
