"""Score texts with a probabilistic suffix tree learned from the corpus.

The tree's states are contexts of one or more words. A context is retained if
it predicts the words after it better than the next shorter one does, each
occurrence being judged by the others. A token is scored by the longest
retained context before it, whose probabilities are smoothed with those of
shorter contexts. The shortest is the word alone, smoothed with its spelling:
a second tree, of symbols, gives every string a probability.

Words and contexts grow with the corpus and are never gathered in one place.
Documents are placed in groups, which then stay where they are. Each group asks
for the counts of its words, then for those of contexts of one word, and for
longer ones only where the next shorter one was retained. Buckets of hashes add
up what all groups know, judge the contexts, and answer.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mundart.llm.runs import runs
from mundart.session import fresh_dir, ship_package, work_root

# Marks around a word; neither can occur in one. A lone END is the token that ends a text, spelled as an empty word.
START, END = "\t", "\n"
CHARACTERS = 0x110000
# Documents are taken together until they have this many tokens; a longer text stands alone.
GROUP_TOKENS = 1_500_000
# Words of the longest context. The tree stops earlier where no context of one length is retained.
CONTEXT_WORDS = 3
# How much a shorter context may weigh in a longer one, relative to the longer one's count. The best is taken.
SHORTER_WEIGHTS = np.array([1 / 16, 1 / 4, 1.0])
# What a context must gain over the next shorter one, in nats over all its occurrences.
CONTEXT_GAIN = 20.0
# Learned tokens for each bucket of hashes, and the least number of buckets as a power of two.
BUCKET_TOKENS = 3_000_000
BUCKET_BITS = 5
# Contexts with more than this share of all tokens are judged in many buckets.
FREQUENT = 1 / 1024
# The mark of a context whose weight is decided from the sums of many buckets.
ELSEWHERE = 255
# Steps per power of ten to which probabilities are rounded where a context is judged.
ROUNDING = 20
# Symbols of the longest context within a word.
SPELLING_DEPTH = 4
# The seed of Spark's xxhash64.
SEED = 42


@dataclass
class SuffixTree:
    """Next-symbol probabilities of the retained contexts, and their weight of all shorter ones."""

    symbols: dict[str, dict[str, float]] = field(default_factory=dict)
    rest: dict[str, float] = field(default_factory=dict)
    depth: int = 0

    def probability(self, context: str, symbol: str) -> float:
        """Of ``symbol`` after ``context``, by the longest retained ending of the context."""
        for start in range(max(0, len(context) - self.depth), len(context) + 1):
            state = context[start:]
            if state in self.symbols:
                found = self.symbols[state].get(symbol)
                if found is not None:
                    return found
                if not state:
                    break
                return self.rest[state] * self.probability(state[1:], symbol)
        return self.rest.get("", 1.0) / CHARACTERS

    def spelling(self, word: str) -> float:
        """The base-10 log probability that a word is spelled so; over all strings the probabilities sum to one."""
        spelled = START + word + END
        return sum(math.log10(self.probability(spelled[max(0, i - self.depth):i], spelled[i])) for i in range(1, len(spelled)))


def grow_tree(counts: dict[str, dict[str, int]], divergence: float, smoothing: float = 2.0) -> SuffixTree:
    """Retain the contexts whose next symbols diverge from their next shorter context's.

    A context of count ``n`` stays if ``n`` times the divergence (in nats)
    reaches ``divergence``. Shorter contexts are decided first, and smoothed
    distributions lean on them.
    """
    tree = SuffixTree(depth=max(map(len, counts), default=0))
    for context in sorted(counts, key=len):
        following = counts[context]
        total = sum(following.values())
        if context:
            shorter = {s: tree.probability(context[1:], s) for s in following}
            gain = sum(n * math.log(n / total / shorter[s]) for s, n in following.items())
            if gain < divergence:
                continue
            weight = smoothing * len(following)
            tree.symbols[context] = {s: (n + weight * shorter[s]) / (total + weight) for s, n in following.items()}
            tree.rest[context] = weight / (total + weight)
        else:
            tree.symbols[""] = {s: n / (total + 1) for s, n in following.items()}
            tree.rest[""] = 1 / (total + 1)
    return tree


GROUPED = ("group long, documents array<struct<doc_id:long,held_out:boolean,n_tokens:long>>, "
           "ids binary, words binary, learned binary")
DOCUMENT = pa.struct([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64())])


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of documents as numbered words, with the distinct words and how often they occur for learning.

    Words are numbered within a group in the order they first occur.
    """
    group = TaskContext.get().partitionId() << 32
    numbers: dict[bytes, int] = {END.encode(): 0}
    documents: list[tuple] = []
    ids: list[np.ndarray] = []
    tokens = 0

    def whole() -> pa.RecordBatch:
        doc_ids, held, lengths = zip(*documents, strict=True)
        found = np.concatenate(ids)
        learned = np.bincount(found[np.repeat(~np.array(held), lengths)], minlength=len(numbers)).astype(np.uint32)
        docs = pa.StructArray.from_arrays(
            [pa.array(c, f.type) for c, f in zip((doc_ids, held, lengths), DOCUMENT, strict=True)], fields=list(DOCUMENT))
        return pa.RecordBatch.from_arrays(
            [pa.array([group], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs),
             *(pa.array([x], pa.binary()) for x in (_squeezed(found), _packed(list(numbers)), _squeezed(learned)))],
            ["group", "documents", "ids", "words", "learned"])

    for batch in batches:
        for doc_id, text, held in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            ids.append(np.array([*(numbers.setdefault(w, len(numbers)) for w in (text or b"").lower().split()), 0], np.uint32))
            documents.append((doc_id, held, len(ids[-1])))
            tokens += len(ids[-1])
            if tokens >= GROUP_TOKENS:
                yield whole()
                group, numbers, documents, ids, tokens = group + 1, {END.encode(): 0}, [], [], 0
    if documents:
        yield whole()


def _squeezed(values: np.ndarray) -> bytes:
    """Numbers, compressed byte place by byte place."""
    planes = np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _restored(data: bytes, kind: type = np.uint32) -> np.ndarray:
    n, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], size * n, codec="zstd"), np.uint8).reshape(size, n)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _packed(words: list[bytes]) -> bytes:
    joined = b" ".join(words)
    return len(joined).to_bytes(8, "little") + pa.compress(joined, codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> list[bytes]:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True).split(b" ")


# --- questions of groups, answered in buckets over all groups ------------------------------

SENT = "bucket long, group long, parts array<binary>"
REPLY = "group long, level int, bucket long, answers array<binary>, context long, gains array<double>, kept long"


def _sent(group: int, buckets: np.ndarray, parts: Callable[[int, int], list[bytes]]) -> pa.RecordBatch:
    """One row for each stretch of equal values in the sorted ``buckets``."""
    found, starts = np.unique(buckets, return_index=True)
    spans = itertools.pairwise([*starts.tolist(), len(buckets)])
    return pa.RecordBatch.from_arrays(
        [pa.array(found.astype(np.int64)), pa.array([group] * len(found), pa.int64()),
         pa.array([parts(a, b) for a, b in spans], pa.list_(pa.binary()))], ["bucket", "group", "parts"])


def _reply(rows: pa.Table, level: int, lengths: list[int], answers: list[np.ndarray], kept: int = 0,
           judged: dict[int, list[float]] | None = None) -> pa.RecordBatch:
    """The answers of one bucket, cut by the groups that asked, and the sums of contexts that are judged elsewhere."""
    cuts = np.cumsum(lengths)[:-1]
    each = [list(map(_squeezed, parts)) for parts in zip(*(np.split(a, cuts) for a in answers), strict=True)]
    judged = judged or {}
    n, none, more = len(lengths), [None] * len(lengths), [None] * len(judged)
    columns = [rows.column("group").to_pylist() + more, [level] * (n + len(judged)), rows.column("bucket").to_pylist() + more,
               each + more, none + list(judged), none + list(judged.values()), [kept] + [0] * (n + len(judged) - 1)]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.binary()), pa.int64(), pa.list_(pa.float64()), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      [c.split()[0] for c in REPLY.split(", ")])


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w, SEED) for w in words), np.uint64, len(words))


def _asked_words(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """The distinct words of each group with their counts, by their hashes."""
    for batch in batches:
        for group, words, learned in zip(*(batch.column(c).to_pylist() for c in ("group", "words", "learned")), strict=True):
            words, learned = _unpacked(words), _restored(learned)
            hashes = _hashes(words)
            order = np.argsort(hashes, kind="stable")
            counts, places = learned[order], order.tolist()
            yield _sent(group, hashes[order] >> np.uint64(64 - bits), lambda a, b, words=words, counts=counts, places=places: [
                _packed([words[i] for i in places[a:b]]), _squeezed(counts[a:b])])


def _bucket_words(rows: pa.Table) -> tuple[list[list[bytes]], dict[bytes, int]]:
    """The words each group asks for, and the counts of all over all groups."""
    asked, counts = [], {}
    for words, learned in rows.column("parts").to_pylist():
        asked.append(_unpacked(words))
        for word, n in zip(asked[-1], _restored(learned).tolist(), strict=True):
            counts[word] = counts.get(word, 0) + n
    return asked, counts


def _answered_words(batches: Iterator[pa.RecordBatch], tree: SuffixTree) -> Iterator[pa.RecordBatch]:
    """How often each word occurs for learning, and how probable its spelling is."""
    chance = lru_cache(1 << 20)(lambda symbols: math.log10(tree.probability(symbols[:-1], symbols[-1])))
    for rows in runs(batches, keys=1, at_least=1):
        asked, counts = _bucket_words(rows)
        spelled = {}
        for word in counts:
            marked = START + word.decode().strip(END) + END
            spelled[word] = sum(chance(marked[max(0, i - tree.depth):i + 1]) for i in range(1, len(marked)))
        words = list(itertools.chain.from_iterable(asked))
        yield _reply(rows, 0, list(map(len, asked)), [
            np.array([counts[w] for w in words], np.uint64), np.array([spelled[w] for w in words], np.float32)])


# --- contexts of words ---------------------------------------------------------------------


@dataclass(frozen=True)
class WordModel:
    """What turns the count and spelling of a word into its probability."""

    total: int
    distinct: int
    discount: float

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.1) / (self.total + 0.1 * (self.distinct + 1)))

    def scores(self, counts: np.ndarray, spelling: np.ndarray) -> np.ndarray:
        """Seen words give up a part of their count. The tree spreads it over all spellings, seen or not."""
        spread = self.discount * self.distinct / self.total if self.total else 1.0
        spelled = math.log10(spread) + spelling.astype(np.float64)
        seen = np.maximum(counts - self.discount, 0) / max(self.total, 1) + 10 ** spelled
        return np.log10(seen, where=counts > 0, out=spelled.copy())


def _before(values: np.ndarray, first: object) -> np.ndarray:
    """The value of the token before each token."""
    return np.concatenate([np.array([first], values.dtype), values[:-1]])


def _joined(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of contexts that go on with one more word."""
    mixed = (contexts ^ contexts >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = ((mixed ^ mixed >> np.uint64(29)) + words) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ mixed >> np.uint64(32)


def _mixed(shorter: np.ndarray, n: np.ndarray, total: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Log probabilities of words seen ``n`` times in ``total`` after a context, smoothed with the next shorter one's."""
    seen = np.log10((n + weight * 10 ** shorter) / (total + weight), where=n > 0, out=np.zeros(len(n)))
    return np.where(n > 0, seen, shorter + np.log10(weight / (total + weight)))


def _best_weights(gains: np.ndarray) -> np.ndarray:
    """The number (from 1) of the weight with the largest gain; 0 for a context that is not retained."""
    return np.where(gains.max(axis=0) * math.log(10) >= CONTEXT_GAIN, gains.argmax(axis=0) + 1, 0).astype(np.uint8)


def _judged(batches: Iterator[pa.RecordBatch], level: int, frequent: float) -> Iterator[pa.RecordBatch]:
    """Counts of the words after each context over all groups, and whether the context is retained.

    The words after a ``frequent`` context are spread over many buckets, so
    each bucket only tells what it adds to the context's gain.
    """
    for rows in runs(batches, keys=1, at_least=1):
        columns = [list(c) for c in zip(*rows.column("parts").to_pylist(), strict=True)]
        contexts = [np.cumsum(_restored(c, np.uint64), dtype=np.uint64) for c in columns[0]]
        words, learned, totals, rounded = (
            np.concatenate([_restored(c, kind) for c in column])
            for column, kind in zip(columns[1:], (np.uint32, np.uint32, np.uint64, np.uint8), strict=True))
        lengths = list(map(len, contexts))
        distinct, at = np.unique(np.concatenate(contexts), return_inverse=True)
        pairs, first, place = np.unique(at.astype(np.uint64) << np.uint64(32) | words, return_index=True, return_inverse=True)
        owner, n = at[first], np.bincount(place, learned, len(pairs))
        total, shorter = totals[first].astype(np.float64), rounded[first] / -ROUNDING
        gains = np.stack([np.bincount(owner, n * (_mixed(shorter, np.maximum(n - 1, 0), total - 1, w * total) - shorter),
                                      len(distinct)) for w in SHORTER_WEIGHTS])
        weights = _best_weights(gains)
        kept = int((weights > 0).sum())
        spread = np.flatnonzero(np.bincount(owner, total > frequent, len(distinct)))
        weights[spread] = ELSEWHERE
        judged = dict(zip(distinct[spread].view(np.int64).tolist(), gains[:, spread].T.tolist(), strict=True))
        yield _reply(rows, level, lengths, [n[place].astype(np.uint32), weights[at]], kept, judged)


def _by_group(batches: Iterator[pa.RecordBatch], model: WordModel, spread: list[tuple[np.ndarray, np.ndarray]], bits: int,
              ask: bool) -> Iterator[pa.RecordBatch]:
    """Apply the contexts judged so far; then ``ask`` for those of one more word, or give the scores of all texts.

    ``spread`` has the frequent contexts of each length and their weights.
    """
    for row in (b.slice(i, 1) for b in batches for i in range(b.num_rows)):
        group, ids, words = (row.column(c)[0].as_py() for c in ("group", "ids", "words"))
        documents = row.column("documents")[0].values
        replies: dict[int, list] = {}
        for reply in sorted(row.column("replies")[0].as_py(), key=lambda r: (r["level"], r["bucket"])):
            replies.setdefault(reply["level"], []).append(reply["answers"])
        ids, hashes = _restored(ids), _hashes(_unpacked(words))
        lengths = documents.field("n_tokens").to_numpy()
        starts = np.cumsum(lengths) - lengths
        offsets = np.arange(len(ids)) - np.repeat(starts, lengths)
        learned = np.repeat(~documents.field("held_out").to_numpy(zero_copy_only=False), lengths)

        order = np.argsort(hashes, kind="stable")
        counts, spelling = np.zeros(len(order)), np.zeros(len(order), np.float32)
        counts[order], spelling[order] = (np.concatenate([_restored(a[i], k) for a in replies[0]])
                                          for i, k in enumerate((np.uint64, np.float32)))
        score = model.scores(counts, spelling)[ids]
        # Each text follows the end of another one, also the first.
        n, following = counts[ids], hashes[ids]
        first, contexts = counts[0], _before(following, hashes[0])
        at = np.arange(len(ids))
        for level in range(1, len(spread) + 1 + ask):
            # A context seen once has nothing to be judged by, and none begins before the end of another text.
            total = _before(n, first)
            at = at[(total[at] > 1) & (offsets[at] >= level - 1)]
            total = total[at]
            distinct, owner = np.unique(contexts[at], return_inverse=True)
            keys, once, place = np.unique(owner.astype(np.uint64) << np.uint64(32) | following[at] & np.uint64(0xFFFFFFFF),
                                          return_index=True, return_inverse=True)
            owner, words = owner[once], keys.astype(np.uint32)
            buckets = np.where(total[once] > model.total * FREQUENT, words >> np.uint32(32 - bits),
                               distinct[owner] >> np.uint64(64 - bits))
            order = np.argsort(buckets, kind="stable")
            if level > len(spread):
                values = (distinct[owner], words, np.bincount(place, learned[at], len(keys)).astype(np.uint32),
                          total[once].astype(np.uint64), np.clip(np.rint(score[at][once] * -ROUNDING), 0, 255).astype(np.uint8))
                values = [v[order] for v in values]
                yield _sent(group, buckets[order], lambda a, b, values=values: [
                    _squeezed(np.diff(values[0][a:b], prepend=np.uint64(0))), *(_squeezed(v[a:b]) for v in values[1:])])
                break
            found, weights = np.zeros(len(keys)), np.zeros(len(keys), np.uint8)
            if len(keys):
                found[order], weights[order] = (np.concatenate([_restored(a[i], k) for a in replies[level]])
                                                for i, k in enumerate((np.uint32, np.uint8)))
            elsewhere = weights == ELSEWHERE
            weights[elsewhere] = spread[level - 1][1][np.searchsorted(spread[level - 1][0], distinct[owner[elsewhere]])]
            n = np.zeros(len(ids))
            n[at] = found[place]
            kept = weights[place] > 0
            at, total = at[kept], total[kept]
            score[at] = _mixed(score[at], n[at], total, SHORTER_WEIGHTS[weights[place[kept]] - 1] * total)
            first, contexts = 0, _joined(_before(contexts, 0), _before(following, 0))
        else:
            sums = [np.add.reduceat(v, starts) for v in ((counts > 0)[ids].astype(np.int64), model.base(counts)[ids], score)]
            yield pa.RecordBatch.from_arrays([*documents.flatten(), *map(pa.array, sums)], [c.split()[0] for c in SCORED.split(", ")])


SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _symbols(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """How often each symbol follows each context in the distinct words of a task.

    Rows without a context count the words themselves: all tokens, distinct words, and those seen once and twice.
    """
    longest: Counter = Counter()
    words: Counter = Counter()
    for rows in runs(batches, keys=1, at_least=1):
        for word, n in _bucket_words(rows)[1].items():
            if n:
                words.update({"total": n, "distinct": 1, "once": n == 1, "twice": n == 2})
                spelled = START + word.decode().strip(END) + END
                longest.update([spelled[max(0, i - depth):i + 1] for i in range(1, len(spelled))])
    counts: Counter = Counter()
    for symbols, n in longest.items():
        for start in range(len(symbols)):
            counts[symbols[start:]] += n
    yield pa.RecordBatch.from_arrays(
        [pa.array([None] * len(words) + [s[:-1] for s in counts], pa.string()),
         pa.array([*words, *(s[-1] for s in counts)], pa.string()),
         pa.array([*words.values(), *counts.values()], pa.int64())], ["context", "symbol", "n"])


def learn_tree(counts: DataFrame, share: float = 2e-5, divergence: float = 20.0) -> SuffixTree:
    """A tree over the spelling of distinct words, from how often (``n``) a ``symbol`` follows a ``context`` in them.

    Contexts occur in a ``share`` of all places at least, so at most
    ``1 / share`` contexts of each length reach the driver, however large the
    corpus is.
    """
    places = counts.where("context = ''").agg(F.sum("n")).first()[0] or 0
    frequent = counts.groupBy("context").agg(F.sum("n").alias("total")).where(F.col("total") >= share * places)
    found: dict[str, dict[str, int]] = {}
    for row in counts.join(frequent, "context", "left_semi").toLocalIterator():
        found.setdefault(row["context"], {})[row["symbol"]] = row["n"]
    return grow_tree(found, divergence)


def held_out(doc_id: Column) -> Column:
    """Rows kept from learning: a tenth of all, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def _in_buckets(sent: DataFrame) -> DataFrame:
    return sent.repartition("bucket").sortWithinPartitions("bucket")


def _placed(rows: DataFrame, partitions: int) -> DataFrame:
    """``rows``, placed by group once: answers come to the groups, whose texts never move again.

    A checkpoint remembers how its rows are placed only if its plan is not adaptive.
    """
    conf, name = rows.sparkSession.conf, "spark.sql.adaptive.enabled"
    adaptive = conf.get(name)
    conf.set(name, "false")
    try:
        return rows.repartition(partitions, "group").checkpoint()
    finally:
        conf.set(name, adaptive)


def _written(rows: DataFrame, label: str) -> DataFrame:
    """``rows``, written to the shared folder and read again, so that a lost executor repeats nothing before them."""
    path = fresh_dir(rows.sparkSession, label) + "/rows.parquet"
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def score_texts(docs: DataFrame) -> DataFrame:
    """Log probabilities of every row of ``docs`` (``doc_id``, ``text``), learned from those not held out.

    Tokens are words between ASCII white space, with A-Z lower-cased, and one
    end per text; a null text is empty and so the end alone. Columns:
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``base_score`` (of a model of single tokens)
    and ``score`` (of the suffix tree), both as base-10 logarithms. To the
    first, all unseen words are one symbol; the tree scores each by its
    spelling. Repeated rows count each time; an empty
    table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work_root(spark)
    grouped = _placed(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), held_out(F.col("doc_id"))).mapInArrow(
        _grouped, GROUPED), max(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions()))
    tokens = grouped.agg(F.sum(F.aggregate("documents", F.lit(0).cast("long"), lambda n, d: n + d.n_tokens))).first()[0] or 0
    bits = max(BUCKET_BITS, (tokens // BUCKET_TOKENS).bit_length())

    asked = _in_buckets(grouped.select("group", "words", "learned").mapInArrow(lambda b: _asked_words(b, bits), SENT))
    symbols = _written(asked.mapInArrow(lambda b: _symbols(b, SPELLING_DEPTH), "context string, symbol string, n long").groupBy(
        "context", "symbol").agg(F.sum("n").alias("n")), "symbols")
    tree = spark.sparkContext.broadcast(learn_tree(symbols.where("context IS NOT NULL")))
    seen = {r.symbol: r.n for r in symbols.where("context IS NULL").collect()}
    once, twice = seen.get("once", 0), seen.get("twice", 0)
    model = WordModel(seen.get("total", 0), seen.get("distinct", 0),
                      min(0.9, max(0.1, once / (once + 2 * twice))) if once else 0.5)
    replies = _written(asked.mapInArrow(lambda b: _answered_words(b, tree.value), REPLY), "words")

    def told(spread: list, ask: bool, schema: str) -> DataFrame:
        by_group = replies.where("group IS NOT NULL").groupBy("group").agg(
            F.collect_list(F.struct("level", "bucket", "answers")).alias("replies"))
        return grouped.drop("learned").join(by_group.hint("shuffle_merge"), "group").mapInArrow(
            lambda b: _by_group(b, model, spread, bits, ask), schema)

    spread: list[tuple[np.ndarray, np.ndarray]] = []
    while len(spread) < CONTEXT_WORDS:
        level = len(spread) + 1
        judged = _written(_in_buckets(told(spread, True, SENT)).mapInArrow(
            lambda b, level=level: _judged(b, level, model.total * FREQUENT), REPLY), "contexts")
        gains = judged.where("context IS NOT NULL").groupBy("context").agg(
            F.array(*(F.sum(F.col("gains")[i]) for i in range(len(SHORTER_WEIGHTS)))).alias("gains")).collect()
        contexts = np.array([r.context for r in gains], np.int64).view(np.uint64)
        order = np.argsort(contexts)
        weights = _best_weights(np.array([r.gains for r in gains]).reshape(-1, len(SHORTER_WEIGHTS)).T)
        spread.append((contexts[order], weights[order]))
        replies = replies.unionByName(judged)
        if not weights.any() and not judged.agg(F.sum("kept")).first()[0]:
            break
    return told(spread, False, SCORED).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")
