"""Find every stretch of words that repeats itself, such as a line copied over and over.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are
equal) that holds the period at least twice and that no neighbouring word
continues. Runs are found on a grid: one of period ``q`` covers two
neighbouring multiples of ``q``, so it is enough to ask, for every period and
every such pair, how far the words after and before the two places agree.

Each question is answered by a difference cover: of every ``COVER`` places a
few are sampled so that any two places reach sampled ones by the same short
step. Only the suffixes at sampled places are sorted. A few words are compared
up to the sampled places; the rest is a range minimum over common prefixes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mundart.session import ship_package

# A perfect difference set: every difference modulo COVER occurs between two of the SAMPLED places.
COVER = 31
SAMPLED = (0, 1, 3, 8, 12, 18)
# Words of the documents whose suffixes are sorted together; a longer document has a sort of its own.
GROUP_WORDS = 1 << 20
# Pairs of places that are compared at a time.
PAIRS = 1 << 16

RESULT = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed binary"


class CommonPrefixes:
    """Answers how many words agree from two places of a text on; ``words`` are numbers, the last one unique."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = np.concatenate([words, np.full(COVER, -1, words.dtype)])
        sampled = np.zeros(COVER, bool)
        sampled[list(SAMPLED)] = True
        # By the distance of two places: the sampled residue that the first of them steps to.
        self.meeting = np.array([next(s for s in SAMPLED if sampled[(s + d) % COVER]) for d in range(COVER)])
        places = np.flatnonzero(np.resize(sampled, len(words)))
        self.index = np.full(len(words) + 1, -1, np.int32)
        self.index[places] = np.arange(len(places))
        levels = self._sorted(places)
        self.rank = levels[-1][1]
        order = np.empty(len(places), np.int64)
        order[self.rank] = np.arange(len(places))
        self.minima = [self._agreeing(places[order[:-1]], places[order[1:]], levels)]
        width = 1
        while 2 * width <= len(self.minima[0]):
            last = self.minima[-1]
            self.minima.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def _sorted(self, places: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Ranks of the sampled suffixes by their first COVER words, then by twice as many, until all differ."""
        order = np.arange(len(places))
        for step in reversed(range(COVER)):
            order = order[np.argsort(self.words[places[order] + step], kind="stable")]
        changed = np.zeros(len(places), bool)
        for step in range(COVER):
            column = self.words[places[order] + step]
            changed[1:] |= column[1:] != column[:-1]
        rank = np.empty(len(places), np.int64)
        rank[order] = np.cumsum(changed)
        levels = [(COVER, rank)]
        while len(places) and rank.max() + 1 < len(places):
            length = levels[-1][0]
            key = rank * (len(places) + 1) + self._ranked(places + length, rank) + 1
            rank = np.unique(key, return_inverse=True)[1]
            levels.append((2 * length, rank))
        return levels

    def _ranked(self, places: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The rank of each sampled place, -1 beyond the end of the text."""
        inside = places < len(self.index) - 1
        return np.where(inside, rank[self.index[np.where(inside, places, -1)]], -1)

    def _agreeing(self, a: np.ndarray, b: np.ndarray, levels: list[tuple[int, np.ndarray]]) -> np.ndarray:
        """How many words agree from the sampled places ``a`` and ``b`` on, by their ranks at every length."""
        total = np.zeros(len(a), np.int64)
        for length, rank in reversed(levels):
            same = self._ranked(a + total, rank) == self._ranked(b + total, rank)
            total += np.where(same, length, 0)
        return total + self._compared(a + total, b + total, np.full(len(a), COVER))

    def _compared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many of the next ``most`` words (at most COVER) agree, word by word."""
        agree = np.zeros(len(a), np.int64)
        left = np.flatnonzero(most > 0)
        for step in range(COVER):
            left = left[self.words[a[left] + step] == self.words[b[left] + step]]
            agree[left] += 1
            left = left[most[left] > step + 1]
            if not len(left):
                break
        return agree

    def agreeing(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words agree from ``a`` and ``b`` on (different places of the text)."""
        step = (self.meeting[(b - a) % COVER] - a) % COVER
        agree = self._compared(a, b, step)
        far = np.flatnonzero(agree == step)
        if len(far):
            i = self.rank[self.index[a[far] + step[far]]]
            j = self.rank[self.index[b[far] + step[far]]]
            low, high = np.minimum(i, j), np.maximum(i, j)
            level = np.frexp(high - low)[1] - 1
            common = np.empty(len(far), np.int64)
            for k in np.unique(level):
                at = level == k
                common[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << k)])
            agree[far] += common
        return agree


def _grid(first: int, n: int, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places ``a`` and periods ``p``, with the words at ``a`` and ``a + p`` equal, on every period's grid.

    ``first`` and ``n`` are the document's first place and its number of words.
    Short periods are compared grid by grid, long ones all together for each
    line of their grids, so that a document takes about twice the root of its
    length in steps.
    """
    text = words[first:first + n]
    short = min(int(n ** 0.5), n // 2)
    for p in range(1, short + 1):
        line = text[::p]
        a = (line[1:] == line[:-1]).nonzero()[0]
        if len(a):
            yield first + a * p, np.full(len(a), p)
    k = 0
    while (end := min(n // 2, (n - 1) // (k + 1))) > short:
        near = text[k * (short + 1):k * end + 1:k] if k else text[0]
        p = (text[(k + 1) * (short + 1):(k + 1) * end + 1:k + 1] == near).nonzero()[0]
        if len(p):
            p += short + 1
            yield first + k * p, p
        k += 1


def _likely(a: np.ndarray, p: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Whether three more words agree on one side: six neighbouring pairs do in every run of twelve words."""
    after, before = np.ones(len(a), bool), np.ones(len(a), bool)
    for step in (1, 2, 3):
        after &= words[a + step] == words[a + step + p]
        before &= words[a - step] == words[a - step + p]
    return after | before


def _distinct(found: np.ndarray) -> np.ndarray:
    """Rows of (start, length, period), each stretch once with its smallest period."""
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    fresh = np.ones(len(found), bool)
    fresh[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    return found[fresh]


def _in_chunks(pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for pair in pairs:
        held.append(pair)
        size += len(pair[0])
        if size >= PAIRS:
            yield np.concatenate([a for a, _ in held]), np.concatenate([p for _, p in held])
            held, size = [], 0
    if size:
        yield np.concatenate([a for a, _ in held]), np.concatenate([p for _, p in held])


def _laid_out(texts: list[np.ndarray]) -> tuple[np.ndarray, list[int]]:
    """All texts in a row and where each begins, with numbers of their own between them: nothing agrees across texts."""
    unique = max((int(t.max()) for t in texts if len(t)), default=0) + 1
    parts, firsts, at = [np.arange(unique, unique + 4)], [], 4
    unique += 4
    for i, text in enumerate(texts):
        firsts.append(at)
        parts += [text, [unique + i]]
        at += len(text) + 1
    unique += len(texts)
    return np.concatenate([*parts, np.arange(unique, unique + 4)]).astype(np.int64), firsts


def _candidates(first: int, n: int, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places and periods of a document that can lie in a run, some thousands at a time."""
    for a, p in _in_chunks(_grid(first, n, words)):
        good = _likely(a, p, words)
        if good.any():
            yield a[good], p[good]


def find_runs(texts: list[np.ndarray], at_least: int = 12) -> list[np.ndarray]:
    """Per text (words as numbers from 0): its runs of ``at_least`` words, rows of (start, length, period) by start."""
    if at_least < 12:
        raise ValueError("runs are searched from 12 words on")
    words, firsts = _laid_out(texts)
    repetitive = [i for i, (first, text) in enumerate(zip(firsts, texts, strict=True))
                  if len(text) >= at_least and any(True for _ in _candidates(first, len(text), words))]
    results = [np.zeros((0, 3), np.int64)] * len(texts)
    if not repetitive:
        return results
    words, firsts = _laid_out([texts[i] for i in repetitive])
    after, before = CommonPrefixes(words), CommonPrefixes(words[::-1].copy())
    last = len(words) - 1
    for i, first in zip(repetitive, firsts, strict=True):
        runs, longest = results[i], (0, 0, 1)
        for a, p in _candidates(first, len(texts[i]), words):
            # Inside a known run, multiples of its period lead to that run again.
            start, length, period = longest
            new = (a - first < start) | (a - first + p >= start + length) | (p % period != 0)
            a, p = a[new], p[new]
            if not len(a):
                continue
            right = after.agreeing(a, a + p)
            left = before.agreeing(last - a + 1, last - a - p + 1)
            length = left + p + right
            found = np.stack([a - left - first, length, p], axis=1)
            runs = _distinct(np.concatenate([runs, found[(length >= 2 * p) & (length >= at_least)]]))
            if len(runs):
                longest = tuple(runs[np.argmax(runs[:, 1])])
        results[i] = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return results


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by a space, each run cut down to its first period."""
    if not len(runs):
        return b" ".join(words)
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0))


def _searched(batches: Iterator[pa.RecordBatch], at_least: int) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def finished(rows: list[tuple[object, list[bytes], np.ndarray]]) -> pa.RecordBatch:
        runs = find_runs([numbers for _, _, numbers in rows], at_least)
        counts = np.cumsum([0, *map(len, runs)])
        flat = np.concatenate(runs)
        spans = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], fields=list(kind.value_type))
        texts = [_collapsed(words, found) for (_, words, _), found in zip(rows, runs, strict=True)]
        return pa.RecordBatch.from_arrays(
            [pa.array([key for key, _, _ in rows], pa.int64()), pa.ListArray.from_arrays(pa.array(counts, pa.int32()), spans),
             pa.array(texts, pa.binary())], ["doc_id", "runs", "collapsed"])

    rows, size = [], 0
    # Words are numbered anew in every document, as documents are never compared.
    numbered: defaultdict[bytes, int] = defaultdict()
    numbered.default_factory = numbered.__len__
    for batch in batches:
        for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            words = (text.as_py() or b"").split()
            if rows and size + len(words) > GROUP_WORDS:
                yield finished(rows)
                rows, size = [], 0
            numbered.clear()
            rows.append((key, words, np.fromiter(map(numbered.__getitem__, words), np.int64, len(words))))
            size += len(words)
    if rows:
        yield finished(rows)


def repeated_stretches(docs: DataFrame, at_least: int = 12) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every row of ``docs`` (``doc_id``, ``text``).

    ``runs`` lists the stretches of ``at_least`` words (12 or more) that repeat
    themselves, as (``start``, ``length``, ``period``) in words, by start and
    period; ``collapsed`` is the text's words joined by one space, each run
    reduced to its first period. Words are parted by ASCII white space. A null
    or empty text has no runs and an empty ``collapsed``; repeated rows are
    each answered, a null ``doc_id`` stays null, other columns are ignored and
    an empty table gives no rows. Documents are independent, so nothing is
    shuffled; a task holds one document, or several of GROUP_WORDS words
    together, and about 150 bytes for each of their words.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    found = rows.mapInArrow(lambda batches: _searched(batches, at_least), RESULT)
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_digests(found: DataFrame) -> DataFrame:
    """Per row of ``repeated_stretches``: its number of runs, the longest one, and digests of runs and text.

    Of equally long runs the first counts, then the one with the smaller
    period; its columns are null where a document has no run.
    ``exponent_milli`` is a thousand times length by period, rounded down.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"),
                                                              (-r["period"]).alias("short"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.back")).alias("start"),
        F.col("best.length").alias("length"), (-F.col("best.short")).alias("period"),
        F.expr("1000 * best.length div -best.short").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
