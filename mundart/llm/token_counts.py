"""Count a tokenizer's tokens with a deterministic transducer compiled from its vocabulary.

Byte-pair merging looks at a whole word, but its outcome can be read left to
right: the tokens of a word's first bytes are those of a shorter beginning and
one more token, and which token that is depends only on the token before it.
A state therefore keeps, for every ending of the bytes read that could still
grow into a token, the token before that ending. Each transition is annotated
with the tokens it adds to the count (it may also take some back, when a
longer token replaces several). States are compiled when they first occur.

Long texts are counted in chunks. A chunk starts where a new word must start,
so every state at its end leads back to the initial state; the chunks' state
maps then compose by adding up their counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mundart.llm.tokenizers import WORD_PATTERN, ByteTokenizer
from mundart.session import ship_package

CHUNK_CHARS = 1 << 16
# Words and states kept in a worker; beyond that it starts afresh.
KEPT = 1_000_000
# A space between two other characters always begins a word.
WORD_START = re.compile(r"(?<=\S) (?=\S)")

# An ending of the bytes read, the token before it, and the tokens up to there less those of all bytes read.
Ending = tuple[bytes, bytes | None, int]


class CountingTransducer:
    """Counts the tokens of single words of a byte-pair vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.beginnings = {token[:i] for token in ranks for i in range(1, len(token))}
        self.follows: dict[tuple[bytes | None, bytes], bool] = {}
        self.reset()

    def reset(self) -> None:
        start: tuple[Ending, ...] = ((b"", None, 0),)
        self.numbers = {start: 0}
        self.states = [start]
        self.steps: list[dict[int, tuple[int, int]]] = [{}]

    def merged(self, piece: bytes) -> list[bytes]:
        """The tokens of a few bytes, by merging the pair of lowest rank until none is left."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while True:
            ranked = [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
            if not ranked:
                return parts
            at = min(ranked)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def may_follow(self, before: bytes | None, token: bytes) -> bool:
        """Whether two tokens stay as they are when they stand side by side."""
        known = self.follows.get((before, token))
        if known is None:
            pair = [token] if before is None else [before, token]
            known = self.follows[before, token] = self.merged(b"".join(pair)) == pair
        return known

    def compile_step(self, state: int, byte: int) -> tuple[int, int]:
        """The next state and the tokens added by one more byte."""
        longer = [(ending + bytes([byte]), before, count) for ending, before, count in self.states[state]]
        last, added = next((ending, count + 1) for ending, before, count in longer
                           if ending in self.ranks and self.may_follow(before, ending))
        following = (*((e, b, c - added) for e, b, c in longer if e in self.beginnings), (b"", last, 0))
        number = self.numbers.setdefault(following, len(self.states))
        if number == len(self.states):
            self.states.append(following)
            self.steps.append({})
        self.steps[state][byte] = number, added
        return number, added

    def count(self, word: bytes) -> int:
        state = total = 0
        for byte in word:
            step = self.steps[state].get(byte)
            state, added = step if step else self.compile_step(state, byte)
            total += added
        if len(self.states) > KEPT:
            self.reset()
        return total


class TokenCounter:
    """Counts the tokens of whole texts: special strings, then words, then bytes."""

    def __init__(self, tokenizer: ByteTokenizer) -> None:
        self.words = CountingTransducer(tokenizer.ranks)
        self.split = regex.compile(WORD_PATTERN)
        self.special = re.compile("|".join(map(re.escape, tokenizer.special)) or r"(?!)")
        self.known: dict[str, int] = {}

    def chunk(self, text: str) -> int:
        known, total = self.known, 0
        for word in self.split.findall(text):
            n = known.get(word)
            if n is None:
                n = known[word] = self.words.count(word.encode())
            total += n
        if len(known) > KEPT:
            known.clear()
        return total

    def count(self, text: str) -> int:
        parts = self.special.split(text)
        return len(parts) - 1 + sum(self.chunk(c) for part in parts for c in chunks(part))


def chunks(text: str, size: int = CHUNK_CHARS) -> Iterator[str]:
    """A text in pieces of about ``size`` characters that begin where a word must begin."""
    start = 0
    while len(text) - start > size:
        cut = WORD_START.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


# The tasks of a worker share what it has compiled.
_counter = lru_cache(maxsize=2)(TokenCounter)


def _counted(batches: Iterator[pa.RecordBatch], tokenizer: ByteTokenizer) -> Iterator[pa.RecordBatch]:
    counter = _counter(tokenizer)
    for batch in batches:
        counts = [counter.count(t.as_py() or "") for t in batch.column(2)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(counts, pa.int64())],
                                         ["doc_id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, tokenizer: ByteTokenizer, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for every row of ``docs``.

    Counts equal those of the tokenizer's own library without added special
    tokens; a special string inside a text is one token. Null and empty texts
    have no bytes and no tokens. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    counted = docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long"), text).mapInArrow(
        lambda b: _counted(b, tokenizer), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
