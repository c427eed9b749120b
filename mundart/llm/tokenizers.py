"""Byte-level BPE tokenisation inside Spark tasks, from a tokenizer's JSON file."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import regex

# The split of a text into words before merging, as byte-level tokenizers define it.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file below ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """Token ids of texts. The vocabulary travels with the task; each worker builds the encoder once."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]) -> None:
        self.ranks = ranks
        self.special = special
        self.digest = hashlib.sha256(repr((sorted(ranks.items()), special)).encode()).hexdigest()

    def __hash__(self) -> int:
        return hash(self.digest)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, ByteTokenizer) and self.digest == other.digest

    @classmethod
    def from_file(cls, path: str) -> "ByteTokenizer":
        """Read a byte-level BPE tokenizer whose ids follow the order of its merges."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        return cls(ranks, special)

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "special": self.special, "digest": self.digest}

    def ids(self, text: str) -> np.ndarray:
        """Ids of a text, special strings in it taken as their tokens."""
        try:
            return _encoding(self).encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # The encoder cannot split a run of several 100,000 blanks itself.
            return np.fromiter(self._ids_by_word(text), np.uint32)

    def _ids_by_word(self, text: str) -> Iterator[int]:
        encoding = _encoding(self)
        parts = regex.split(f"({'|'.join(map(regex.escape, self.special))})", text) if self.special else [text]
        for part in parts:
            if part in self.special:
                yield self.special[part]
            else:
                for word in regex.finditer(WORD_PATTERN, part):
                    yield from encoding._encode_single_piece(word[0].encode())


@lru_cache(maxsize=2)
def _encoding(tokenizer: ByteTokenizer):
    import tiktoken
    return tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=tokenizer.ranks,
                             special_tokens=tokenizer.special)
