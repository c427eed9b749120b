"""Concordance context against a sequential scan, and corpus positions' laws."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mundart.corpus import Corpus
from mundart.operators import search as se
from mundart.plans import export as ex


def positions_of(spark, corpus_dir):
    c = Corpus.from_parquet(spark, corpus_dir)
    files = ex.transcript_files(c).select("transcript_id", F.col("file_name").alias("file_id"))
    return se.corpus_positions(se.lowercase_attribute(c.placed_token_lines), files)


def brute_force(rows, is_hit, width):
    by_file = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.corpus_pos):
        by_file[r.file_id].append(r)
    out = set()
    for file_rows in by_file.values():
        for i, r in enumerate(file_rows):
            if is_hit(r):
                left = [x.word for x in file_rows[max(0, i - width):i] if x.word is not None]
                right = [x.word for x in file_rows[i + 1:i + 1 + width] if x.word is not None]
                out.add((r.corpus_pos, r.file_id, " ".join(left), r.word, " ".join(right)))
    return out


@pytest.mark.parametrize("width", [1, 5])
def test_concordance_matches_sequential_scan(spark, sf0001, width):
    pos = positions_of(spark, sf0001).cache()
    rows = pos.select("corpus_pos", "file_id", "word", "pos").collect()
    got = {tuple(r) for r in se.concordance(pos, F.col("pos") == "PROPN", width).collect()}
    assert got == brute_force(rows, lambda r: r.pos == "PROPN", width)


def test_concordance_on_odd_rows(spark, odd):
    pos = positions_of(spark, odd).cache()
    rows = pos.select("corpus_pos", "file_id", "word", "pos").collect()
    got = {tuple(r) for r in se.concordance(pos, F.col("pos") == "NOUN", 3).collect()}
    assert got == brute_force(rows, lambda r: r.pos == "NOUN", 3)


def test_corpus_positions_are_dense_and_follow_file_order(spark, sf0001):
    rows = positions_of(spark, sf0001).select("corpus_pos", "file_id", "utt_no", "token_pos").collect()
    assert sorted(r.corpus_pos for r in rows) == list(range(len(rows)))
    ordered = sorted(rows, key=lambda r: r.corpus_pos)
    keys = [(r.file_id, r.utt_no, r.token_pos) for r in ordered]
    assert keys == sorted(keys)
