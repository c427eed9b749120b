"""Document operators against brute-force versions on small made-up tables."""

from __future__ import annotations

import itertools
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from mundart.llm import mixing, packing, shards, simhash, token_counts
from mundart.llm.tokenizers import ByteTokenizer, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "oak elm ash fir yew bay fig gum box may tea sal".split()


def prose(seed: int, n: int) -> str:
    return " ".join(WORDS[(seed * 7 + i * i * (seed % 5 + 1) + i) % len(WORDS)] for i in range(n))


def table(spark, texts, sources=("a", "b", None)):
    """Made-up documents, with columns that clash with names used inside the operators."""
    rows = [(i, t, "en", sources[i % len(sources)], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS size", "'x' AS word", "2 AS `group`", "3 AS score", "4 AS document", "5 AS id", "6 AS copies")


ODD_TEXTS = [None, "", "   ", "one", "ONE", prose(1, 40), prose(1, 40), prose(2, 3000), "naïve Straße x", "\n\t"]


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return ByteTokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# --- near-duplicates -----------------------------------------------------------------------


def slow_print(text):
    found = [w.translate({c: c + 32 for c in range(65, 91)}) for w in words(text)]
    if not found:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i:i + 4]).encode(), 42) for i in range(max(1, len(found) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    base = prose(3, 400).split()
    near = [" ".join(base[:i] + ["odd"] + base[i + 1:]) for i in range(0, 400, 40)]
    texts = ODD_TEXTS + near + [prose(s, 60) for s in range(20)]
    got = {r.doc_id: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    prints = [slow_print(t) for t in texts]
    assert [int(got[i].fingerprint, 16) for i in range(len(texts))] == prints
    smallest = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    assert [got[i].component_id for i in range(len(texts))] == smallest


@pytest.mark.parametrize("max_bits", [1, 4, 7])
def test_posting_masks_cover_every_difference(max_bits):
    """However the differing bits fall on bytes, one index key stays whole."""
    masks = simhash.posting_masks(max_bits)
    for touched in itertools.combinations(range(8), max_bits):
        changed = sum(0xFF << 8 * p for p in touched)
        assert any(not mask & changed for mask in masks)


def test_one_of_each_group_stays(spark):
    docs = table(spark, ODD_TEXTS).unionAll(table(spark, ODD_TEXTS))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 5, 7, 8]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_with_one_id_both_stay(spark):
    texts = [(7, prose(1, 80)), (7, prose(2, 90)), (7, prose(2, 90)), (8, prose(1, 80)), (9, prose(4, 70)), (None, "x")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert sorted(map(str, simhash.drop_near_duplicates(docs).collect())) == sorted(
        map(str, docs.where("doc_id IS NULL OR doc_id <> 8").distinct().collect()))


# --- tokens and packing --------------------------------------------------------------------


def test_extreme_texts_have_the_ids_of_the_tokenizers_library(tokenizer):
    from tokenizers import Tokenizer
    reference = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    for text in ["a " + " " * 2_000_000 + "b<|endoftext|>don't", "ab" * 500_000, "\n" * 1_000_000, *map(str, ODD_TEXTS)]:
        assert tokenizer.ids(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_token_counts_equal_the_encoder(spark, tokenizer):
    texts = ODD_TEXTS + ["a<|endoftext|> b", "don't  STOP\n\n now", "12 345!!??", "x" * 3000, "日本語 🎉🎉", " " * 99,
                         "ab " * 40_000]
    got = {r.doc_id: r for r in token_counts.count_tokens(table(spark, texts), tokenizer).collect()}
    for i, text in enumerate(texts):
        n = len(tokenizer.ids(text or ""))
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((text or "").encode()), n > 512)


def test_long_texts_are_cut_where_words_begin(tokenizer):
    text = "one  two <|endoftext|> three " * 50
    parts = list(token_counts.chunks(text, 40))
    assert "".join(parts) == text and len(parts) > 10
    assert sum(len(tokenizer.ids(p)) for p in parts) == len(tokenizer.ids(text))


@pytest.mark.parametrize("capacity", [16, 1024])
def test_pieces_restore_documents_and_fill_sequences(spark, tokenizer, capacity):
    texts = ODD_TEXTS + [prose(s, 5 + 13 * s) for s in range(60)]
    docs = table(spark, texts).repartition(5)
    rows = packing.pack(docs, tokenizer, capacity).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = [*tokenizer.ids(text or "").tolist(), 0]
        at = 0
        for r in sorted(by_doc[i], key=lambda r: r.start):
            part = b"".join(n.to_bytes(4, "little") for n in ids[at:at + r.length])
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, zlib.crc32(part), len(ids))
            at += r.length
        assert at == len(ids)
    total = 0
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= capacity
        total += at
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    assert len(by_sequence) <= total / capacity * 1.05 + 2
    assert packing.pack(docs.limit(0), tokenizer).count() == 0


# --- shards --------------------------------------------------------------------------------


def test_a_new_shard_takes_records_only_into_itself(spark):
    texts = ODD_TEXTS + [f"text {i}" for i in range(500)]
    rows = shards.shard_documents(table(spark, texts), shards=7).collect()
    more = {r.doc_id: r.shard for r in shards.shard_documents(table(spark, texts), shards=8).collect()}
    slots = defaultdict(list)
    for r in rows:
        assert r.grown_shard == more[r.doc_id] and r.grown_shard in (r.shard, 7)
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 7
    assert min(map(len, slots.values())) > 40
    assert shards.shard_documents(table(spark, texts).limit(0)).count() == 0


def test_heavier_shards_take_more(spark):
    ids = spark.range(20_000)
    shares = Counter(r.shard for r in shards.shard_records(ids, "id", [1.0, 3.0]).collect())
    assert 0.72 < shares[1] / 20_000 < 0.78


# --- mixing --------------------------------------------------------------------------------


def test_budgets_are_fitted_exactly_where_they_can_be():
    for counts, budget in (({3: 5, 7: 2, 50: 1}, 29), ({2: 10}, 7), ({9: 1}, 5), ({9: 1}, 4), ({1: 3}, 99), ({4: 1}, 0)):
        taken = mixing.fit_budget(counts, budget)
        assert all(0 <= taken.get(s, 0) <= n for s, n in counts.items())
        sums = {sum(s * k for s, k in zip(counts, chosen)) for chosen in itertools.product(
            *(range(n + 1) for n in counts.values()))}
        total = sum(s * k for s, k in taken.items())
        assert abs(total - budget) == min(abs(x - budget) for x in sums)


def test_sources_reach_their_targets(spark):
    texts = ODD_TEXTS + [prose(s, 1 + s % 50) for s in range(900)]
    sources = ("b", "a", "a", "a", "a", "c", None)
    docs = table(spark, texts, sources)
    rows = mixing.mix(docs).collect()
    assert rows and sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix(docs.repartition(3)).collect()))
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        source = sources[r.doc_id % len(sources)]
        assert r.size == len(words(texts[r.doc_id])) and r.taken == r.size * r.copies <= 3 * r.size
        size[source] += r.size
        taken[source] += r.taken
        target[source] = r.target
    assert abs(sum(target.values()) - sum(size.values())) < 1e-6
    weight = {"a": 5, "b": 2, "c": 1, None: 5}
    free = {s for s in target if target[s] < 3 * size[s] - 1e-6}
    assert len({round(target[s] / weight[s], 6) for s in free}) == 1
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mixed_documents_repeat_as_often_as_taken(spark):
    docs = table(spark, ODD_TEXTS + [prose(s, 20) for s in range(50)])
    copies = {r.doc_id: r.copies for r in mixing.mix(docs).collect()}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({k: v for k, v in copies.items() if v})
