"""Scores, surrogates, embeddings and graph components on small made-up tables."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from mundart.llm import neighbours, similar_vectors, suffix_tree, surrogates, toxicity
from mundart.llm.components import connected_components
from tests.llm.test_documents import ODD_TEXTS, WORDS, prose, table, words

KEY = b"test key"


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def odd_vectors(start):
    """Vectors that take no part, made up for the test."""
    return [(start, None, 1), (start + 1, [0.0] * 8, 1), (start + 2, [1.0, None] * 4, 1),
            (start + 3, [math.nan] * 8, 1), (start + 4, [math.inf] + [1.0] * 7, 1), (start + 5, [], None)]


def cosine(a, b):
    a, b = np.array(a, dtype=float), np.array(b, dtype=float)
    return float(a @ b / math.sqrt(a @ a) / math.sqrt(b @ b))


# --- graph components ----------------------------------------------------------------------


def test_components_of_paths_stars_and_repeated_edges(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(300, 400)]
    links = [*path, *star, (5, 5), (9, 8), (8, 9), (9, 8), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 100 for i in range(101, 161)} | {i: 7 for i in range(300, 400)} | {9: 8}
    assert {k: v for k, v in found.items() if k != v} == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


# --- embeddings ----------------------------------------------------------------------------


def test_similar_groups_match_all_pairs(spark):
    random = np.random.default_rng(1)
    centres = random.standard_normal((30, 8))
    rows = [(i, (centres[i % 30] + 0.02 * random.standard_normal(8)).tolist(), i % 3) for i in range(300)]
    rows += [(300 + i, rows[0][1], 0) for i in range(5)] + odd_vectors(400)
    got = {r.vec_id: r for r in similar_vectors.similar_groups(vectors(spark, rows), recall=0.9999).collect()}
    assert len(got) == len(rows)
    for vec_id, v, _ in rows[:305]:
        linked = [i for i, w, _ in rows[:305] if i != vec_id and cosine(v, w) >= 0.95]
        assert got[vec_id].n_links == len(linked)
        assert got[vec_id].component_id <= min([vec_id, *linked])
        assert all(got[i].component_id == got[vec_id].component_id for i in linked)
    for vec_id, _, _ in rows[305:]:
        assert (got[vec_id].n_links, got[vec_id].component_id, got[vec_id].kept) == (0, vec_id, True)


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "BLOCK_ROWS", 16)
    rows = [(i, [1.0, i / 10_000, 0.0], 0) for i in range(100)]
    got = similar_vectors.similar_groups(vectors(spark, rows)).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(99, 0)}


def test_nearest_neighbours_reach_their_recall(spark):
    random = np.random.default_rng(2)
    rows = [(i, random.standard_normal(8).astype("f4").tolist(), 0) for i in range(2000)]
    rows += [(2001, rows[0][1], 0), (2002, rows[0][1], 0), (2003, [1.0, 2.0], 0), *odd_vectors(2050)]
    found = defaultdict(list)
    for r in neighbours.nearest(vectors(spark, rows)).collect():
        found[r.query_id].append(r)
    assert sorted(found) == list(range(0, 2000, 50))
    hits = 0
    for query, rs in found.items():
        rs.sort(key=lambda r: r.rank)
        assert [r.rank for r in rs] == [1, 2, 3, 4, 5]
        true = sorted(((-cosine(rows[query][1], v), i) for i, v, _ in rows[:2002] if i != query))[:5]
        hits += len({i for _, i in true} & {r.vec_id for r in rs})
        assert all(abs(r.score - cosine(rows[query][1], dict((i, v) for i, v, _ in rows)[r.vec_id])) < 1e-12 for r in rs)
    assert [r.vec_id for r in found[0][:2]] == [2001, 2002]
    assert hits >= 0.9 * 5 * len(found)
    assert neighbours.nearest(vectors(spark, rows[:3])).count() == 2
    assert neighbours.nearest(vectors(spark, [])).count() == 0


# --- toxicity ------------------------------------------------------------------------------


def test_clauses_weigh_more_than_words():
    weights = {"fool": 6.0}
    def weigh(clause):
        return toxicity.clause_weight(clause.split(), weights)
    assert weigh("you fool") > weigh("a fool") > 0
    assert weigh("not a fool") == 0
    assert 0 < weigh("she said fool") < weigh("she is fool")
    assert weigh("nothing here") == 0


def test_held_out_toxic_documents_are_found(spark):
    """The insults are invented; labels mark the texts that hold one."""
    texts = [prose(i, 30) + (f", you grumbor{'abc'[i // 6 % 3]} thing." if i % 6 == 0 else ".") for i in range(600)]
    docs = table(spark, [*texts, *ODD_TEXTS])
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(600)] + [(3, None)], "doc_id long, toxic int")
    rows = toxicity.score_documents(docs, labels).collect()
    assert len(rows) == 610
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1
        assert r.predicted == (r.score >= 0.7) == (r.doc_id < 600 and r.doc_id % 6 == 0)
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 510
    assert toxicity.score_documents(docs, labels.limit(0)).where("predicted = 1").count() == 0


def test_long_clean_texts_with_harmless_threat_words_stay(spark):
    """The threats and the harmless sentences are made up for the test."""
    harmless = "They burn wood. He beat the eggs. It would destroy them. "
    texts = [prose(i, 30) + (". I will kill you." if i % 6 == 0 else ". He beat the eggs." if i % 6 == 1 else ".")
             for i in range(600)]
    docs = table(spark, [*texts, (prose(1, 50) + ". " + harmless) * 40])
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(600)], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in toxicity.score_documents(docs, labels).collect()}
    assert rows[600].predicted == 0
    assert all(rows[i].predicted == (i % 6 == 0) for i in range(600))
    lexicon = toxicity.learn_lexicon(docs, labels)
    assert lexicon.weights["kill!"] > 0 and "beat!" not in lexicon.weights


# --- surrogates ----------------------------------------------------------------------------


# Made-up personal data.
PRIVATE = ["anna.k7@mail4.example.com", "+1 (017) 555-7713", "97.51.17.173", "4952935900253052",
           "04dbebab91ab85687d33eeaaf9ac699e1188f962", "123-45-6789",
           "+49 30 1234567", "030 12345678", "(030) 1234567", "0171/1234567", "+33 1 23 45 67 89", "01 23 45 67 89",
           "01.23.45.67.89", "+34 912 345 678", "91 234 56 78", "612 34 56 78", "+44 20 7946 0958",
           "2001:db8::8a2e:370:7334", "2001:0DB8:0000:0000:0000:8A2E:0370:7334", "fe80::1"]


@pytest.mark.parametrize("size", [1, 2, 3, 10, 777])
def test_permutations_move_every_number(size):
    made = [surrogates.permuted(i, size, KEY, "t") for i in range(size)]
    assert sorted(made) == list(range(size)) and (size == 1 or all(a != b for a, b in enumerate(made)))


@pytest.mark.parametrize("value", PRIVATE)
def test_surrogates_keep_type_and_format(value):
    text, found = surrogates.replaced(f"Write to {value} now, or {value}.", KEY)
    made = found[0][3]
    assert value not in text and text == f"Write to {made} now, or {made}."
    assert surrogates.replaced(f"x {made} y", KEY)[1][0][0] == found[0][0]
    assert surrogates.surrogate(found[0][0], value, b"other key") != made


def test_names_keep_gender_and_form():
    text, found = surrogates.replaced("Frau Anna Keller met Herr Peter Novák and Mrs Keller.", KEY)
    assert [f[0] for f in found] == ["name"] * 3
    assert found[0][3].split()[0] in surrogates.FIRST_NAMES["female"]
    assert found[1][3].split()[0] in surrogates.FIRST_NAMES["male"]
    assert found[0][3].split()[1] == found[2][3]
    assert text.startswith("Frau ") and "Keller" not in text


@pytest.mark.parametrize("title", ["Dr", "Dr.", "M.", "Mme", "Sra.", "Sr.", "Prof.", "Mr", "Herr Dr."])
def test_every_mention_of_a_name_has_its_surrogate(title):
    """The people are made up for the test."""
    text, found = surrogates.replaced(f"Smith-Jones wrote. {title} Peter Smith-Jones left. Peter Smith's car, and Jones.", KEY)
    first, last = found[2][3].split() if found[0][2] == "Smith" else (None, None)
    one, two = last.split("-")
    assert text == f"{last} wrote. {title} {first} {last} left. {first} {one}'s car, and {two}."
    assert not {"Peter", "Smith", "Jones"} & set(re.findall(r"\w+", text))


@pytest.mark.parametrize("text", ["On 01.02.2024 10:30 it rained", "12:30:45 and std::vector", "0.123456789 or 1,012,345,678",
                                  "2024-01-02 03:04:05", "M. or Dr. left"])
def test_dates_times_and_numbers_stay(text):
    assert surrogates.replaced(text, KEY) == (text, [])


def test_common_words_after_a_title_stay_elsewhere():
    text, _ = surrogates.replaced("He saw the Dr. The next day The Hague called.", KEY)
    assert text.startswith("He saw the Dr. ") and text.endswith(" next day The Hague called.")


def test_distinct_values_stay_distinct_over_a_corpus(spark):
    texts = [f"{i}@x.org and u{i % 40}@mail.example.com, 10.0.{i % 200}.7, Mr {WORDS[i % 12].title()}" for i in range(800)]
    docs = table(spark, [*texts, *ODD_TEXTS])
    assert surrogates.colliding_surrogates(docs, KEY).count() == 0
    out = surrogates.with_surrogates(docs, KEY, count="entities")
    assert out.columns == [*docs.columns, "entities"]
    rows = {r.doc_id: r for r in out.collect()}
    assert rows[800].text is None and [rows[i].text for i in range(801, 810)] == ODD_TEXTS[1:]
    assert rows[3].entities == 4


def test_numbers_in_prose_are_no_phone_numbers():
    # Numbers made up for the test.
    for text in ("In 2019 2020 2021 sales rose.", "See pages 123 456 789 there."):
        assert surrogates.replaced(text, KEY) == (text, [])
    for text in ("Call 030 555 7713 now", "tel: 555 777 1234", "(017) 555-7713", "555-777-1234"):
        assert surrogates.replaced(text, KEY)[1], text


def test_a_first_name_shows_a_name_without_title():
    text, found = surrogates.replaced("My name is Anna Keller. Keller is a common name, and Anna went home.", KEY)
    assert "Keller" not in text and "Anna" not in text and len(found) == 3


def test_surrogates_depend_on_a_secret_key(spark):
    docs = spark.createDataFrame([(1, "Write to ann@example.org")], "doc_id long, text string")
    runs = [surrogates.with_surrogates(docs, key).first().text for key in (None, None, KEY, KEY)]
    assert runs[0] != runs[1] and runs[2] == runs[3] and len(set(runs)) == 3


def test_shared_surrogates_are_refused(spark, monkeypatch):
    docs = table(spark, ["1@x.org", "2@x.org"])
    shared = spark.createDataFrame([("email", "3@y.org", 2)], "kind string, surrogate string, values long")
    monkeypatch.setattr(surrogates, "colliding_surrogates", lambda docs, key: shared)
    with pytest.raises(ValueError, match="another key"):
        surrogates.with_surrogates(docs, KEY)


# --- text probabilities --------------------------------------------------------------------


def test_spelling_probabilities_sum_to_one():
    counts = defaultdict(Counter)
    for word in ("ab", "abba", "b", "baab", ""):
        spelled = suffix_tree.START + word + suffix_tree.END
        for i in range(1, len(spelled)):
            for j in range(max(0, i - 2), i + 1):
                counts[spelled[j:i]][spelled[i]] += 1
    tree = suffix_tree.grow_tree(counts, divergence=0.1)
    symbols = ["a", "b", suffix_tree.END]
    for context in ("", "a", "ab", suffix_tree.START, "zz"):
        seen = sum(tree.probability(context, s) for s in symbols)
        unseen = tree.probability(context, "z") * suffix_tree.CHARACTERS
        assert seen + unseen == pytest.approx(1, abs=1e-5)


def test_scores_match_counts_and_beat_single_tokens(spark):
    texts = ODD_TEXTS + [prose(s, 30) + f" rare{s}" for s in range(400)]
    got = {r.doc_id: r for r in suffix_tree.score_texts(table(spark, texts)).collect()}
    tokens = [[re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(t)] + ["\n"] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    counts = Counter(w for ws, h in zip(tokens, held) if not h for w in ws)
    n, v = sum(counts.values()), len(counts)
    for i, ws in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in ws)
        assert (got[i].held_out, got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (
            held[i], len(ws), sum(w in counts for w in ws), n)
        assert got[i].base_score == pytest.approx(base)
    unseen = [got[i] for i in range(len(texts)) if held[i]]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert suffix_tree.score_texts(table(spark, texts).limit(0)).count() == 0


def test_unseen_words_score_by_their_spelling(spark):
    """The random strings are made up for the test."""
    held = [i for i in range(400) if zlib.crc32(str(i).encode()) % 10 == 0]
    texts = [prose(s, 30) for s in range(400)]
    texts[held[0]] = "qzxvkw9 jjqhzx# vvkq7zz"
    texts[held[1]] = "oakelm ashfir boxmay"
    texts[held[2]] = "oak elm ash"
    texts[held[3]] = "\u4e00" * 5000
    got = {r.doc_id: r for r in suffix_tree.score_texts(table(spark, texts)).collect()}
    junk, joined, plain, long = (got[i].score for i in held[:4])
    assert got[held[0]].n_known == got[held[1]].n_known == 1
    assert -math.inf < long < junk < joined < plain


def test_word_order_counts(spark):
    """Pairs of words that always stand together, made up for the test, score higher than the same words mixed."""
    pairs = [f"{a}{b}x {a}{b}y" for a in WORDS for b in "abc"]
    texts = [" ".join(pairs[zlib.crc32(f"{s} {i}".encode()) % len(pairs)] for i in range(20)) for s in range(400)]
    held = [i for i in range(400) if zlib.crc32(str(i).encode()) % 10 == 0]
    texts[held[1]] = " ".join(sorted(texts[held[0]].split(), key=lambda w: w[::-1]))
    got = {r.doc_id: r for r in suffix_tree.score_texts(table(spark, texts)).collect()}
    ordered, mixed = got[held[0]], got[held[1]]
    assert ordered.base_score == pytest.approx(mixed.base_score)
    assert ordered.score > mixed.score + 10
