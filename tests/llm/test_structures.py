"""Periodic runs, URL rules and the conversation trie against brute-force versions on small made-up tables."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from mundart.llm import conversation_trie as trie
from mundart.llm import periodic_runs, url_rules

# --- periodic runs -------------------------------------------------------------------------


def slow_runs(words, at_least=12):
    """Every run by comparing the words at all distances."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(at_least, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_sampled_places_meet_at_every_distance():
    differences = {(a - b) % periodic_runs.COVER for a in periodic_runs.SAMPLED for b in periodic_runs.SAMPLED}
    assert differences == set(range(periodic_runs.COVER))


def test_common_prefixes_match_direct_comparison():
    draw = random.Random(3)
    words = np.array([draw.randrange(2) for _ in range(400)] * 2 + [7])
    prefixes = periodic_runs.CommonPrefixes(words)
    a, b = (np.array(x) for x in zip(*[(i, j) for i in range(0, 800, 7) for j in range(0, 800, 11) if i != j]))
    for i, j, n in zip(a, b, prefixes.agreeing(a, b)):
        same = words[i:i + len(words) - max(i, j)] == words[j:j + len(words) - max(i, j)]
        assert n == (len(same) if same.all() else same.argmin())


def test_runs_match_brute_force():
    draw = random.Random(1)
    for _ in range(200):
        texts = []
        for _ in range(3):
            words = [draw.randrange(draw.choice([1, 2, 3, 40])) for _ in range(draw.randrange(160))]
            if len(words) > 20:
                at = draw.randrange(len(words))
                period = 1 + draw.randrange((len(words) - at) // 2 + 1)
                for i in range(at + period, len(words)):
                    words[i] = words[i - period]
            texts.append(words)
        for words, found in zip(texts, periodic_runs.find_runs([np.array(t, np.int64) for t in texts])):
            assert [tuple(r) for r in found.tolist()] == slow_runs(words)


def test_one_word_repeated_very_often_is_one_run():
    assert periodic_runs.find_runs([np.zeros(200_000, np.int64)])[0].tolist() == [[0, 200_000, 1]]


def test_repeated_stretches_of_odd_texts(spark):
    line = "buy now at the shop "
    texts = [None, "", " \t\n", "a b c", line * 4, line * 4, "x " + "na " * 30 + "end", "ü " * 12]
    docs = spark.createDataFrame([(i if i != 5 else 4, t, 1, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs int, collapsed string")
    rows = sorted(periodic_runs.repeated_stretches(docs).collect(), key=lambda r: r.doc_id)
    assert [[tuple(r) for r in row.runs] for row in rows] == [
        [], [], [], [], [(0, 20, 5)], [(0, 20, 5)], [(1, 30, 1)], [(0, 12, 1)]]
    assert [row.collapsed for row in rows] == ["", "", "", "a b c", line.strip(), line.strip(), "x na end", "ü"]
    digests = {r.doc_id: r for r in periodic_runs.run_digests(periodic_runs.repeated_stretches(docs)).collect()}
    assert tuple(digests[4])[1:6] == (1, 0, 20, 5, 4000)
    assert digests[4].runs_sha256 == hashlib.sha256(b"0,20,5\n").hexdigest()
    assert tuple(digests[0])[1:6] == (0, None, None, None, None)
    assert periodic_runs.repeated_stretches(docs.limit(0)).count() == 0


# --- URL rules -----------------------------------------------------------------------------

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de", "block"), ("shop.example.com/*/ads/", "block"),
         ("Example.org", "block"), ("a.b/x*y", "block"), ("a.b/x*y", "allow"), (None, "block"), ("/only/", "block")]
URLS = [None, "", "example.net/en/1", "https://WWW.Example.NET/en/1?x#y", "http://example.net", "http://example.net/de/",
        "http://notexample.com/de/1", "http://m.example.com/design", "http://example.com/DE/", "ftp://shop.example.com/1/2/ads/z",
        "http://shop.example.com/ads/", "http://example.org?x", "http://example.org.uk/", "http://a.b/x/../y", "http://a.b/xz",
        "://net/", "http://a://net/", "http://example.org/" + "p/" * 3000]


def slow_verdict(url):
    after = (url or "").partition("://")[2]
    end = min((after.find(c) for c in "/?#" if c in after), default=len(after))
    host, path = after[:end].lower(), after[end:].partition("?")[0].partition("#")[0]
    best = (0, None, "allow")
    for rule, verdict in RULES:
        name, _, rest = (rule or "/").partition("/")
        parts = (rule or "")[len(name):].split("*")
        name = name.lower()
        at = 0 if path.startswith(parts[0]) else -1
        for part in parts:
            at = path.find(part, at) + len(part) if at >= 0 and part in path[at:] else -1
        if name and at >= 0 and (host == name or host.endswith("." + name)):
            best = max(best, (len(rule), name + rule[len(name):], verdict), key=lambda b: (b[0], b[1] or "", b[2]))
    return host, path, best[1], best[2]


def test_urls_match_trying_every_rule(spark):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate([*URLS, *URLS[:6]])],
                                  "page_id long, url string, host string, token string")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    found = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == {i: slow_verdict(u) for i, u in enumerate([*URLS, *URLS[:6]])}
    same = pages.selectExpr("1 AS page_id", "'http://x.net/' AS url")
    assert url_rules.judge_urls(same, rules).where("rule = 'net/'").count() == pages.count()
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_rules_are_filed_under_their_rarest_token(spark):
    urls = spark.createDataFrame([("a.example.com", "/de/1"), ("b.example.com", "/en/1"), ("x.com", "/de/")], "host string, path string")
    rules = spark.createDataFrame([("example.com/de/", "block"), ("com/en/", "block"), ("com/e", "block")], "rule string, verdict string")
    assert {(r.rule, r.token) for r in url_rules.rule_index(rules, urls).collect()} == {
        ("example.com/de/", "/de"), ("com/en/", "/en"), ("com/e", "com")}


# --- conversation trie ---------------------------------------------------------------------


def slow_trie(conversations):
    """Nodes as {(smallest member, depth): ...} from explicit prefixes."""
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    below = {}
    for prefix in sorted(members, key=len, reverse=True):
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        kids = [below[k] for k in children[prefix]]
        below[prefix] = (sum(k[0] for k in kids) or 1, own + sum(k[1] for k in kids))
    return {(m[0], len(p)): (members[p[:-1]][0] if p else None, len(m), len(children[p]), *below[p],
                             [c for c in m if len(conversations[c]) == len(p)]) for p, m in members.items()}


@pytest.mark.parametrize("shard", [1, 3, 1024])
def test_trie_matches_explicit_prefixes(spark, shard):
    # Made-up turns: few different ones, so that many conversations begin alike.
    draw = random.Random(shard)
    conversations = {c: [(draw.choice(["user", ""]), draw.choice(["hi", "", "ä"])) for _ in range(draw.randrange(6))]
                     for c in draw.sample(range(-50, 5000), 120)}
    conversations |= {c: [("user", "hi")] * 3 for c in range(6000, 6040)}
    rows = [(c, i or None, *(x or None for x in turn), "z") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")

    found = trie.conversation_trie(turns, ids, shard)
    nodes = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes)
             for r in found.nodes.collect()}
    ends = defaultdict(list)
    for r in sorted(found.ends.collect(), key=lambda r: r.shard):
        ends[r.conv_id, r.depth] += r.ends
    expected = slow_trie(conversations)
    assert {k: (*v, ends.get(k, [])) for k, v in nodes.items()} == expected
    digests = {(r.conv_id, r.depth): r.ends_sha256 for r in trie.with_end_digests(found).collect()}
    assert digests == {k: hashlib.sha256(",".join(map(str, v[-1])).encode()).hexdigest() for k, v in expected.items()}


def test_trie_of_odd_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame([(None, 0, "user", "lost"), (4, 1, None, None), (4, 1, "", ""), (5, 9, "", None)], schema)
    assert {(r.conv_id, r.depth, r.n_convs) for r in trie.conversation_trie(turns).nodes.collect()} == {
        (4, 0, 2), (4, 1, 2), (4, 2, 1)}
    assert trie.conversation_trie(turns.limit(0)).nodes.count() == 0
