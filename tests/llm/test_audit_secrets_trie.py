"""Filter audit, secret scan and prefix trie against brute force on small texts, chats and credentials, all of
them made up for the tests."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from emolens.llm import filter_audit, prefix_trie, secret_scan
from emolens.llm.secret_scan import Rule, trigram_query

LONG = " ".join(f"word{k}" for k in range(250))
TEXTS = [
    (1, LONG, "en"),
    (2, LONG, "en"),
    (2, LONG, "en"),  # the same row twice
    (3, LONG + " #", None),
    (4, "same " * 300, ""),
    (5, None, "fr"),
    (6, "", "fr"),
    (7, "LOUD \x0b\x1c words", "en"),
    (8, "a b | c", "de"),
    (None, LONG, "en"),
]


def _fails(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(
        name
        for name, failed in (
            ("A", len(words) < 200),
            ("B", 100 * len(set(words)) < 50 * len(words)),
            ("C", 100 * len(re.findall("[A-Z]", text)) > 3 * len(text)),
            ("D", re.search(r"[#$%&*|]", text)),
        )
        if failed
    )


def test_filters_in_every_order(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string, lang string").withColumns({"words": F.lit(1), "hash": F.lit(2)})
    labels = spark.createDataFrame([(2, 1, 0), (4, 0, 1), (5, 1, None), (99, 1, 1)], "doc_id long, quality int, toxic int")
    good, toxic = {2, 5}, {4}
    combinations = filter_audit.failure_combinations(docs, labels)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.filter_interactions(combinations, list("ABCDE")).collect()}

    whole = {i: (text or "", lang or "") for i, text, lang in TEXTS if i is not None}
    failed = {i: _fails(text) + "E" * any(j < i and other == text for j, (other, _) in whole.items()) for i, (text, _) in whole.items()}
    assert failed[2] == failed[6][1:] == "E"
    removed_in_all = {}
    want = {}
    for part, order in itertools.product({lang for _, lang in whole.values()}, map("".join, itertools.permutations("ABCDE"))):
        kept = {i for i, (_, lang) in whole.items() if lang == part}
        everyone = set(kept)
        for step, name in enumerate(order, 1):
            fails = {i for i in everyone if name in failed[i]}
            removed = kept & fails
            kept -= removed
            removed_in_all[part, name] = removed_in_all.get((part, name), 0) + len(removed)
            only = {i for i in everyone if failed[i] == name}
            want[part, order, step] = (
                len(kept), len(removed), len(fails - removed), len(only), len(removed & good), len(removed & toxic)
            )
    assert got == {k: (*v, removed_in_all[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_audit_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1, 1)], "doc_id long, quality int, toxic int")
    combinations = filter_audit.failure_combinations(docs, labels)
    assert filter_audit.filter_interactions(combinations, list("ABCDE")).count() == 0


# ---- secrets --------------------------------------------------------------------------------


def test_trigrams_that_a_match_needs():
    assert trigram_query(Rule("k", "AKIA[A-Z0-9]+")) == [[["aki", "kia"]]]
    assert trigram_query(Rule("k", "a(bc|de)?f+xyz")) == [[["xyz"]]]
    assert trigram_query(Rule("k", "(TOKE|to)=.*end", True)) == [[["to="], ["e=", "ke=", "oke", "tok"][1:]], [["end"]]]
    assert trigram_query(Rule("k", "[0-9a-f]{24,}")) == []
    assert trigram_query(Rule("k", "(ab|c*)def")) == [[["def"]]]


SECRET_TEXTS = {
    1: 'PassWord = "hunter2hunter" and token:token:abcdefgh',
    2: "é😂 api_key=" + "x" * 6 + " apikey: short",
    3: "AKIA" + "Q7" * 8 + " AKIASHORT",
    4: "0123456789abcdef" * 3 + "g" + "abc" * 7,
    5: None,
    6: "",
    7: "pas swo ord tok ken oke",  # the trigrams without a match
    8: "KEY secret=ſecret",  # letters that only Unicode folds to k and s
    9: "-----BEGIN RSA PRIVATE KEY-----" + "-" * 9,
    10: ("filler " * 30000) + "secret='abcdef'",
}


@pytest.mark.parametrize("rules", [secret_scan.RULES, secret_scan.RULES[2:3], ()])
def test_secrets_equal_a_full_search(spark, rules):
    rows = [*SECRET_TEXTS.items(), (1, "passwd=different"), (None, "token=abcdefgh")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kinds", F.lit("x")).repartition(3)
    want = []
    for doc_id, text in rows:
        spans = [
            (m.start(), n, m.end(), rule.kind)
            for n, rule in enumerate(rules)
            for m in re.finditer(rule.pattern, text or "", re.ASCII | (re.I if rule.ignore_case else 0))
            if len(m[rule.group]) >= rule.shortest
        ]
        want.append((doc_id, [(kind, start, end) for start, _, end, kind in sorted(spans)]))
    got = [(r.doc_id, [tuple(s) for s in r.spans]) for r in secret_scan.secrets(docs, rules).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert not rules or any(spans for _, spans in got)


# ---- prefix trie ----------------------------------------------------------------------------


def test_slots_are_minimal_and_verified():
    values = np.random.default_rng(3).integers(-(2**62), 2**62, (2, 5000))
    table = prefix_trie.SlotTable(*values)
    assert sorted(table.slots(*values)) == list(range(5000))
    assert (table.slots(values[0] + 1, values[1]) == -1).all()
    assert len(prefix_trie.SlotTable(*values[:, :0]).slots(*values[:, :0])) == 0


def _trie(chats):
    members = {}
    for conv_id, turns in chats.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
    nodes = []
    for node, own in members.items():
        below = {n for n in members if n[: len(node)] == node}
        children = {n for n in below if len(n) == len(node) + 1}
        leaves = {n for n in below if not any(m[: len(n)] == n and m != n for m in below)}
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(own) if len(chats[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        nodes.append((min(own), len(node), parent, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(nodes)


def _chats(seed):
    r = random.Random(seed)
    chats = {c: tuple((r.choice(["user", ""]), r.choice(["", "é", "hello"])) for _ in range(r.choice([0, 1, 3, 6]))) for c in range(60)}
    chats[60] = chats[61] = tuple(("user", str(k)) for k in range(30))
    return chats


def test_trie_equals_brute_force(spark):
    chats = _chats(1)
    rows = [(c, k or None, role or None, text or None) for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id")], schema).withColumn("depth", F.lit(7))
    conversations = spark.createDataFrame([(c,) for c in [*chats, 3, None]], "conv_id long")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    got = prefix_trie.conversation_trie(turns, conversations).select(columns)
    assert sorted(map(tuple, got.collect())) == _trie(chats)
    assert prefix_trie.conversation_trie(turns.limit(0), conversations.limit(0)).count() == 0
    only_root = prefix_trie.conversation_trie(turns.limit(0), conversations).select(columns[:6]).collect()
    assert list(map(tuple, only_root)) == [(0, 0, None, 62, 0, 1)]


@pytest.mark.parametrize("stretch", [1, 4])
def test_long_conversations_are_cut(spark, stretch):
    chats = _chats(2)
    rows = [(c, k, *turn) for c, turns in chats.items() for k, turn in enumerate(turns)]
    prefixes = prefix_trie.conversation_prefixes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    conversations = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    nodes = prefix_trie.prefix_nodes(prefixes.cache(), conversations, stretch=stretch)
    got = nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens").collect()
    assert sorted(map(tuple, got)) == [n[:-1] for n in _trie(chats)]
