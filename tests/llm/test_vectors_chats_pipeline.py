"""Vector links, chat repair and the corpus pipeline on small made-up rows."""

import itertools
import math
import re

import numpy as np
import pytest

import corpus_pipeline
from emolens.llm import chat_format, vector_dedup
from emolens.llm.components import connected_components


def test_connected_components(spark):
    links = [(5, 4), (4, 3), (3, 2), (9, 8), (7, 7), (10, 2), (None, 1), (20, 10), (21, 20)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {**dict.fromkeys([2, 3, 4, 5, 10, 20, 21], 2), 8: 8, 9: 8}


@pytest.mark.parametrize("held", [4000, 7])
def test_links_equal_brute_force(spark, monkeypatch, held):
    monkeypatch.setattr(vector_dedup, "HELD", held)
    monkeypatch.setattr(vector_dedup, "VISITING", 3 * held)
    monkeypatch.setattr(vector_dedup, "CELL", 20)
    random = np.random.default_rng(0)
    base = random.standard_normal((120, 16))
    near = base[:30] + 0.1 * random.standard_normal((30, 16))
    table = np.concatenate([base, near, base[:3], 2 * base[3:5]])
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0]]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(table)] + [(1000 + i, v, 2) for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, copies int")
    got = {r.vec_id: r for r in vector_dedup.linked_vectors(vectors, recall=0.999).collect()}
    assert [got[i].n_links for i in range(len(table))] == linked.sum(axis=1).tolist()
    low = np.arange(len(table))
    for _ in range(10):
        low = np.minimum(low, np.where(linked, low, len(table)).min(axis=1))
    assert [got[i].component_id for i in range(len(table))] == low.tolist()
    assert all((r.n_links, r.component_id, r.kept) == (0, i, True) for i, r in got.items() if i >= 1000)
    assert vector_dedup.linked_vectors(vectors.limit(0)).count() == 0


@pytest.mark.parametrize("cell", [1000, 5])
def test_vectors_of_each_length_are_linked(spark, monkeypatch, cell):
    monkeypatch.setattr(vector_dedup, "CELL", cell)
    random = np.random.default_rng(1)
    table = [random.standard_normal(n).tolist() for n in [16] * 60 + [9] * 40]
    rows = list(enumerate(table)) + [(100 + i, [2 * x for x in v]) for i, v in enumerate(table)]
    got = vector_dedup.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), least=0.99).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (1, i % 100) for i in range(200)}


#: Roles that may follow each role, and an empty conversation.
NEXT = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}


def _least_cost(roles, costs, before="", empty=0):
    """The cheapest repair among all that put up to two empty turns before any turn and at the end."""
    ways = [costs.insert + _least_cost(roles, costs, role, empty + 1) for role in NEXT[before] if empty < 2]
    if not roles:
        return min([0, *ways] if before == "assistant" else ways, default=math.inf)
    for role in ("system", "user", "assistant"):
        named = 0 if role == roles[0] else costs.relabel / (4 if roles[0] is None else 1)
        if role in NEXT[before]:
            ways.append(named + _least_cost(roles[1:], costs, role))
        if role == before:
            ways.append(named + costs.merge + _least_cost(roles[1:], costs, role))
    return min(ways, default=math.inf)


@pytest.mark.parametrize("chunk_bits", [0, 1, 12])
@pytest.mark.parametrize("costs", [(2, 4, 3), (9, 8, 1), (5, 1, 4)])
def test_repair_is_cheapest_and_legal(spark, chunk_bits, costs):
    kinds = ["system", "user", "assistant", None]
    chats = {i: roles for i, roles in enumerate(itertools.product(kinds, repeat=4))}
    rows = [(i, k, role, f"{k}<|im_end|>") for i, roles in chats.items() for k, role in enumerate(roles)]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "x")], "conv_id long, turn int, role string, text string")
    costs, got = chat_format.Costs(*costs), {}
    for r in sorted(chat_format.repaired_turns(turns, costs, chunk_bits).collect(), key=lambda r: (r.conv_id, r.place)):
        got.setdefault(r.conv_id, []).append(r)
    assert set(got) == set(chats)
    for i, roles in chats.items():
        text = "".join(r.rendered for r in got[i])
        order = "".join(x[0] for x in re.findall(r"<\|im_start\|>(\w+)\n", text))
        assert re.fullmatch("s?(ua)+", order) and text.count("<|im_end|>") == len(order)
        merged = sum(r.merged for r in got[i])
        named = sum(costs.relabel / (4 if role is None else 1) for role, r in zip(roles, got[i], strict=True) if role != r.new_role)
        assert merged * costs.merge + (len(order) - 4 + merged) * costs.insert + named == _least_cost(roles, costs)


def test_pipeline_keeps_each_stage_apart(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert 4 <= len(corpus_pipeline.STAGES) <= 5
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf001), "stage")
        assert docs.columns == corpus_pipeline.COLUMNS and docs.select("doc_id").distinct().count() == docs.count()
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0
    packed = corpus_pipeline.packed_sequences(spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_pipeline_stages_take_odd_rows(spark, sf001):
    rows = [(1, None, None, None, None), (None, "a b c", "en", "s", 5), (2, "", "en", "s", 0), (2, "", "en", "s", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for table in (rows, []):
        docs = spark.createDataFrame(table, schema)
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, docs, sf001).count()


def test_document_stored_twice_stays_once(spark, sf001):
    text = " ".join(f"word{i}" for i in range(100))
    rows = [(1, text, "en", "s", len(text))] * 2 + [(2, "another text", "en", "s", 12), (None, "no id", "en", "s", 5), (None, "no id", "en", "s", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = corpus_pipeline.stored(corpus_pipeline.distinct_documents(spark, docs, sf001), "stage")
    left = corpus_pipeline.without_repeated_passages(spark, docs, sf001).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, "no id"), (0, "no id"), (1, text), (2, "another text")]


@pytest.mark.parametrize("sizes", [[100_000] + [200] * 300, [3000, 40, 20, 1], [100]])
def test_small_sources_stay_in_the_mix(spark, sf001, sizes):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, "word " * min(n, 1000), "en", f"s{k}", 0) for k, n in enumerate(sizes) for i in range(1000 * k, 1000 * k + -(-n // 1000))]
    mixed = corpus_pipeline.mixed_documents(spark, spark.createDataFrame(rows, schema), sf001)
    assert mixed.select("source").distinct().count() == len(sizes)


def test_table_of_short_texts_is_mixed(spark, sf001):
    rows = [(i, f"word{i} " * 100, "en", "s", 700) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = corpus_pipeline.mixed_documents(spark, docs, sf001).collect()
    assert len(mixed) == 3 and abs(sum(len(r.text.split()) for r in mixed) - 450) <= 64
