"""Corpus operators on small made-up texts, against brute force, exact round trips and held-out labels."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emolens.llm import fingerprints, license_scan, minhash_dedup, mixing, packing, quality, suffix_dedup, token_files
from emolens.llm import token_ids

WORDS = [f"{a}{b}" for a in "ba ce di fo gu ha".split() for b in "l m n r s t".split()]


def _prose(seed, words):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "", "", ".", ","]) for _ in range(words))


BASE = _prose(1, 120)
TEXTS = {
    1: BASE,
    2: BASE,
    3: BASE.replace(BASE.split()[60], "changed", 1),
    4: _prose(2, 200),
    5: _prose(3, 40) + " " + " ".join(BASE.split()[10:70]) + " " + _prose(4, 40),
    6: None,
    7: "",
    8: " \n ",
    9: "one",
    10: "One",
    11: "é ü x  y\n\nß 😂 <|endoftext|>.",
    12: "aaaa" * 300,
    13: _prose(5, 4000),
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s1" if i % 3 else None, -1) for i, t in TEXTS.items()]
    return spark.createDataFrame([*rows, (None, BASE, "s2", -1)], "doc_id long, text string, source string, size long")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def _components(links, items):
    low = {i: i for i in items}
    for _ in items:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


@pytest.mark.parametrize("part_shingles", [4_000_000, 100])
def test_near_duplicates_equal_brute_force(docs, part_shingles):
    def shingles(text):
        words = (text or "").lower().replace(" ", "_").split()
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = {i: shingles(t) for i, t in TEXTS.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = _components(links, sets)
    got = minhash_dedup.near_duplicates(docs, 3, 85, part_shingles).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets
    }
    assert (1, 3) in links and (9, 10) in links


@pytest.mark.parametrize("percent", [30, 50, 80, 85, 99, 100])
def test_bands_miss_few_pairs_at_any_percent(percent):
    bands, rows = minhash_dedup.band_shape(percent)
    assert (1 - (percent / 100) ** rows) ** bands <= 1 / 20_000


def test_pairs_of_low_similarity_are_found(spark):
    pairs = [[f"w{i}x{k}" for k in range(90)] for i in range(200)]
    rows = [(2 * i + half, " ".join(words[30 * half : 30 * half + 60])) for i, words in enumerate(pairs) for half in (0, 1)]
    got = minhash_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=1, percent=33).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(400)}


def test_sketches_of_small_sets_are_full():
    sketch = minhash_dedup.similarity_sketches([np.array([5], np.uint64), np.arange(3, dtype=np.uint64)], 16)
    assert (sketch != np.uint64(2**64 - 1)).all()


@pytest.mark.parametrize("crowded", [50_000, 0])
def test_repeated_strings_equal_brute_force(docs, crowded):
    length = 60
    data = {i: (t or "").encode() for i, t in TEXTS.items()}
    counts = Counter(d[k : k + length] for i, d in [*data.items(), (0, b"")] for k in range(len(d) - length + 1))
    found = {i: set() for i in data}
    for r in suffix_dedup.repeated_strings(docs, length, crowded).collect():
        found[r.doc_id].update(range(r.first, r.last + 1))
    assert found == {i: {k for k in range(len(d) - length + 1) if counts[d[k : k + length]] > 1} for i, d in data.items()}
    assert found[5] and found[12] and not found[4]


def test_removed_runs_and_kept_bytes(spark):
    shared = "ä" * 100
    docs = spark.createDataFrame([(1, f"x{shared}y"), (2, f"{shared}z"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in suffix_dedup.without_repeats(docs, 101).collect()}
    assert [(r["first"], r["end"]) for r in rows[2].removed] == [(0, 200)]
    assert (bytes(rows[1].kept), bytes(rows[2].kept), rows[3].n_bytes, bytes(rows[3].kept)) == (b"xy", b"z", 0, b"")
    whole = suffix_dedup.without_repeats(docs, 101, whole_characters=True).collect()
    assert {bytes(r.kept).decode() for r in whole} == {"xy", "z", ""}


def _library_ids(path, texts, end_id):
    encoded = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [np.array([*e.ids, end_id], "<u4").tobytes() for e in encoded]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_library(name, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [
        *TEXTS.values(), "a  b", "x.\n y,.. ", "\ta\r\n", "it's. 1.5, …", "ΑΣ. ΣΑΣ,", "a\0b c", "e\u0301.x \u0301a é.é! ÷.a ×,b",
        "a\xa0b\u3000c\x0b e\x1cf", "one<|endoftext|>two <|startoftext|>", "don't 'tis x1y2 中文。好，a", " ." * 50,
    ]
    want = _library_ids(path, texts, 7)
    assert list(token_ids.encoded(pa.array(texts), path, 7)) == want
    # The same with hardly any room to remember parts, which then replace each other.
    monkeypatch.setattr(token_ids, "CELLS", 8)
    monkeypatch.setattr(token_ids, "REMEMBERED_IDS", 50)
    token_ids.encoder.cache_clear()
    for _ in range(2):
        assert [x for t in texts for x in token_ids.encoded(pa.array([t], pa.string()), path, 7)] == want
    token_ids.encoder.cache_clear()


def test_token_files_round_trip(spark, docs, empty, store):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_token_files(docs, store.path("ids"), path, 7)
    want, start = {}, 0
    for i, ids in zip(TEXTS, _library_ids(path, TEXTS.values(), 7), strict=True):
        want[i] = (start, ids)
        start += len(want[i][1]) // 4
    assert {r.doc_id: (r.start, bytes(r.ids)) for r in token_files.read_token_files(files).collect()} == want
    one = token_files.TokenFile(files.where("first_doc_id <= 5").orderBy(F.desc("first_doc_id")).first().file)
    assert one.find(5) == want[5][1] and one.find(99) is None
    assert token_files.read_token_files(token_files.write_token_files(empty, store.path("none"), path, 7)).count() == 0


def test_damaged_token_file_is_noticed(spark, docs, store):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    uri = token_files.write_token_files(docs.where("doc_id = 9"), store.path("ids"), path, 7).first().file
    file = token_files.TokenFile(uri)
    file.frames = file.frames.copy()
    file.frames["checksum"] += 1
    with pytest.raises(ValueError):
        file.ids(0)


def test_packing_has_no_gaps_and_few_sequences(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(docs, path, 2, 64).withColumns({c: F.lit("own") for c in ("number", "sequence", "part", "offset")})
    rows = packing.packed(pieces, 64, numbered_together=5).collect()
    assert {(r.number, r.sequence, r.part) for r in rows} == {("own",) * 3}
    ids = _library_ids(path, TEXTS.values(), 2)
    joined = {i: b"".join(bytes(r.ids) for r in sorted(rows, key=lambda r: r.piece) if r.doc_id == i) for i in TEXTS}
    assert joined == dict(zip(TEXTS, ids, strict=True))
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 64
    assert len(places) <= -(-sum(r.length for r in rows) // 64) + 1
    assert packing.packed(packing.token_pieces(empty, path, 2, 64), 64).count() == 0


def test_fullest_filling_is_the_best_choice():
    r = random.Random(0)
    for _ in range(60):
        pieces = Counter(r.choices(range(1, 15), k=7))
        room, sums = r.randint(1, 40), {0}
        for p in pieces.elements():
            sums |= {s + p for s in sums}
        chosen = packing.fullest_filling(pieces, room)
        assert sum(chosen.elements()) == max(s for s in sums if s <= room) and not chosen - pieces


def test_apportionment_follows_the_quotients():
    r = random.Random(1)
    for _ in range(50):
        votes, seats = [r.choice([0, r.random() * 100]) for _ in range(6)], r.randint(0, 60)
        want = [0] * 6
        for _ in range(seats if any(votes) else 0):
            want[max(range(6), key=lambda i: votes[i] / (2 * want[i] + 1))] += 1
        assert mixing.apportioned(votes, seats) == want


def test_mix_comes_near_its_targets(spark, docs, empty):
    rows = [(i, _prose(i, 30 + i % 50), f"s{min(i % 7, 3)}") for i in range(300)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mixed_sources(many, block=8, shard_words=2000).withColumn("taken", mixing.taken_words())
    got = mixed.groupBy("source").agg(F.first("target").alias("t"), F.sum("taken").alias("n"), F.max(F.expr("taken - 2 * size")).alias("over"))
    sources = got.collect()
    assert len(sources) == 4 and all(abs(s.n - s.t) <= 32 and s.over <= 0 for s in sources)
    assert sum(s.t for s in sources) == pytest.approx(1.5 * sum(30 + i % 50 for i in range(300)))
    texts = mixed.join(many.select("doc_id", "text"), "doc_id").withColumn("parts", mixing.taken_text()).collect()
    assert all(sum(len(p.split()) for p in r.parts) == r.taken for r in texts)
    assert mixing.mixed_sources(docs).count() == len(TEXTS) + 1 and mixing.mixed_sources(empty).count() == 0


def test_targets_stop_at_the_cap():
    assert mixing.capped_targets([10, 100, 100], [3, 1, 2], 150, 2) == pytest.approx([20, 130 / 3, 260 / 3])


def test_quality_tells_held_out_texts_apart(spark, empty):
    rows = [(i, _prose(i, 80) if i % 4 else " ".join([WORDS[i % 30]] * 20 + ["##", "!!"] * 20), int(i % 4 > 0)) for i in range(400)]
    table = spark.createDataFrame([*rows, (400, None, None), (401, "", None)], "doc_id long, text string, quality int")
    scores = {r.doc_id: r.score for r in quality.quality_scores(table, table.where("doc_id < 300")).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == bool(q) for i, _, q in rows[300:])
    assert {r.score for r in quality.quality_scores(table, table.where("quality = 1")).collect()} == {1.0}
    assert quality.quality_scores(empty, table).count() == 0


def test_fingerprints_give_away_the_differing_paragraphs(spark):
    lines = [f"Line {i} of a made-up text." for i in range(40)]
    rows = [(1, "\n".join(lines), "\n".join(lines[:38] + ["new"]), "\n".join(lines[::-1])), (2, None, "", "x"),
            (3, "\n".join(lines[:30]), "\n".join(lines[30:]), "\n".join(lines[:30]))]
    table = spark.createDataFrame(rows, "doc_id long, text string, edited_text string, next_text string")
    got = {r.doc_id: r for r in fingerprints.compared_fingerprints(table).collect()}
    assert sorted(d.sign for d in got[1].edited_digests) == [-1, 1, 1]
    assert got[1].near_edited == pytest.approx(1 - 3 / 79) and got[1].near_next == 1
    assert (got[2].near_edited, got[2].near_next, got[2].fingerprint == got[2].edited_fingerprint) == (1, 0, True)
    assert (got[3].near_edited, got[3].near_next) == (0, 1)


def test_licences_are_found_in_any_spelling(spark, docs):
    mit = next(t for k, t in license_scan.KNOWN_LICENSES if k == "MIT" and "\n" in t)
    texts = [mit.upper().replace("\n\n", "\n\nCopyright (c) 2020 Somebody\n\n", 1), "Text.\n** Licenced under the Apache Licence, version 2.0 **",
             "The licence is good.", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.license, r.licenses, r.notices) for r in license_scan.found_licenses(table).collect()}
    assert got == {0: ("MIT", ["MIT"], 0), 1: (None, ["Apache-2.0"], 1), 2: (None, [], 0), 3: (None, [], 0)}


@pytest.mark.skipif(not os.path.isdir("/usr/share/common-licenses"), reason="needs the licence texts of a Debian system")
def test_full_licence_texts_are_found(spark):
    names = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0"}
    rows = []
    for name in names:
        with open(f"/usr/share/common-licenses/{name}", encoding="utf-8") as file:
            rows.append((len(rows), file.read().replace("[yyyy] [name of copyright owner]", "2020 Somebody")))
    got = license_scan.found_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.license for r in sorted(got)] == list(names.values())


def test_notice_after_a_copyright_statement_is_found(spark):
    texts = ["Text.\nCopyright (c) 2020 X. Licensed under the MIT License.", "# (c) 2020 J. Doe, Inc. All rights reserved. Released under the MIT License.",
             "Copyright 2020 X\nText.", "Copyright 2020 X. This work is licensed under the GNU General Public License, version 2."]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.license, r.licenses) for r in license_scan.found_licenses(table).collect()}
    assert got == {0: (None, ["MIT"]), 1: ("MIT", ["MIT"]), 2: (None, []), 3: ("GPL-2.0", ["GPL-2.0"])}


def test_digests_of_the_document_queries(spark, sf001):
    rows = suffix_dedup.document_repeats_removed(spark, sf001).where("n_removed = 0").limit(5).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert all(hashlib.sha256(texts[r.doc_id].encode()).hexdigest() == r.kept_sha256 for r in rows)
    token = token_files.document_token_files(spark, sf001).orderBy("doc_id").first()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = library.encode(texts[token.doc_id], add_special_tokens=False).ids + [1]
    assert (token.start, token.n_tokens, token.ids_crc32) == (0, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


def test_chained_sets_are_compared_in_proportion(monkeypatch):
    sets = [np.arange(50 * k, 50 * k + 100, dtype=np.uint64) for k in range(400)]  # each shares half with the next
    sets += [sets[0][:95], sets[7]]
    sketches = minhash_dedup.similarity_sketches(sets, 126).reshape(len(sets), 21, 6)
    bands = (sketches * np.arange(1, 7, dtype=np.uint64)).sum(axis=2) * np.uint64(21) + np.arange(21, dtype=np.uint64)
    compared, compare = [], minhash_dedup._SharedShingles.__call__
    monkeypatch.setattr(minhash_dedup._SharedShingles, "__call__", lambda self, i, o: compared.append(len(o)) or compare(self, i, o))
    component = minhash_dedup.linked_in_block(sets, bands, 85)
    assert component.tolist() == [*range(400), 0, 7] and sum(compared) < 800
