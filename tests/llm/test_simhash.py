"""SimHash grouping against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from closingbook.llm import simhash


def plain_fingerprint(text, width=3):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        low = low.replace(c, " ")
    words = [w for w in low.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance):
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in prints}


def some_texts():
    draw = random.Random(5)
    words = ["w%d" % i for i in range(300)]
    base = [[draw.choice(words) for _ in range(draw.choice([1, 2, 3, 40, 90]))] for _ in range(60)]
    texts = [" ".join(w) for w in base]
    for w in base[::2]:
        for _ in range(4):
            changed = list(w)
            changed[draw.randrange(len(w))] = draw.choice(words)
            texts.append("  ".join(changed).upper())
    return texts + [texts[3]] * 5 + [None, "", " \t\n", " ", "İ x", "x " * 30_000]


@pytest.mark.parametrize("pairwise", [64, 2])
def test_groups_match_brute_force(spark, monkeypatch, pairwise):
    monkeypatch.setattr(simhash, "PAIRWISE", pairwise)
    texts = some_texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, fingerprint int, component_id string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == plain_components(prints, 2)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_of_dense_fingerprints(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "PAIRWISE", 8)
    draw = random.Random(distance)
    values = {7: 0}
    for i in range(120):
        values[i + 8] = draw.choice(list(values.values())) ^ sum(1 << draw.randrange(64) for _ in range(2)) & (2**64 - 1)
    signed = {v - (v >> 63 << 64) for v in values.values()}
    prints = {v: v & (2**64 - 1) for v in signed}
    links = simhash.close_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), distance).collect()
    assert all(0 < (prints[a] ^ prints[b]).bit_count() <= distance for a, b in links)
    root = {v: v for v in signed}
    for _ in signed:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert root == plain_components(prints, distance)


def test_empty_table_repeated_rows_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = [(4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (None, "q r s t"), (3, "a b c d")]
    got = sorted((r.doc_id or -1, r.component_id or -1) for r in simhash.near_duplicates(spark.createDataFrame(rows, schema)).collect())
    assert got == [(-1, -1), (-1, 3), (3, 3), (4, 3), (4, 3)]


def test_thresholds_spend_the_distance():
    assert sum(simhash.allocate([[0, 1, 9, 99]] * 3, 2)) == 0
    assert simhash.allocate([[0, 1, 2, 50], [0, 900, 950, 999], [0, 1, 9, 50]], 2) == [1, -1, 0]
