"""Near duplicates against a comparison of all pairs."""

import random

import numpy as np

from patrimonia.llm.near_dedup import joined_families, near_duplicates


def shingles(text, width):
    words = bytes(text or "", "utf-8").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(rows, width, percent):
    sets = {i: shingles(t, width) for i, t in rows if i is not None}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def corpus(seed, n=30):
    """Families of copies with a few words replaced, made up for the test."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choices("abcdefgh", k=4))
    rows = []
    for family in range(n):
        base = [word() for _ in range(pick.choice([2, 5, 40, 200]))]
        for _ in range(pick.choice([1, 2, 12])):
            copy = list(base)
            for at in pick.sample(range(len(copy)), pick.choice([0, 0, len(copy) // 60, len(copy) // 20])):
                copy[at] = word()
            rows.append((" ".join(copy)).upper() if pick.random() < 0.2 else " ".join(copy))
    pick.shuffle(rows)
    return [(3 * i + 1, text) for i, text in enumerate(rows)]


def result(spark, rows, **options):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string").repartition(4)
    return near_duplicates(docs, **options).collect()


def test_families_match_all_pairs(spark):
    for width, percent in ((3, 85), (5, 80)):
        rows = [*corpus(width), (1000, None), (1001, ""), (1002, " \n"), (1003, "one"), (1004, "One"), (1005, "one two"), (1006, "a b c " * 20_000)]
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in result(spark, rows, width=width, percent=percent)}
        assert got == expected(rows, width, percent)


def test_large_family_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("patrimonia.llm.near_dedup.BLOCK", 8)
    base = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join([*base[: i + 1], f"new{i}", *base[i + 2 :]])) for i in range(60)]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in result(spark, rows, width=3, percent=85)}
    assert got == expected(rows, 3, 85)


def test_missing_and_repeated_ids(spark):
    got = result(spark, [(None, "a b c d e f"), (5, "a b c d e f"), (5, "a b c d e f"), (6, "a b c d e f")])
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (5, 5, True), (5, 5, True), (6, 5, False)]


def test_empty_table(spark):
    assert result(spark, []) == []


def test_alike_documents_meet_in_a_key_that_many_others_share(spark):
    """Made-up minima: all documents share one table key, and only the first and
    last agree in half of their minima."""
    found = np.random.default_rng(3).integers(1000, 1 << 31, (40, 24), dtype=np.uint32)
    found[:, [0, 1, 12, 13]] = 7
    found[-1, 1::2] = found[0, 1::2]
    found[0, 2], found[-1, 2] = 0, (1 << 32) - 1
    rows = [(i, bytearray(x.tobytes())) for i, x in enumerate(found)]
    for parts in (1, 4):
        sets = spark.createDataFrame(rows, "doc_id long, minima binary").repartition(parts)
        assert {(r.node, r.root) for r in joined_families(sets).collect()} == {(0, 0), (39, 0)}
