"""Removed passages against a direct search of every window."""

import random

import pyarrow as pa

from patrimonia.llm.substring_dedup import PART, distinct_windows, remove_repeated_passages


def expected(rows, width):
    words = {i: (t or "").encode().split() for i, t in rows}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][at : at + width]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for at in range(len(own) - width + 1):
            if first[tuple(own[at : at + width])] < i:
                gone.update(range(at, at + width))
        out[i] = (len(own), len(gone), [w.decode() for k, w in enumerate(own) if k not in gone])
    return out


def result(spark, rows, **options):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_words string").repartition(3)
    return remove_repeated_passages(docs, **options).collect()


def test_passages_match_direct_search(spark):
    pick = random.Random(3)
    passages = [[f"p{i}_{k}" for k in range(pick.choice([12, 13, 14, 50]))] for i in range(8)]
    rows = [(900, None), (901, ""), (902, "short text"), (903, "la " * 3000), (904, "la " * 20), (905, "déjà vu " * 9)]
    for i in range(120):
        text = []
        for _ in range(pick.randint(0, 4)):
            text += [f"w{pick.randint(0, 10**6)}" for _ in range(pick.randint(0, 20))] + pick.choice(passages)
        rows.append((2 * i, pick.choice([" ", "\n", " \t"]).join(text)))
    want = expected(rows, 13)
    for part_bytes in (1 << 30, 2000):
        got = {r.doc_id: (r.n_words, r.n_removed, (r.text or "").encode().split()) for r in result(spark, rows, part_bytes=part_bytes)}
        assert got == {i: (n, gone, [w.encode() for w in left]) for i, (n, gone, left) in want.items()}


def test_layout_around_a_cut_stays(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    rows = [(1, passage), (2, f"A title\n\n{passage}\nThe  end.\n")]
    assert {r.doc_id: r.text for r in result(spark, rows)}[2] == "A title\n\nThe  end.\n"


def test_missing_and_repeated_ids(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    got = result(spark, [(None, passage), (4, passage), (4, passage)])
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 20), (4, 0), (4, 0)]


def test_parts_without_windows(spark):
    passage = " ".join(f"w{i}" for i in range(14))
    rows = [(i, "too short for a window" if i % 3 else f"{passage} {i}") for i in range(60)]
    got = {r.doc_id: r.n_removed for r in result(spark, rows, part_bytes=40)}
    assert got == {i: 14 if i and i % 3 == 0 else 0 for i in range(60)}


def test_rows_sent_do_not_exceed_hashes():
    table = pa.table({PART: pa.array([3, 3], pa.int32()), "doc_id": [1, 2], "text": ["a b c d", "b c d"]})
    sent = distinct_windows(3, 1000)(table)
    assert sent.num_rows == 2 and set(sent["part"].to_pylist()) == {3}
    assert distinct_windows(9, 1000)(table).num_rows == 0


def test_empty_table(spark):
    assert result(spark, []) == []
