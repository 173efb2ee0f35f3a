"""Licence phrases and notices on small made-up texts."""

import random
import re

from patrimonia.llm.license_scan import scan_licenses
from patrimonia.llm.license_texts import NOTICES, PHRASES

SCHEMA = "doc_id long, text string, labels string, row int"
MIT = next(text for label, text in NOTICES if label == "mit")


def scanned(spark, rows, **options):
    table = spark.createDataFrame([(i, text, "x", 1) for i, text in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, scan_licenses(table, **options).collect()), key=str)


def test_phrases_equal_brute_force(spark):
    phrases = [("x", "a b a"), ("y", "b a b a"), ("z", "é 1 b"), ("x", "b b b")]
    pick = random.Random(4)
    parts = ["a", "B", "b", "é", "1", " ", " ", "\n", ".", "a b A", " ", "--"]
    rows = [(i, "".join(pick.choices(parts, k=pick.randint(0, 90)))) for i in range(300)]
    rows += [(400, None), (400, ""), (401, "a b a " * 20_000), (None, "a b a")]
    want = []
    for i, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(at, label) for label, p in phrases for at in range(len(words)) if words[at : at + len(p.split())] == p.split()]
        starts = [at for at, _ in places]
        labels = ",".join(sorted({label for _, label in places}))
        want.append((i, len(words), len(places), min(starts, default=None), max(starts, default=None), labels, labels, float(bool(places))))
    assert scanned(spark, rows, phrases=phrases, notices=[]) == sorted(want, key=str)


def test_notices_are_found_in_spite_of_changed_words(spark):
    words = MIT.split()
    changed = [w for i, w in enumerate(words) if i % 20 != 3]
    changed[40:40] = ["some", "more", "words"]
    rows = [(1, "Before. " + " ".join(changed)), (2, " ".join(words[:30])), (3, " ".join(reversed(words))), (4, MIT * 3)]
    got = {r[0]: r[6:] for r in scanned(spark, rows)}
    assert got[1][0] == "mit" and 0.8 <= got[1][1] < 1
    assert got[2] == got[3] == ("", 0.0) and got[4] == ("mit", 1.0)


def test_short_notices_are_not_mixed_up(spark):
    rows = [(i, f"Text. {text}") for i, (_, text) in enumerate(NOTICES[:7])]
    assert [r[6] for r in scanned(spark, rows)] == [label for label, _ in NOTICES[:7]]


def test_no_rows_and_stored_phrases(spark):
    assert scanned(spark, []) == []
    got = scanned(spark, [(1, "Released UNDER the MIT-License; Apache License, Version 2.0")])
    assert got == [(1, 10, 2, 1, 5, "apache-2,mit", "apache-2,mit", 1.0)] and len(PHRASES) == 3
