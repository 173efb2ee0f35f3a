"""Outliers, languages and benchmark leaks on small rows."""

import itertools
import random

from patrimonia.llm.decontamination import benchmark_overlaps
from patrimonia.llm.language_id import fit_languages, identify_languages
from patrimonia.llm.robust_outliers import judge_documents


def test_outliers_go_and_regular_texts_stay(spark):
    pick = random.Random(5)
    text = lambda n, mark="": " ".join("".join(pick.choices("abcdefghijkl", k=pick.randint(2, 8))) + mark for _ in range(n))
    rows = [(i, text(pick.randint(60, 200)), "en" if i % 2 else None, "s") for i in range(300)]
    rows += [(1000 + i, text(80, "$$$"), "en", "s") for i in range(12)]
    rows += [(2000, None, "en", "s"), (2001, "", None, None), (2002, "la la la " * 60, "en", "s"), (None, text(90), "en", "s")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, source string, kept string")
    got = {r.doc_id: (r.base_failed, r.kept) for r in judge_documents(docs).collect()}
    assert all(got[i] == (False, True) for i in [*range(300), None])
    assert all(got[1000 + i] == (False, False) for i in range(12))
    assert got[2000] == got[2001] == got[2002] == (True, False)
    assert judge_documents(docs.limit(0)).collect() == []


def test_rare_sources_are_held_against_their_language(spark):
    pick = random.Random(7)
    text = lambda mark="": " ".join("".join(pick.choices("abcdefghijkl", k=pick.randint(2, 8))) + mark for _ in range(90))
    rows = [(i, text(), "en", "large") for i in range(200)] + [(300, text(), "en", "small"), (301, text(), "fr", "small")]
    # Made-up junk: all that a rare source holds, and the only text of a language.
    rows += [(400 + i, text("$$$"), "en", "rare") for i in range(8)] + [(500, text("$$$"), "de", "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r.kept for r in judge_documents(docs).collect()}
    assert got == {i: i < 400 for i, *_ in rows}


def test_languages_of_held_out_texts(spark):
    pick = random.Random(6)
    parts = {"aa": ["ka", "to", "mi", "ru"], "bb": ["str", "elk", "orn", "ing"], "cc": ["éa", "ço", "ùn", "îl"]}
    text = lambda lang: " ".join("".join(pick.choices(parts[lang], k=pick.randint(1, 5))) for _ in range(40))
    labelled = spark.createDataFrame([(text(lang), lang) for lang in parts for _ in range(40)] + [(None, "aa"), ("x", None)], "text string, lang string")
    model = fit_languages(labelled)
    rows = [(i, text(lang), lang) for i, lang in enumerate([*parts] * 20)] + [(90, None, "und"), (91, "12 $ !", "und"), (92, "", "und")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang_pred string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, model).collect()}
    assert {i: lang for i, (lang, _) in got.items()} == {i: lang for i, _, lang in rows}
    assert all(0 <= score <= 1 for _, score in got.values()) and got[90][1] == 0
    nothing = fit_languages(labelled.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}
    assert identify_languages(docs.limit(0), model).collect() == []


def test_leaks_with_any_two_words_replaced(spark):
    item = [f"w{i}" for i in range(13)]
    rows = []
    for n, gone in enumerate(itertools.combinations(range(13), 2)):
        rows.append((n, " ".join(["before", *("new" if i in gone else w for i, w in enumerate(item)), "after"])))
    leaks = {n for n, _ in rows}
    rows += [(500, " ".join(item[:10])), (501, " ".join(reversed(item))), (502, None), (503, ""), (504, "of the " * 9000)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, item_id int").repartition(3)
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    got = benchmark_overlaps(docs, items).collect()
    assert {r.doc_id for r in got} == leaks and len(got) == len(leaks)
    assert all((r.item_id, r.first_word, r.n_words, r.n_equal) == (7, 1, 13, 11) for r in got)
    assert benchmark_overlaps(docs.limit(0), items).collect() == benchmark_overlaps(docs, items.limit(0)).collect() == []


def test_items_shorter_than_the_window_must_be_whole(spark):
    items = [(1, "Five words make one item"), (2, "just two"), (3, " ".join(f"v{i}" for i in range(12))), (4, "five words make one item")]
    texts = ["so five WORDS make one item.", "so Five words  make\none item yes", "five words make another item", "just two", "just two words"]
    texts += [" ".join(f"v{i}" for i in range(n)) for n in (11, 12, 14)] + ["five words make one item " * 2, None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = benchmark_overlaps(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    want = {(1, 1), (1, 4), (3, 2), (6, 3), (7, 3), (8, 1), (8, 4)}
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)


def test_leaks_equal_a_plain_search(spark):
    pick = random.Random(8)
    text = lambda n: [pick.choice("abcdefgh") for _ in range(n)]
    items = [(i, text(pick.randint(5, 20))) for i in range(6)]
    docs = [(i, text(pick.randint(0, 60))) for i in range(60)]
    for i, words in docs:  # made-up leaks with a few words replaced
        item = pick.choice(items)[1]
        words[10:10] = [pick.choice("xyz") if pick.random() < 0.12 else w for w in item]

    def holds(words, item):
        width, least = (13, 11) if len(item) >= 13 else (len(item), len(item))
        pairs = [(a, b) for a in range(len(words) - width + 1) for b in range(len(item) - width + 1)]
        return any(sum(x == y for x, y in zip(words[a : a + width], item[b : b + width])) >= least for a, b in pairs)

    frame = lambda rows, name: spark.createDataFrame([(i, " ".join(w)) for i, w in rows], f"{name} long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_overlaps(frame(docs, "doc_id"), frame(items, "item_id")).collect()}
    assert got == {(d, i) for d, words in docs for i, item in items if holds(words, item)}
