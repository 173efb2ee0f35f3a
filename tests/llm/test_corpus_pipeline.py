"""Stages of the corpus pipeline on small rows."""

import pytest

import corpus_pipeline
from corpus_pipeline import cut_repeated_passages, drop_benchmark_leaks, keep_languages, keep_one_of_each

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    """Rows numbered from 0; every text stands for a made-up document."""
    rows = [(i, t, "en", "s", len(t) if t is not None else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(start, n):
    return " ".join(f"w{i}" for i in range(start, start + n))


@pytest.mark.parametrize("lang", [None, "en"])
def test_texts_with_letters_stay_with_and_without_labels(spark, lang):
    rows = [(1, "some words"), (2, "12 $ !"), (3, None), (4, ""), (5, "\n\u6f22 1")]
    docs = spark.createDataFrame([(*r, lang) for r in rows], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in keep_languages(spark, docs, "").collect()) == [1, 5]


def test_one_of_each_group_of_copies_stays(spark):
    texts = [words(0, 60), words(0, 61), words(100, 60), None, "", "", words(0, 60)]
    docs = documents(spark, texts)
    kept = keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4, 5]
    assert keep_one_of_each(spark, docs.limit(0), "").collect() == []


def test_repeated_passages_are_cut(spark):
    docs = documents(spark, [words(0, 60), words(0, 60) + " new end", words(0, 60), None, ""])
    kept = cut_repeated_passages(spark, docs, "")
    assert kept.columns == docs.columns
    got = {r.doc_id: (r.text, r.n_chars) for r in kept.collect()}
    assert got.keys() == {0, 1, 3, 4} and got[0][0] == words(0, 60)
    assert got[1][0].split() == ["new", "end"] and got[1][1] == len(got[1][0])
    assert cut_repeated_passages(spark, docs.limit(0), "").collect() == []


def test_all_stages_in_a_row(spark, tmp_path):
    items = spark.createDataFrame([(1, words(500, 20)), (2, None)], "item_id long, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [words(0, 60), words(0, 60), "a " + words(500, 20), None, "", "12 3", words(200, 50)])
    kept = drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 4, 5, 6] and kept.columns == docs.columns
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == [0, 6]
