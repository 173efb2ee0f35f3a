"""The distributed ordinal against a sort done in Python."""

import random

from pyspark.sql import functions as F

from patrimonia.functions.groups import broadcast_if_small, ordinal_within, spread


def test_ordinal_matches_python_sort(spark):
    rng = random.Random(5)
    # One group far larger than the others, many tied counts.
    rows = [("big" if rng.random() < 0.6 else f"g{rng.randint(0, 4)}", rng.randint(0, 30), f"v{i:05d}")
            for i in range(6000)]
    df = spark.createDataFrame(rows, "grupo string, n int, valor string").repartition(5)
    got = {(r.grupo, r.valor): r.orden for r in
           ordinal_within(df, ["grupo"], [F.col("n").desc(), F.col("valor").asc()], partitions=7).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        for i, r in enumerate(members):
            want[(g, r[2])] = i + 1
    assert got == want


def test_broadcast_only_under_the_limit(spark):
    small = spark.range(3)
    assert "broadcast" in str(broadcast_if_small(small, 5)._jdf.queryExecution().logical()).lower()
    assert broadcast_if_small(small, 2) is small


def test_tasks_of_a_large_table_are_dealt_by_rows(spark):
    rows = spark.range(5000)
    plan = spread(rows, "id", rows_per_task=2)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id" in plan and ", 2500)" in plan
    assert "REPARTITION_BY_COL" in spread(rows, "id")._jdf.queryExecution().executedPlan().toString()
