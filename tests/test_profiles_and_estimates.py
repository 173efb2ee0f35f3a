"""Sampling and approximate summaries against exact DuckDB counts."""

import math

from patrimonia.operators import portfolio as pf
from patrimonia.operators import profiling as prof
from patrimonia.plans import from_tables as ft
from tests.helpers import canonical, duck_connection


def test_sample_is_five_input_rows_and_repeatable(spark, odd_folder):
    first = ft.sample_rows(spark, odd_folder)
    rows = [tuple(r) for r in first.collect()]
    assert len(rows) == 5
    again = [tuple(r) for r in ft.sample_rows(spark, odd_folder).repartition(7).collect()]
    assert canonical(rows) == canonical(again)
    table = ft._local(spark, odd_folder)
    for r in rows:
        cond = None
        for name, v in zip(table.columns, r):
            part = table[name].eqNullSafe(v)
            cond = part if cond is None else cond & part
        assert table.where(cond).count() >= rows.count(r)


def test_sample_of_short_table_is_whole_table(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", "x")], "p string, q string")
    assert canonical([tuple(r) for r in prof.sample_rows(df, 5).collect()]) == canonical(
        [("a", None), ("a", None), ("b", "x")]
    )


def test_distinct_clients_within_ten_percent(spark, small_folder):
    got = {(r.fecha, r.moneda): r.clientes_aprox for r in ft.approx_distinct_clients(spark, small_folder).collect()}
    con = duck_connection(small_folder)
    exact = con.execute(
        pf.portfolio_chain_sql() + "\nSELECT fecha, moneda, count(DISTINCT id_sistema_cliente) FROM v_dated GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(exact)
    for fecha, moneda, n in exact:
        est = got[(fecha, moneda)]
        assert (n == 0 and est == 0) or abs(est - n) <= 0.1 * n


def test_aum_quantiles_rank_error(spark, small_folder):
    values = sorted(float(r.aum_total) for r in ft.client_metrics(spark, small_folder).collect() if r.aum_total is not None)
    n = len(values)
    rows = ft.approx_aum_quantiles(spark, small_folder).orderBy("q").collect()
    assert [r.q for r in rows] == [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    prev = -math.inf
    for r in rows:
        assert r.valor in values
        target = math.ceil(r.q * n)
        positions = [i + 1 for i, v in enumerate(values) if v == r.valor]
        assert min(abs(p - target) for p in positions) <= max(0.01 * n, 1)
        assert r.valor >= prev
        prev = r.valor


def test_frequent_values_bounds(spark, odd_folder):
    got = {(r.tabla, r.columna, r.valor): r.frecuencia_aprox for r in ft.approx_value_counts(spark, odd_folder).collect()}
    con = duck_connection(odd_folder)
    exact = con.execute(prof.VALUE_COUNTS_SQL).fetchall()
    base = {}
    for t, col, _, f, _ in exact:
        base[(t, col)] = base.get((t, col), 0) + f
    for t, col, v, f, _ in exact:
        m = base[(t, col)]
        if f >= 0.01 * m:
            assert (t, col, v) in got
        if (t, col, v) in got:
            assert f >= 0.009 * m
            assert abs(got[(t, col, v)] - f) <= 0.001 * m
