"""Hand-traced rows for each repair branch, the imputation rules and the
views, on small inputs built here (all values are made up for the test)."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from patrimonia.operators import cleaning as cl
from patrimonia.operators import portfolio as pf
from patrimonia.operators import reports as rpt
from patrimonia.operators.repair import repair_local_rows
from patrimonia.schemas import LOCAL_COLUMNS, LOCAL_RAW

# Raw line -> (month, day, id, class, code, amount, risk, bank) after repair.
REPAIR_CASES = {
    "clean": ("2024,3,15,1001234567,FICs,1001,2500000.0,1468,PR,2024,3", "3,15,1001234567,FICs,1001,2500000.0,1468,PR"),
    "split id": ("2024,3,15,1002,345678,FICs,1003.0,750000.5,1469,PR,2024", "3,15,1002345678,FICs,1003.0,750000.5,1469,PR"),
    "split id, mistyped code": (
        "2024,3,15,1002,345679,FICs,10007.0,750000.5,1469,PR,2024",
        "3,15,1002345679,FICs,1007,750000.5,1469,PR",
    ),
    "fused id": (
        "2024,3,15,1003456789Renta Variable,1004,980000.25,1467.0,PR,2024,3,NaN",
        "3,15,1003456789,Renta Variable,1004,980000.25,1467.0,PR",
    ),
    "fused id, bank PN": (
        "2024,3,15,1003456780FICs,1004,980000.25,1467.0,PN,2024,3,NaN",
        "3,15,1003456780,FICs,1004,980000.25,,PN",
    ),
    "id fragment in day": ("2024,3,56789,10045,FICs,1001,300000.0,1468,PR,2024,3", "3,1,1004556789,FICs,1001,300000.0,1468,PR"),
    "mistyped code": ("2024,3,15,1005000000,FICs,10007,300000.0,1468,PR,2024,3", "3,15,1005000000,FICs,1007,300000.0,1468,PR"),
    "scientific id": ("2024,3,15,1.00901E+11,FICs,1001,300000.0,1468,PR,2024,3", "3,15,1.00901E+11,FICs,1001,300000.0,1468,PR"),
    "no month": ("2024,NaN,15,1006000000,FICs,1001,300000.0,1468,PR,2024,4.0", "4.0,15,1006000000,FICs,1001,300000.0,1468,PR"),
    "amount as code": ("2024,3,15,1007000000,FICs,1001,1050.5,1468,PR,2024,3", "3,15,1007000000,FICs,1050.5,1050.5,1468,PR"),
    "amount as risk": ("2024,3,15,1008000000,FICs,1001,1400.0,1468,PR,2024,3", "3,15,1008000000,FICs,1001,1400.0,1400.0,PR"),
    "month as bank": (
        "2024,11,15,1009000000FICs,1004,980000.25,1467.0,PR,2024,11,NaN",
        "11,15,1009000000,FICs,1004,980000.25,1467.0,11",
    ),
}


def _local(spark, lines):
    return spark.createDataFrame([tuple(x.split(",")) for x in lines], LOCAL_RAW)


@pytest.mark.parametrize("case", sorted(REPAIR_CASES))
def test_repair_case(spark, case):
    line, want = REPAIR_CASES[case]
    rows = repair_local_rows(_local(spark, [line])).collect()
    assert len(rows) == 1
    r = rows[0]
    got = [r.new_month, r.new_ingestion_day, r.new_id_sistema, r.new_macroactivo, r.new_cod_activo, r.new_aba,
           r.new_cod_perfil, r.new_cod_banca]
    assert got == want.split(",")


def test_missing_client_is_dropped(spark):
    assert repair_local_rows(_local(spark, ["2024,3,15,NaN,FICs,1001,2500000.0,1468,PR,2024,3"])).count() == 0


def _repaired(spark, rows):
    """Deduplicated repaired rows for (id, code, class, risk, bank) tuples."""
    lines = [
        ("2024", "3", "15", i, cls, code, f"{500000 + n}.5", risk, bank, "2024", "3")
        for n, (i, code, cls, risk, bank) in enumerate(rows)
    ]
    return cl.dedup_local(repair_local_rows(spark.createDataFrame(lines, LOCAL_RAW)))


def _filled(spark, rows):
    out = cl.impute(_repaired(spark, rows)).orderBy("new_aba").collect()
    return [(r.new_macroactivo, r.new_cod_perfil, r.new_cod_banca, r.new_cod_activo) for r in out]


def test_class_filled_from_same_client_and_code(spark):
    got = _filled(spark, [("1", "1001", "FICs", "1468", "PR"), ("1", "1001", "FICs", "1468", "PR"),
                          ("1", "1001", "NaN", "1468", "PR")])
    assert [g[0] for g in got] == ["FICs", "FICs", "FICs"]


def test_risk_filled_then_defaulted(spark):
    got = _filled(spark, [("1", "1001", "FICs", "1468", "PR"), ("1", "1001", "FICs", "1467", "PR"),
                          ("1", "1001", "FICs", "NaN", "PR"), ("2", "1001", "FICs", "NaN", "PR"),
                          ("3", "1001", "FICs", "", "PR")])
    assert [g[1] for g in got] == ["1468", "1467", "1467", "1466", ""]


def test_bank_filled_only_where_missing(spark):
    got = _filled(spark, [("1", "1001", "FICs", "1468", "PR"), ("1", "1001", "FICs", "1468", "NaN")])
    assert [g[2] for g in got] == ["PR", "PR"]


def test_code_mode_counts_the_sentinel(spark):
    got = _filled(spark, [("1", "1002", "FICs", "1468", "PR"), ("1", "1001", "FICs", "1468", "PR"),
                          ("1", "NaN", "FICs", "1468", "PR"), ("2", "1001", "FICs", "1468", "PR"),
                          ("2", "NaN", "FICs", "1468", "PR"), ("2", "NaN", "FICs", "1468", "PR")])
    assert [g[3] for g in got] == ["1002", "1001", "1001", "1001", "NaN", "NaN"]


def test_coupon_rules_and_symbol_label(spark):
    def row(sym, coupon):
        return ("2024", "3", "31", "1", sym, "c", "i", "n", "1.0", "2.0", "3/15/2030", coupon)

    df = spark.createDataFrame(
        [row("A", "NaN"), row("B", "12/15/2030"), row("C", "4.25"), row("D", "12/5/2030"), row("NaN", "1.0"),
         row("NaN", "1.0"), row("E", None)],
        "ingestion_year string, ingestion_month string, ingestion_day string, "
        "id_sistema_cliente string, simbol string, cusip string, isin string, nombre_activo string, "
        "cantidad string, valor_mercado string, fecha_vencimiento string, tasa_cupon string",
    )
    out = {r.simbol: r for r in cl.type_intl(cl.fill_symbol(cl.dedup_intl(cl.drop_bad_coupon(df)))).collect()}
    assert sorted(out) == ["C", "D", "Desconocido", "E"]
    assert out["D"].tasa_cupon is None and out["C"].tasa_cupon == Decimal("4.25")
    assert str(out["C"].fecha_vencimiento) == "2030-03-15"


def _portfolio(spark):
    rows = [
        (1, "A", "FICs", 600, "COP", "2024", "3", "15"),
        (1, "B", "Renta Variable", 200, "COP", "2024", "3", "15"),
        (1, "X", None, 200, "USD", "2024", "3", "15"),
        (1, "A", "FICs", 500, "COP", "2024", "2", "15"),
        (2, "A", "FICs", 900, "COP", "2024", "2", "15"),
        (3, "A", "FICs", 0, "COP", "2024", "3", "15"),
    ]
    df = spark.createDataFrame(
        rows,
        "id int, nombre string, macro string, v int, moneda string, y string, m string, d string",
    )
    return df.select(
        F.col("id").cast("decimal(38,0)").alias("id_sistema_cliente"),
        F.col("nombre").alias("cod_activo"),
        F.col("nombre").alias("nombre_activo"),
        F.col("macro").alias("macroactivo"),
        F.col("v").cast("decimal(24,4)").alias("valor"),
        "moneda",
        F.lit("Moderado").alias("perfil_riesgo"),
        F.when(F.col("moneda") == "COP", F.lit("Banca Privada")).alias("banca"),
        F.col("y").alias("ingestion_year"),
        F.col("m").alias("ingestion_month"),
        F.col("d").alias("ingestion_day"),
    )


def test_latest_date_metrics(spark):
    metrics = {int(r.id_sistema_cliente): r for r in pf.client_metrics(pf.portfolio_current(_portfolio(spark))).collect()}
    assert sorted(metrics) == [1, 3]
    one = metrics[1]
    assert (one.aum_cop, one.aum_usd, one.aum_total) == (800, 200, 1000)
    assert (one.num_activos, one.num_macroactivos, one.num_monedas) == (3, 2, 2)
    assert one.pct_mayor_posicion == pytest.approx(60.0) and one.pct_exposicion_usd == pytest.approx(20.0)
    assert metrics[3].pct_mayor_posicion is None and metrics[3].pct_exposicion_usd is None


def test_composition_shares(spark):
    comp = pf.composition_pct(pf.asset_composition(pf.portfolio_current(_portfolio(spark))))
    got = {(int(r.id_sistema_cliente), r.nombre_activo): r.pct_portafolio for r in comp.collect()}
    assert got[(1, "A")] == Decimal("75.00") and got[(1, "B")] == Decimal("25.00")
    assert got[(1, "X")] == Decimal("100.00") and got[(3, "A")] is None


def test_range_reports_add_snapshots(spark):
    rows = rpt.positions_in_range(_portfolio(spark), clients=[1])
    kpis = rpt.range_kpis(rows).first()
    assert (kpis.aum_cop, kpis.aum_usd, kpis.num_activos) == (1300, 200, 3)
    local = rows.where(F.col("moneda") == "COP")
    top = rpt.top_local_assets(local).orderBy("rango").collect()
    assert [(t.cod_activo, int(t.valor_total)) for t in top] == [("A", 1100), ("B", 200)]
    assert rpt.positions_in_range(_portfolio(spark), "2024-04-01", "2024-03-01").count() == 0


def test_results_do_not_depend_on_partitioning(spark, small_folder):
    from patrimonia.plans.cleaning import clean_local
    from patrimonia.sources.tables import read_table
    from tests.helpers import canonical

    raw = read_table(spark, small_folder, "historico_macroactivos").select(*LOCAL_COLUMNS)
    one = canonical([tuple(r) for r in clean_local(raw.coalesce(1)).collect()])
    many = canonical([tuple(r) for r in clean_local(raw.repartition(13)).collect()])
    assert one == many
