"""The two cleaning pipelines and their load report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrimonia.operators.cleaning import (
    CLEAN_INTL_SQL,
    GOOD_COUPON_SQL,
    TYPED_LOCAL_SELECT_SQL,
    dedup_intl,
    dedup_local,
    drop_bad_coupon,
    fill_symbol,
    impute,
    local_chain_sql,
    type_intl,
    type_local,
)
from patrimonia.operators.repair import repair_local_rows
from patrimonia.schemas import MISSING, REPAIRED_COLUMNS

c = F.col


def clean_local(raw: DataFrame) -> DataFrame:
    """Repair, deduplicate, impute and type the local history.

    Rows that are equal after repair but came from different raw rows both
    stay, because the deduplication compares raw and repaired cells together.
    """
    deduped = raw.transform(repair_local_rows).transform(dedup_local)
    return deduped.select("ingestion_year", "ingestion_month", *REPAIRED_COLUMNS).transform(impute).transform(type_local)


def clean_intl(raw: DataFrame) -> DataFrame:
    """Drop bad coupons, deduplicate, label missing tickers and type."""
    return raw.transform(drop_bad_coupon).transform(dedup_intl).transform(fill_symbol).transform(type_intl)


def _contributions(table: str, agg: DataFrame, terms: list[tuple[str, str, int]]) -> DataFrame:
    """Stack ``(measure, sign * column)`` rows from a one-row aggregate."""
    stacked = ", ".join(f"'{m}', CAST(`{col}` AS BIGINT) * {sign}" for m, col, sign in terms)
    return agg.selectExpr(f"stack({len(terms)}, {stacked}) AS (medida, filas)").select(
        F.lit(table).alias("tabla"), "medida", "filas"
    )


def cleaning_report(
    raw_local: DataFrame,
    raw_intl: DataFrame,
    final_local: DataFrame | None = None,
    final_intl: DataFrame | None = None,
) -> DataFrame:
    """Rows removed or left untyped by each cleaning step, per feed.

    Each count comes from one global aggregate; a removal count is a signed
    sum of two of them (rows in minus rows out), so the report is a union of
    signed contributions summed per measure. Imputation and typing keep every
    row, so the final counts are those of the typed tables; pass the final
    tables when they are already written, to count them instead of cleaning
    again.
    """
    final_local = final_local if final_local is not None else clean_local(raw_local)
    final_intl = final_intl if final_intl is not None else clean_intl(raw_intl)
    local_raw = raw_local.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(c("id_sistema_cliente").eqNullSafe(MISSING)).alias("no_client"),
    )
    local_final = final_local.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(c("id_sistema_cliente").isNull()).alias("id_null"),
        F.count_if(c("aba").isNull()).alias("aba_null"),
    )
    intl_raw = raw_intl.agg(F.count(F.lit(1)).alias("rows"))
    intl_good = drop_bad_coupon(raw_intl).agg(F.count(F.lit(1)).alias("rows"))
    intl_final = final_intl.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(c("id_sistema_cliente").isNull()).alias("id_null"),
        F.count_if(c("cantidad").isNull()).alias("qty_null"),
        F.count_if(c("valor_mercado").isNull()).alias("value_null"),
        F.count_if(c("fecha_vencimiento").isNull()).alias("maturity_null"),
        F.count_if(c("tasa_cupon").isNull()).alias("coupon_null"),
    )
    parts = [
        _contributions(
            "local",
            local_raw,
            [("filas_raw", "rows", 1), ("sin_cliente", "no_client", 1), ("duplicados", "rows", 1),
             ("duplicados", "no_client", -1)],
        ),
        _contributions(
            "local",
            local_final,
            [("duplicados", "rows", -1), ("filas_final", "rows", 1), ("id_nulo", "id_null", 1),
             ("aba_nulo", "aba_null", 1)],
        ),
        _contributions("internacional", intl_raw, [("filas_raw", "rows", 1), ("cupon_invalido", "rows", 1)]),
        _contributions("internacional", intl_good, [("cupon_invalido", "rows", -1), ("duplicados", "rows", 1)]),
        _contributions(
            "internacional",
            intl_final,
            [("duplicados", "rows", -1), ("filas_final", "rows", 1), ("id_nulo", "id_null", 1),
             ("cantidad_nula", "qty_null", 1), ("valor_nulo", "value_null", 1),
             ("vencimiento_nulo", "maturity_null", 1), ("cupon_nulo", "coupon_null", 1)],
        ),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("tabla", "medida").agg(F.sum("filas").cast("bigint").alias("filas"))


def cleaning_report_sql() -> str:
    """DuckDB statement of the cleaning report over the raw tables."""
    return (
        local_chain_sql("filled_code")
        + f""",
final_local AS ({TYPED_LOCAL_SELECT_SQL}),
final_intl AS ({CLEAN_INTL_SQL}),
good AS ({GOOD_COUPON_SQL}),
counts AS (SELECT
    (SELECT count(*) FROM historico_macroactivos) AS l_raw,
    (SELECT count(*) FROM historico_macroactivos WHERE id_sistema_cliente = 'NaN') AS l_no_client,
    (SELECT count(*) FROM final_local) AS l_final,
    (SELECT count(*) FROM final_local WHERE id_sistema_cliente IS NULL) AS l_id,
    (SELECT count(*) FROM final_local WHERE aba IS NULL) AS l_aba,
    (SELECT count(*) FROM historico_internacional) AS i_raw,
    (SELECT count(*) FROM good) AS i_good,
    (SELECT count(*) FROM final_intl) AS i_final,
    (SELECT count(*) FROM final_intl WHERE id_sistema_cliente IS NULL) AS i_id,
    (SELECT count(*) FROM final_intl WHERE cantidad IS NULL) AS i_qty,
    (SELECT count(*) FROM final_intl WHERE valor_mercado IS NULL) AS i_value,
    (SELECT count(*) FROM final_intl WHERE fecha_vencimiento IS NULL) AS i_maturity,
    (SELECT count(*) FROM final_intl WHERE tasa_cupon IS NULL) AS i_coupon)
SELECT tabla, medida, CAST(filas AS BIGINT) AS filas FROM counts, (VALUES
    ('local', 'filas_raw'), ('local', 'sin_cliente'), ('local', 'duplicados'), ('local', 'filas_final'),
    ('local', 'id_nulo'), ('local', 'aba_nulo'), ('internacional', 'filas_raw'),
    ('internacional', 'cupon_invalido'), ('internacional', 'duplicados'), ('internacional', 'filas_final'),
    ('internacional', 'id_nulo'), ('internacional', 'cantidad_nula'), ('internacional', 'valor_nulo'),
    ('internacional', 'vencimiento_nulo'), ('internacional', 'cupon_nulo')) AS m(tabla, medida),
LATERAL (SELECT CASE medida
    WHEN 'filas_raw' THEN CASE tabla WHEN 'local' THEN l_raw ELSE i_raw END
    WHEN 'sin_cliente' THEN l_no_client
    WHEN 'duplicados' THEN CASE tabla WHEN 'local' THEN l_raw - l_no_client - l_final ELSE i_good - i_final END
    WHEN 'filas_final' THEN CASE tabla WHEN 'local' THEN l_final ELSE i_final END
    WHEN 'id_nulo' THEN CASE tabla WHEN 'local' THEN l_id ELSE i_id END
    WHEN 'aba_nulo' THEN l_aba
    WHEN 'cupon_invalido' THEN i_raw - i_good
    WHEN 'cantidad_nula' THEN i_qty
    WHEN 'valor_nulo' THEN i_value
    WHEN 'vencimiento_nulo' THEN i_maturity
    WHEN 'cupon_nulo' THEN i_coupon END AS filas) AS v"""
    )


CLEANING_REPORT_SQL = cleaning_report_sql()
