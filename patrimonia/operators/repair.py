"""Repair of local position rows whose cells slid into the wrong column.

Three corruption shapes occur in the local feed: a client id split in two
(later cells slide right, the last is lost), an id fused with the asset class
(later cells slide left, the last cell is the sentinel) and an id fragment in
the day cell. Each repaired cell is one ``CASE`` over the *raw* cells, first
match wins, so all repairs run in a single projection and their order does
not matter. A test on a NULL cell is false.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrimonia.schemas import LOCAL_COLUMNS, MISSING, REPAIRED_COLUMNS

CLASS_SUFFIX = r"^[0-9]+(FICs|Renta Variable)$"
# Asset classes that can be recovered from a fused id or a right-slid code cell.
RECOVERABLE_CLASSES = ["FICs", "Renta Variable"]
# Risk code that replaces a sentinel the client's rows could not fill.
DEFAULT_RISK_CODE = "1466"
# Asset code mistyped as 10007 in the feed, and its amount-cell form.
MISTYPED_CODE = "10007"
MISTYPED_CODE_AMOUNT = "10007.0"
FIXED_CODE = "1007"

c = F.col


def day_expr() -> Column:
    """An over-long day holds an id fragment; it becomes day 1."""
    return F.when(F.length(c("ingestion_day")) > 2, F.lit("1")).otherwise(c("ingestion_day"))


def client_id_expr() -> Column:
    """Strip text fused to the id, then re-attach fragments from day and class."""
    raw = c("id_sistema_cliente")
    fused = raw.rlike("^[0-9]") & raw.rlike("[A-Za-z]") & ~(raw.contains("E+") | raw.contains("e+"))
    base = F.when(fused, F.regexp_extract(raw, "^[0-9]+", 0)).otherwise(raw)
    with_day = F.when(F.length(c("ingestion_day")) > 2, F.concat(base, c("ingestion_day"))).otherwise(base)
    cls = c("macroactivo")
    return F.when(cls.rlike("^[0-9]+$") & (F.length(cls) > 5), F.concat(with_day, cls)).otherwise(with_day)


def asset_class_expr() -> Column:
    """Class from a fused id suffix, or from the code cell after a right slide."""
    raw = c("id_sistema_cliente")
    return (
        F.when(raw.rlike(CLASS_SUFFIX), F.regexp_extract(raw, CLASS_SUFFIX, 1))
        .when(c("cod_activo").isin(*RECOVERABLE_CLASSES), c("cod_activo"))
        .otherwise(c("macroactivo"))
    )


def asset_code_expr() -> Column:
    """Code from the class or amount cell after a slide; 10007 is 1007."""
    cls, aba = c("macroactivo"), c("aba")
    return (
        F.when((F.length(cls) <= 6) & cls.startswith("10"), cls)
        .when((F.length(aba) <= 6) & aba.startswith("10"), aba)
        .when((c("cod_activo") == MISTYPED_CODE) | (aba == MISTYPED_CODE_AMOUNT), F.lit(FIXED_CODE))
        .otherwise(c("cod_activo"))
    )


def amount_expr() -> Column:
    """Amount from the code or risk cell when cells slid."""
    code, risk = c("cod_activo"), c("cod_perfil_riesgo")
    return (
        F.when((F.length(code) > 6) & code.rlike(r"^[0-9.]+$"), code)
        .when(F.length(risk) > 6, risk)
        .otherwise(c("aba"))
    )


def risk_code_expr() -> Column:
    """Risk code from the bank or amount cell; blank where a bank code slid in."""
    risk, bank, aba = c("cod_perfil_riesgo"), c("cod_banca"), c("aba")
    return (
        F.when(risk == "PN", F.lit(""))
        .when(bank.startswith("14"), bank)
        .when((F.length(aba) < 7) & aba.startswith("14"), aba)
        .otherwise(risk)
    )


def bank_code_expr() -> Column:
    """Bank code from the year or risk cell when cells slid."""
    return (
        F.when(F.length(c("year")) == 2, c("year"))
        .when(F.length(c("cod_perfil_riesgo")) == 2, c("cod_perfil_riesgo"))
        .otherwise(c("cod_banca"))
    )


def period_month_expr() -> Column:
    """A sentinel ingestion month is taken from the month cell."""
    return F.when(c("ingestion_month") == MISSING, c("month")).otherwise(c("ingestion_month"))


def drop_missing_client(df: DataFrame) -> DataFrame:
    """Drop rows whose client id is exactly the sentinel; NULL ids stay."""
    return df.where(~c("id_sistema_cliente").eqNullSafe(MISSING))


def _with(df: DataFrame, name: str, expr: Column) -> DataFrame:
    return df.select(*[c(x) for x in LOCAL_COLUMNS], expr.alias(name))


def repair_day(df: DataFrame) -> DataFrame:
    return _with(df, "new_ingestion_day", day_expr())


def repair_client_id(df: DataFrame) -> DataFrame:
    return _with(df, "new_id_sistema", client_id_expr())


def repair_asset_class(df: DataFrame) -> DataFrame:
    return _with(df, "new_macroactivo", asset_class_expr())


def repair_asset_code(df: DataFrame) -> DataFrame:
    return _with(df, "new_cod_activo", asset_code_expr())


def repair_amount(df: DataFrame) -> DataFrame:
    return _with(df, "new_aba", amount_expr())


def repair_risk_code(df: DataFrame) -> DataFrame:
    return _with(df, "new_cod_perfil", risk_code_expr())


def repair_bank_code(df: DataFrame) -> DataFrame:
    return _with(df, "new_cod_banca", bank_code_expr())


def repair_period(df: DataFrame) -> DataFrame:
    """Replace a sentinel ingestion month; add new_year and new_month."""
    month = period_month_expr()
    cols = [month.alias(x) if x == "ingestion_month" else c(x) for x in LOCAL_COLUMNS]
    return df.select(*cols, c("ingestion_year").alias("new_year"), month.alias("new_month"))


def repair_columns() -> list[Column]:
    """The nine repaired cells, each read from the raw cells."""
    exprs = {
        "new_ingestion_day": day_expr(),
        "new_id_sistema": client_id_expr(),
        "new_macroactivo": asset_class_expr(),
        "new_cod_activo": asset_code_expr(),
        "new_aba": amount_expr(),
        "new_cod_perfil": risk_code_expr(),
        "new_cod_banca": bank_code_expr(),
        "new_year": c("ingestion_year"),
        "new_month": period_month_expr(),
    }
    return [exprs[name].alias(name) for name in REPAIRED_COLUMNS]


def repair_rows(df: DataFrame) -> DataFrame:
    """Every local repair in one projection over raw cells (no row filter)."""
    month = period_month_expr()
    raw = [month.alias(x) if x == "ingestion_month" else c(x) for x in LOCAL_COLUMNS]
    return df.select(*raw, *repair_columns())


def repair_local_rows(df: DataFrame) -> DataFrame:
    """Drop rows without client, then apply every repair in one pass."""
    return repair_rows(drop_missing_client(df))


# DuckDB statements over the raw table ``historico_macroactivos`` that state
# what the repairs return; the tests compare the operators with them.
_SQL_EXPR = {
    "new_ingestion_day": "CASE WHEN length(ingestion_day) > 2 THEN '1' ELSE ingestion_day END",
    # Reads the helper columns _id_base and _id_day of the source subquery.
    "new_id_sistema": """CASE WHEN regexp_matches(macroactivo, '^[0-9]+$') AND length(macroactivo) > 5
        THEN _id_day || macroactivo ELSE _id_day END""",
    "new_macroactivo": """CASE WHEN regexp_matches(id_sistema_cliente, '^[0-9]+(FICs|Renta Variable)$')
        THEN regexp_extract(id_sistema_cliente, '^[0-9]+(FICs|Renta Variable)$', 1)
        WHEN cod_activo IN ('FICs', 'Renta Variable') THEN cod_activo ELSE macroactivo END""",
    "new_cod_activo": """CASE WHEN length(macroactivo) <= 6 AND starts_with(macroactivo, '10') THEN macroactivo
        WHEN length(aba) <= 6 AND starts_with(aba, '10') THEN aba
        WHEN cod_activo = '10007' OR aba = '10007.0' THEN '1007' ELSE cod_activo END""",
    "new_aba": """CASE WHEN length(cod_activo) > 6 AND regexp_matches(cod_activo, '^[0-9.]+$') THEN cod_activo
        WHEN length(cod_perfil_riesgo) > 6 THEN cod_perfil_riesgo ELSE aba END""",
    "new_cod_perfil": """CASE WHEN cod_perfil_riesgo = 'PN' THEN '' WHEN starts_with(cod_banca, '14') THEN cod_banca
        WHEN length(aba) < 7 AND starts_with(aba, '14') THEN aba ELSE cod_perfil_riesgo END""",
    "new_cod_banca": """CASE WHEN length("year") = 2 THEN "year" WHEN length(cod_perfil_riesgo) = 2
        THEN cod_perfil_riesgo ELSE cod_banca END""",
    "new_year": "ingestion_year",
    "new_month": "CASE WHEN ingestion_month = 'NaN' THEN \"month\" ELSE ingestion_month END",
}

_RAW_LIST = ", ".join(f'"{x}"' for x in LOCAL_COLUMNS)
_RAW_WITH_MONTH = ", ".join(
    f'{_SQL_EXPR["new_month"]} AS ingestion_month' if x == "ingestion_month" else f'"{x}"' for x in LOCAL_COLUMNS
)

# The raw table with the two intermediate steps of the id repair attached.
_ID_STEPS_SQL = """(SELECT *, CASE WHEN length(ingestion_day) > 2 THEN _id_base || ingestion_day
        ELSE _id_base END AS _id_day
    FROM (SELECT *, CASE WHEN regexp_matches(id_sistema_cliente, '^[0-9]')
            AND regexp_matches(id_sistema_cliente, '[A-Za-z]')
            AND NOT (contains(id_sistema_cliente, 'E+') OR contains(id_sistema_cliente, 'e+'))
            THEN regexp_extract(id_sistema_cliente, '^[0-9]+', 0) ELSE id_sistema_cliente END AS _id_base
        FROM historico_macroactivos) AS with_base) AS raw_rows"""


def _one_repair_sql(name: str) -> str:
    return f"SELECT {_RAW_LIST}, {_SQL_EXPR[name]} AS {name} FROM {_ID_STEPS_SQL}"


ROWS_WITH_CLIENT_SQL = (
    f"SELECT {_RAW_LIST} FROM historico_macroactivos WHERE id_sistema_cliente IS DISTINCT FROM 'NaN'"
)
REPAIRED_DAY_SQL = _one_repair_sql("new_ingestion_day")
REPAIRED_CLIENT_ID_SQL = _one_repair_sql("new_id_sistema")
REPAIRED_ASSET_CLASS_SQL = _one_repair_sql("new_macroactivo")
REPAIRED_ASSET_CODE_SQL = _one_repair_sql("new_cod_activo")
REPAIRED_AMOUNT_SQL = _one_repair_sql("new_aba")
REPAIRED_RISK_CODE_SQL = _one_repair_sql("new_cod_perfil")
REPAIRED_BANK_CODE_SQL = _one_repair_sql("new_cod_banca")
REPAIRED_PERIOD_SQL = (
    f"SELECT {_RAW_WITH_MONTH}, ingestion_year AS new_year, {_SQL_EXPR['new_month']} AS new_month "
    "FROM historico_macroactivos"
)
REPAIRED_LOCAL_ROWS_SQL = (
    f"SELECT {_RAW_WITH_MONTH}, "
    + ", ".join(f"{_SQL_EXPR[n]} AS {n}" for n in REPAIRED_COLUMNS)
    + f" FROM {_ID_STEPS_SQL} WHERE id_sistema_cliente IS DISTINCT FROM 'NaN'"
)
