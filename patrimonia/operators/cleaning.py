"""Deduplication, imputation and typing of the two position feeds.

Imputation fills a missing cell from the client's other rows. The group modes
are computed once from the deduplicated rows (all four fills read columns that
no earlier fill changes) by counting values, which combines on the map side, so
a hot client reaches the shuffle as a few counts per task. The modes are joined
back on the client id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrimonia.functions.dates import MATURITY_PATTERN, maturity_date
from patrimonia.functions.groups import spread
from patrimonia.functions.numbers import NUMBER_PATTERN, parse_decimal
from patrimonia.operators.repair import DEFAULT_RISK_CODE, REPAIRED_LOCAL_ROWS_SQL, repair_rows
from patrimonia.schemas import AMOUNT, CLIENT_ID, COUPON, INTL_COLUMNS, LOCAL_COLUMNS, MISSING, QUANTITY, REPAIRED_COLUMNS
from patrimonia.sources.warehouse import materialize

c = F.col

REPAIRED_ROW_COLUMNS = LOCAL_COLUMNS + REPAIRED_COLUMNS
# Label written for a foreign ticker the feed left missing.
UNKNOWN_SYMBOL = "Desconocido"
# Date-like text in the coupon cell: a maturity that swapped places with it.
DATE_IN_COUPON = "[0-9]{1}/[0-9]{2}/[0-9]{4}"

ID = "new_id_sistema"
CODE = "new_cod_activo"
CLASS = "new_macroactivo"
RISK = "new_cod_perfil"
BANK = "new_cod_banca"


def _empty(col: Column) -> Column:
    """The cell is the sentinel or the empty string (false on NULL)."""
    return F.coalesce(col.isin(MISSING, ""), F.lit(False))


def _usable(col: Column) -> Column:
    return col.isNotNull() & ~col.isin(MISSING, "")


def dedup_local(df: DataFrame) -> DataFrame:
    """Distinct over raw and repaired cells together (20 columns).

    The repaired cells follow from the raw ones, so rows are equal if their raw
    cells are. Only those are sent, and repaired again afterwards. A client's
    rows of one asset and year come together, which lets the client modes
    combine before they are sent.

    Rows of short, repetitive text are many times larger in memory than in a
    shuffle, so the tasks of a large feed are dealt by rows and not by bytes.
    """
    raw = df.select(*LOCAL_COLUMNS)
    return repair_rows(spread(raw, "id_sistema_cliente", "cod_activo", "ingestion_year").distinct())


# Join key of the per-client modes: the client id wrapped in a struct, which is
# never NULL. Rows with a NULL id meet their own group's modes but are never
# filled (see the guards in ``impute``).
CLIENT_KEY = "_client"


def _winner(value: Column) -> Column:
    """The value with most ``_votes``, the lowest of several; NULL only where
    there is no other."""
    return F.min_by(value, F.struct(value.isNull(), -c("_votes"), value))


def commonest(keyed: DataFrame, value: Column, alias: str) -> DataFrame:
    """The most frequent ``value`` of each client.

    Values are counted first and only the counts are sent on, so a task holds
    a number for each value in memory and never the rows themselves.
    """
    votes = keyed.select(CLIENT_KEY, value.alias("_value"))
    counted = votes.groupBy(CLIENT_KEY, "_value").agg(F.count(F.lit(1)).alias("_votes"))
    return counted.groupBy(CLIENT_KEY).agg(_winner(c("_value")).alias(alias))


def client_code_modes(keyed: DataFrame) -> DataFrame:
    """Per client, the modal asset code (sentinel and empty codes vote too) and a
    map from asset code to that code's modal usable class.

    A client holds a bounded set of codes, so the map stays small even for
    the largest client; it lets one join on the client serve every fill.
    """
    votes = keyed.select(CLIENT_KEY, CODE, F.when(_usable(c(CLASS)), c(CLASS)).alias("_class"))
    counted = votes.groupBy(CLIENT_KEY, CODE, "_class").agg(F.count(F.lit(1)).alias("_votes"))
    # By client, so that both groupings below need no further exchange.
    codes = counted.repartition(CLIENT_KEY).groupBy(CLIENT_KEY, CODE)
    codes = codes.agg(_winner(c("_class")).alias("_class_mode"), F.sum("_votes").alias("_votes"))
    entry = F.when(c(CODE).isNotNull(), F.struct(c(CODE), c("_class_mode")))
    return codes.groupBy(CLIENT_KEY).agg(
        F.map_from_entries(F.collect_list(entry)).alias("_class_modes"), _winner(c(CODE)).alias("_code_mode")
    )


def client_modes(keyed: DataFrame, wanted: list[str]) -> DataFrame:
    """Per client, the modes named in ``wanted``: ``_risk_mode`` and ``_bank_mode``
    of usable codes, and those of ``client_code_modes``."""
    modes = [
        commonest(keyed, F.when(_usable(c(column)), c(column)), name)
        for name, column in (("_risk_mode", RISK), ("_bank_mode", BANK))
        if name in wanted
    ]
    if "_class_modes" in wanted or "_code_mode" in wanted:
        modes.append(client_code_modes(keyed))
    return reduce(lambda a, b: a.join(b, CLIENT_KEY), modes).select(CLIENT_KEY, *wanted)


def impute(
    df: DataFrame,
    fill_class: bool = True,
    fill_risk: bool = True,
    default_risk: bool = True,
    fill_bank: bool = True,
    fill_code: bool = True,
) -> DataFrame:
    """Apply the imputation steps, in order, to deduplicated repaired rows.

    Steps: asset class from the (client, code) group; risk code from the
    client; remaining sentinel risk code to the default; bank code from the
    client; sentinel asset code to the client's modal code. A missing cell is
    the sentinel or the empty string; modes count each row once and break ties
    to the lowest value in code-point order. Every mode reads columns that no
    earlier step changes, so all of them come from ``df`` itself.

    The rows are stored first, since they are read three times; raw cells that the
    caller left out stay out. The modes are aggregated per client (counted on the
    map side), stored as well, and joined in one left join on the client to the rows
    with a missing cell; other rows stay where they are. Adaptive execution
    broadcasts the mode table when it is small and splits a hot client's partition
    when not.
    """
    if not (fill_class or fill_risk or fill_bank or fill_code):
        return default_risk_code(df) if default_risk else df
    names = [x for x in REPAIRED_ROW_COLUMNS if x in df.columns]
    df = materialize(df.select(*names), "local-rows")
    keyed = df.withColumn(CLIENT_KEY, F.struct(c(ID)))
    wanted = {"_class_modes": fill_class, "_risk_mode": fill_risk, "_bank_mode": fill_bank, "_code_mode": fill_code}
    # Stored first, so that the join reads an exchange of its own and adaptive
    # execution can split the partition of a client with very many rows.
    modes = materialize(client_modes(keyed, [x for x, fill in wanted.items() if fill]), "client-modes")
    has_id = c(ID).isNotNull()
    missing_code = F.coalesce(c(CODE) == MISSING, F.lit(False))
    steps = [(fill_class, _empty(c(CLASS))), (fill_risk, _empty(c(RISK))), (fill_bank, _empty(c(BANK))), (fill_code, missing_code)]
    incomplete = has_id & reduce(Column.__or__, [missing for fill, missing in steps if fill])
    rows = keyed.where(incomplete).join(modes, CLIENT_KEY, "left")
    out = {name: c(name) for name in names}
    if fill_class:
        mode = F.when(c(CODE).isNotNull(), F.try_element_at(c("_class_modes"), c(CODE)))
        out[CLASS] = F.when(has_id & _empty(c(CLASS)) & mode.isNotNull(), mode).otherwise(c(CLASS))
    if fill_risk:
        out[RISK] = F.when(has_id & _empty(c(RISK)) & c("_risk_mode").isNotNull(), c("_risk_mode")).otherwise(
            c(RISK)
        )
    if fill_bank:
        out[BANK] = F.when(has_id & _empty(c(BANK)) & c("_bank_mode").isNotNull(), c("_bank_mode")).otherwise(
            c(BANK)
        )
    if fill_code:
        out[CODE] = F.when(has_id & missing_code & c("_code_mode").isNotNull(), c("_code_mode")).otherwise(c(CODE))
    filled = rows.select(*[out[name].alias(name) for name in names])
    filled = df.where(~incomplete).unionByName(filled)
    return default_risk_code(filled) if default_risk else filled


def fill_asset_class(df: DataFrame) -> DataFrame:
    return impute(df, True, False, False, False, False)


def fill_risk_code(df: DataFrame) -> DataFrame:
    return impute(df, False, True, False, False, False)


def default_risk_code(df: DataFrame, default: str = DEFAULT_RISK_CODE) -> DataFrame:
    """A risk code still exactly the sentinel becomes the default; '' stays."""
    cols = [
        F.when(c(RISK) == MISSING, F.lit(default)).otherwise(c(RISK)).alias(RISK) if n == RISK else c(n)
        for n in df.columns
    ]
    return df.select(*cols)


def fill_bank_code(df: DataFrame) -> DataFrame:
    return impute(df, False, False, False, True, False)


def fill_asset_code(df: DataFrame) -> DataFrame:
    return impute(df, False, False, False, False, True)


def type_local(df: DataFrame) -> DataFrame:
    """The eleven final local columns: repaired text, id and amount as decimals."""
    return df.select(
        c("ingestion_year"),
        c("ingestion_month"),
        c("new_ingestion_day").alias("ingestion_day"),
        parse_decimal(c(ID), CLIENT_ID).alias("id_sistema_cliente"),
        c(CLASS).alias("macroactivo"),
        c(CODE).alias("cod_activo"),
        parse_decimal(c("new_aba"), AMOUNT).alias("aba"),
        c(RISK).alias("cod_perfil"),
        c(BANK).alias("cod_banca"),
        c("new_year").alias("year"),
        c("new_month").alias("month"),
    )


def drop_bad_coupon(df: DataFrame) -> DataFrame:
    """Drop foreign rows whose coupon is the sentinel or holds a date."""
    coupon = c("tasa_cupon")
    bad = F.coalesce((coupon == MISSING) | coupon.rlike(DATE_IN_COUPON), F.lit(False))
    return df.where(~bad)


def dedup_intl(df: DataFrame) -> DataFrame:
    """Distinct over the twelve text columns of the foreign feed, by rows per
    task as in ``dedup_local``."""
    return spread(df.select(*INTL_COLUMNS), *INTL_COLUMNS).distinct()


def fill_symbol(df: DataFrame) -> DataFrame:
    """A sentinel ticker reads as unknown; NULL stays NULL."""
    cols = [
        F.when(c("simbol") == MISSING, F.lit(UNKNOWN_SYMBOL)).otherwise(c("simbol")).alias("simbol")
        if n == "simbol"
        else c(n)
        for n in df.columns
    ]
    return df.select(*cols)


def type_intl(df: DataFrame) -> DataFrame:
    """Decimal id, quantity, value and coupon; maturity parsed as M/d/yyyy."""
    return df.select(
        c("ingestion_year"),
        c("ingestion_month"),
        c("ingestion_day"),
        parse_decimal(c("id_sistema_cliente"), CLIENT_ID).alias("id_sistema_cliente"),
        c("simbol"),
        c("cusip"),
        c("isin"),
        c("nombre_activo"),
        parse_decimal(c("cantidad"), QUANTITY).alias("cantidad"),
        parse_decimal(c("valor_mercado"), AMOUNT).alias("valor_mercado"),
        maturity_date(c("fecha_vencimiento")).alias("fecha_vencimiento"),
        parse_decimal(c("tasa_cupon"), COUPON).alias("tasa_cupon"),
    )


# DuckDB statements over the raw tables that state what the cleaning steps
# return. ``local_chain_sql(step)`` gives the rows after that step.
_REPAIRED_LIST = ", ".join(f'"{x}"' for x in REPAIRED_ROW_COLUMNS)


def _mode_sql(source: str, keys: list[str], value: str, where: str, alias: str) -> str:
    k = ", ".join(keys)
    return f"""SELECT {k}, {value} AS {alias} FROM (
        SELECT {k}, {value}, row_number() OVER (PARTITION BY {k} ORDER BY n DESC, {value}) AS rn
        FROM (SELECT {k}, {value}, count(*) AS n FROM {source} WHERE {where} GROUP BY {k}, {value}) AS counted
    ) AS ranked WHERE rn = 1"""


def _fill_sql(prev: str, col: str, keys: list[str], alias: str, cond: str) -> str:
    on = " AND ".join(f"p.{k} = m.{k}" for k in keys)
    cols = ", ".join(
        f"CASE WHEN {cond} AND m.{alias} IS NOT NULL THEN m.{alias} ELSE p.{col} END AS {col}"
        if x == col
        else f'p."{x}"'
        for x in REPAIRED_ROW_COLUMNS
    )
    return f"SELECT {cols} FROM {prev} AS p LEFT JOIN m_{alias} AS m ON {on}"


_USABLE = "{c} IS NOT NULL AND {c} NOT IN ('NaN', '')"
LOCAL_STEPS = ["repaired", "deduped", "filled_class", "filled_risk", "defaulted_risk", "filled_bank", "filled_code"]


def local_chain_sql(step: str) -> str:
    """WITH-clause body ending in a CTE named ``step`` (one of LOCAL_STEPS)."""
    ctes = [
        f"repaired AS ({REPAIRED_LOCAL_ROWS_SQL})",
        "deduped AS (SELECT DISTINCT * FROM repaired)",
        "m_class_mode AS ("
        + _mode_sql(
            "deduped",
            ["new_id_sistema", "new_cod_activo"],
            "new_macroactivo",
            "new_id_sistema IS NOT NULL AND new_cod_activo IS NOT NULL AND " + _USABLE.format(c="new_macroactivo"),
            "class_mode",
        )
        + ")",
        "m_risk_mode AS ("
        + _mode_sql(
            "deduped",
            ["new_id_sistema"],
            "new_cod_perfil",
            "new_id_sistema IS NOT NULL AND " + _USABLE.format(c="new_cod_perfil"),
            "risk_mode",
        )
        + ")",
        "m_bank_mode AS ("
        + _mode_sql(
            "deduped",
            ["new_id_sistema"],
            "new_cod_banca",
            "new_id_sistema IS NOT NULL AND " + _USABLE.format(c="new_cod_banca"),
            "bank_mode",
        )
        + ")",
        "m_code_mode AS ("
        + _mode_sql(
            "deduped",
            ["new_id_sistema"],
            "new_cod_activo",
            "new_id_sistema IS NOT NULL AND new_cod_activo IS NOT NULL",
            "code_mode",
        )
        + ")",
        "filled_class AS ("
        + _fill_sql(
            "deduped",
            "new_macroactivo",
            ["new_id_sistema", "new_cod_activo"],
            "class_mode",
            "p.new_macroactivo IN ('NaN', '')",
        )
        + ")",
        "filled_risk AS ("
        + _fill_sql("filled_class", "new_cod_perfil", ["new_id_sistema"], "risk_mode", "p.new_cod_perfil IN ('NaN', '')")
        + ")",
        "defaulted_risk AS (SELECT * REPLACE (CASE WHEN new_cod_perfil = 'NaN' THEN '1466' ELSE new_cod_perfil END "
        "AS new_cod_perfil) FROM filled_risk)",
        "filled_bank AS ("
        + _fill_sql("defaulted_risk", "new_cod_banca", ["new_id_sistema"], "bank_mode", "p.new_cod_banca IN ('NaN', '')")
        + ")",
        "filled_code AS ("
        + _fill_sql("filled_bank", "new_cod_activo", ["new_id_sistema"], "code_mode", "p.new_cod_activo = 'NaN'")
        + ")",
    ]
    return "WITH " + ",\n".join(ctes)


def _decimal_sql(col: str, dtype: str) -> str:
    return f"CASE WHEN regexp_matches(trim({col}), '{NUMBER_PATTERN}') THEN TRY_CAST(trim({col}) AS {dtype}) END"


TYPED_LOCAL_SELECT_SQL = f"""SELECT ingestion_year, ingestion_month, new_ingestion_day AS ingestion_day,
    {_decimal_sql('new_id_sistema', 'DECIMAL(38,0)')} AS id_sistema_cliente,
    new_macroactivo AS macroactivo, new_cod_activo AS cod_activo,
    {_decimal_sql('new_aba', 'DECIMAL(24,4)')} AS aba,
    new_cod_perfil AS cod_perfil, new_cod_banca AS cod_banca, new_year AS "year", new_month AS "month"
    FROM filled_code"""

CLEAN_LOCAL_SQL = local_chain_sql("filled_code") + "\n" + TYPED_LOCAL_SELECT_SQL
DEDUPED_LOCAL_SQL = local_chain_sql("deduped") + "\nSELECT * FROM deduped"
FILLED_CLASS_SQL = local_chain_sql("filled_class") + "\nSELECT * FROM filled_class"
FILLED_RISK_SQL = local_chain_sql("filled_risk") + "\nSELECT * FROM filled_risk"
DEFAULTED_RISK_SQL = local_chain_sql("defaulted_risk") + "\nSELECT * FROM defaulted_risk"
FILLED_BANK_SQL = local_chain_sql("filled_bank") + "\nSELECT * FROM filled_bank"
FILLED_CODE_SQL = local_chain_sql("filled_code") + "\nSELECT * FROM filled_code"

_INTL_LIST = ", ".join(f'"{x}"' for x in INTL_COLUMNS)
GOOD_COUPON_SQL = (
    f"SELECT {_INTL_LIST} FROM historico_internacional WHERE NOT coalesce(tasa_cupon = 'NaN' "
    f"OR regexp_matches(tasa_cupon, '{DATE_IN_COUPON}'), false)"
)
DEDUPED_INTL_SQL = f"SELECT DISTINCT * FROM ({GOOD_COUPON_SQL}) AS good"
LABELLED_INTL_SQL = (
    "SELECT * REPLACE (CASE WHEN simbol = 'NaN' THEN 'Desconocido' ELSE simbol END AS simbol) "
    f"FROM ({DEDUPED_INTL_SQL}) AS deduped"
)
CLEAN_INTL_SQL = f"""SELECT ingestion_year, ingestion_month, ingestion_day,
    {_decimal_sql('id_sistema_cliente', 'DECIMAL(38,0)')} AS id_sistema_cliente,
    simbol, cusip, isin, nombre_activo,
    {_decimal_sql('cantidad', 'DECIMAL(24,8)')} AS cantidad,
    {_decimal_sql('valor_mercado', 'DECIMAL(24,4)')} AS valor_mercado,
    CASE WHEN regexp_matches(fecha_vencimiento, '{MATURITY_PATTERN}')
        THEN CAST(try_strptime(fecha_vencimiento, '%m/%d/%Y') AS DATE) END AS fecha_vencimiento,
    {_decimal_sql('tasa_cupon', 'DECIMAL(24,8)')} AS tasa_cupon
    FROM ({LABELLED_INTL_SQL}) AS labelled"""
