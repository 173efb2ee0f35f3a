"""Data-quality profiles of any table.

Per-column figures are computed by one aggregation per table and unpivoted
into rows, and value frequencies by unpivoting the inspected columns into
(table, column, value) cells counted with map-side combining, so each
profile is a fixed number of passes however many columns a table has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patrimonia.functions.groups import ordinal_within
from patrimonia.functions.text import is_missing
from patrimonia.schemas import INTL_COLUMNS, LOCAL_COLUMNS, MISSING
from patrimonia.sources.tables import DECLARED, INPUT_TABLES

c = F.col

# Columns of the two feeds that the data review inspects value by value.
REVIEWED_COLUMNS = {
    "historico_macroactivos": ["id_sistema_cliente", "macroactivo", "cod_activo", "cod_perfil_riesgo", "cod_banca"],
    "historico_internacional": [
        "id_sistema_cliente",
        "simbol",
        "nombre_activo",
        "tasa_cupon",
        "cantidad",
        "fecha_vencimiento",
    ],
}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _stack(
    agg: DataFrame, table: str, names: list[str], fields: list[str], common: tuple[str, ...] = ()
) -> DataFrame:
    """Unpivot a one-row aggregate whose columns are ``{field}__{name}``;
    ``common`` columns of the aggregate are repeated on every row."""
    structs = [
        F.struct(
            F.lit(name).alias("columna"),
            F.lit(i + 1).alias("posicion"),
            *[c(f"`{f}__{name}`").alias(f) for f in fields],
            *[c(x) for x in common],
        )
        for i, name in enumerate(names)
    ]
    return agg.select(F.lit(table).alias("tabla"), F.explode(F.array(*structs)).alias("s")).select("tabla", "s.*")


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count of each table."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("filas")).select(
                F.lit(name).alias("tabla"), "filas", F.lit(len(df.columns)).alias("columnas")
            )
            for name, df in tables.items()
        ]
    )


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Name, position, type and non-null count of every column."""
    frames = []
    for name, df in tables.items():
        agg = df.agg(*[F.count(c(f"`{x}`")).alias(f"no_nulos__{x}") for x in df.columns])
        rows = _stack(agg, name, df.columns, ["no_nulos"])
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        tipo = F.create_map(*[v for k, t in types.items() for v in (F.lit(k), F.lit(t))])
        frames.append(rows.select("tabla", "columna", "posicion", tipo[c("columna")].alias("tipo"), "no_nulos"))
    return _union(frames)


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Cells per column that are NULL or exactly the sentinel."""
    frames = []
    for name, df in tables.items():
        agg = df.agg(*[F.count_if(is_missing(c(f"`{x}`"))).alias(f"faltantes__{x}") for x in df.columns])
        frames.append(_stack(agg, name, df.columns, ["faltantes"]).drop("posicion"))
    return _union(frames)


def reviewed_cells(tables: dict[str, DataFrame], columns: dict[str, list[str]]) -> DataFrame:
    """(tabla, columna, valor) for every non-missing cell of the listed columns."""
    frames = []
    for name, cols in columns.items():
        df = tables[name]
        cells = F.explode(F.array(*[F.struct(F.lit(x).alias("columna"), c(x).alias("valor")) for x in cols]))
        frames.append(df.select(F.lit(name).alias("tabla"), cells.alias("s")).select("tabla", "s.*"))
    return _union(frames).where(~is_missing(c("valor")))


def value_counts(tables: dict[str, DataFrame], columns: dict[str, list[str]] = REVIEWED_COLUMNS) -> DataFrame:
    """Frequency of each non-missing value, numbered from the most frequent.

    The numbering runs over a whole column's distinct values, so it uses the
    range-partitioned ordinal rather than one window partition per column.
    """
    counts = (
        reviewed_cells(tables, columns)
        .groupBy("tabla", "columna", "valor")
        .agg(F.count(F.lit(1)).alias("frecuencia"))
    )
    return ordinal_within(counts, ["tabla", "columna"], [c("frecuencia").desc(), c("valor").asc()])


def preview_rows(df: DataFrame, n: int = 5, order: list[Column] | None = None) -> DataFrame:
    """First ``n`` rows under an explicit order (default: every column
    ascending, NULL first), numbered 1..n. A distributed top-n sort."""
    keys = order or [c(f"`{x}`").asc_nulls_first() for x in df.columns]
    head = df.orderBy(*keys).limit(n)
    return head.withColumn("orden", F.row_number().over(Window.orderBy(*keys)).cast("int"))


def sample_rows(df: DataFrame, n: int = 5, seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows chosen by a seeded hash of their cells.

    The choice depends only on the seed and the row contents, not on how the
    table is partitioned; equal rows are interchangeable.
    """
    cols = [c(f"`{x}`") for x in df.columns]
    key = F.xxhash64(F.lit(seed), *cols)
    return df.orderBy(key, *[x.asc_nulls_first() for x in cols]).limit(n)


def raw_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Filled, missing and distinct counts and the top value of every column.

    Distinct and top values come from one count per (table, column, value),
    combined on the map side; the other counts from one aggregation per table.
    """
    columns = {name: list(df.columns) for name, df in tables.items()}
    per_value = (
        reviewed_cells(tables, columns)
        .groupBy("tabla", "columna", "valor")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_column = per_value.groupBy("tabla", "columna").agg(
        F.count(F.lit(1)).alias("distintos"),
        F.min(F.struct((-c("n")).alias("neg"), c("valor").alias("valor"))).alias("top"),
    )
    frames = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("filas")]
        for x in df.columns:
            aggs += [F.count(c(x)).alias(f"no_nulos__{x}"), F.count_if(is_missing(c(x))).alias(f"faltantes__{x}")]
        agg = df.agg(*aggs)
        frames.append(_stack(agg, name, df.columns, ["no_nulos", "faltantes"], ("filas",)))
    base = _union(frames)
    joined = base.join(per_column, ["tabla", "columna"], "left")
    return joined.select(
        "tabla",
        "columna",
        c("filas").cast("bigint").alias("filas"),
        c("no_nulos").cast("bigint").alias("no_nulos"),
        c("faltantes").cast("bigint").alias("faltantes"),
        F.coalesce(c("distintos"), F.lit(0)).cast("bigint").alias("distintos"),
        c("top.valor").alias("top_valor"),
        F.coalesce(-c("top.neg"), F.lit(0)).cast("bigint").alias("top_frecuencia"),
    )


# DuckDB statements over the stored tables, generated from their declared
# columns (one aggregate per column, unioned).
def _q(x: str) -> str:
    return f'"{x}"'


def table_counts_sql(tables: dict[str, list[str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS tabla, count(*) AS filas, {len(cols)} AS columnas FROM {t}" for t, cols in tables.items()
    )


def null_counts_sql(tables: dict[str, list[str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS tabla, '{x}' AS columna, count(*) FILTER (WHERE {_q(x)} IS NULL OR {_q(x)} = '{MISSING}') "
        f"AS faltantes FROM {t}"
        for t, cols in tables.items()
        for x in cols
    )


def column_profile_sql(tables: dict[str, list[tuple[str, str]]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS tabla, '{x}' AS columna, {i + 1} AS posicion, '{typ}' AS tipo, count({_q(x)}) AS no_nulos "
        f"FROM {t}"
        for t, cols in tables.items()
        for i, (x, typ) in enumerate(cols)
    )


def _cells_sql(columns: dict[str, list[str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS tabla, '{x}' AS columna, CAST({_q(x)} AS VARCHAR) AS valor FROM {t} "
        f"WHERE {_q(x)} IS NOT NULL AND {_q(x)} <> '{MISSING}'"
        for t, cols in columns.items()
        for x in cols
    )


def value_counts_sql(columns: dict[str, list[str]] = REVIEWED_COLUMNS) -> str:
    return f"""SELECT tabla, columna, valor, frecuencia, CAST(row_number() OVER (PARTITION BY tabla, columna
        ORDER BY frecuencia DESC, valor) AS INTEGER) AS orden
    FROM (SELECT tabla, columna, valor, count(*) AS frecuencia FROM ({_cells_sql(columns)}) AS cells
        GROUP BY tabla, columna, valor) AS counted"""


def raw_quality_report_sql(tables: dict[str, list[str]]) -> str:
    base = " UNION ALL ".join(
        f"SELECT '{t}' AS tabla, '{x}' AS columna, count(*) AS filas, count({_q(x)}) AS no_nulos, "
        f"count(*) FILTER (WHERE {_q(x)} IS NULL OR {_q(x)} = '{MISSING}') AS faltantes FROM {t}"
        for t, cols in tables.items()
        for x in cols
    )
    return f"""WITH base AS ({base}),
    counted AS (SELECT tabla, columna, valor, count(*) AS n FROM ({_cells_sql(tables)}) AS cells
        GROUP BY tabla, columna, valor),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY tabla, columna ORDER BY n DESC, valor) AS rn,
        count(*) OVER (PARTITION BY tabla, columna) AS distintos FROM counted)
    SELECT b.tabla, b.columna, b.filas, b.no_nulos, b.faltantes, coalesce(r.distintos, 0) AS distintos,
        r.valor AS top_valor, coalesce(r.n, 0) AS top_frecuencia
    FROM base AS b LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) AS r ON b.tabla = r.tabla AND b.columna = r.columna"""


def _declared_columns() -> dict[str, list[tuple[str, str]]]:
    return {t: [(f.name, f.dataType.simpleString()) for f in DECLARED[t].fields] for t in INPUT_TABLES}


def _feed_columns() -> dict[str, list[str]]:
    return {"historico_macroactivos": LOCAL_COLUMNS, "historico_internacional": INTL_COLUMNS}


TABLE_COUNTS_SQL = table_counts_sql({t: [x for x, _ in cols] for t, cols in _declared_columns().items()})
COLUMN_PROFILE_SQL = column_profile_sql(_declared_columns())
NULL_COUNTS_SQL = null_counts_sql(_feed_columns())
VALUE_COUNTS_SQL = value_counts_sql()
RAW_QUALITY_REPORT_SQL = raw_quality_report_sql(_feed_columns())
_LOCAL_ORDER = ", ".join(f'"{x}" ASC NULLS FIRST' for x in _feed_columns()["historico_macroactivos"])
PREVIEW_ROWS_SQL = (
    f"SELECT *, CAST(row_number() OVER (ORDER BY {_LOCAL_ORDER}) AS INTEGER) AS orden FROM "
    f"(SELECT * FROM historico_macroactivos ORDER BY {_LOCAL_ORDER} LIMIT 5) AS head"
)
