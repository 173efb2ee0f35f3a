"""Column profiles of delivered position files that add up.

Each delivery is profiled once, as it comes, and its profile is stored: exact
counts, and sketches of its distinct and of its most frequent values. Sketches
merge without loss of accuracy, so the profile of all deliveries comes from the
stored ones alone and no earlier delivery is read again.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrimonia.schemas import DELIVERED_FILES, MISSING
from patrimonia.sources import csv_lines as cv
from patrimonia.sources.stored import Warehouse

c = F.col

PROFILES = "perfiles.entregas"
# 2 ** 14 registers: a standard error of 0.8 per cent.
DISTINCT_BITS = 14
# Values tracked for each column: counts are off by at most 0.1 per cent of the rows.
TRACKED_VALUES = 3000


def profiled_columns(lines: DataFrame, file: str) -> DataFrame:
    """One row per delivery of ``file`` and declared column: exact counts, the
    two sketches, and ``algun_valor``, some value of the column."""
    columns = DELIVERED_FILES[file][1]
    rows = cv.read_position_file(lines, file).withColumn("es_fila", F.lit(True))
    # A row without cells for each header, so that files without data count too.
    headers = lines.where((c("num_linea") == 1) & (cv.file_name(c("archivo")) == file)).select("archivo")
    rows = rows.unionByName(headers, allowMissingColumns=True)
    figures = []
    for name in columns:
        other = f"FILTER (WHERE `{name}` <> '{MISSING}')"
        figures += [
            F.count_if(c(name) == MISSING).alias(f"faltantes_{name}"),
            F.expr(f"hll_sketch_agg(`{name}`, {DISTINCT_BITS}) {other}").alias(f"distintos_{name}"),
            F.expr(f"approx_top_k_accumulate(`{name}`, {TRACKED_VALUES}) {other}").alias(f"frecuentes_{name}"),
            F.expr(f"min(`{name}`) {other}").alias(f"algun_valor_{name}"),
        ]
    wide = rows.groupBy(cv.delivery_name(c("archivo")).alias("entrega")).agg(F.count_if("es_fila").alias("filas"), *figures)
    kinds = ["faltantes", "distintos", "frecuentes", "algun_valor"]
    long = [F.struct(F.lit(n).alias("columna"), "filas", *[c(f"{k}_{n}").alias(k) for k in kinds]) for n in columns]
    return wide.select("entrega", F.lit(file).alias("archivo"), F.explode(F.array(*long)).alias("p")).select("entrega", "archivo", "p.*")


def store_profiles(warehouse: Warehouse, lines: DataFrame) -> None:
    """Profile the deliveries in ``lines`` and store the result. Profiles that
    an earlier load of the same deliveries left are replaced."""
    local, intl = [profiled_columns(lines, file) for file in cv.POSITION_FILES]
    new = warehouse.write(local.unionByName(intl), PROFILES, c("entrega"))
    given = {r[0] for r in lines.select(cv.delivery_name(c("archivo"))).distinct().collect()}
    old = warehouse.tables.get(PROFILES, {"partes": {}})["partes"]
    kept = {part: path for part, path in old.items() if unquote(part) not in given}
    warehouse.commit({PROFILES: {**new, "partes": {**kept, **new["partes"]}}})


def merged(profiles: DataFrame) -> DataFrame:
    """The profile of all deliveries of a file together, with a NULL delivery."""
    return profiles.groupBy("archivo", "columna").agg(
        F.lit(None).cast("string").alias("entrega"),
        F.sum("filas").alias("filas"),
        F.sum("faltantes").alias("faltantes"),
        F.hll_union_agg("distintos").alias("distintos"),
        F.expr(f"approx_top_k_combine(frecuentes, {TRACKED_VALUES})").alias("frecuentes"),
        F.min("algun_valor").alias("algun_valor"),
    )


def delivery_profiles(warehouse: Warehouse) -> DataFrame:
    """Stored profiles, one row per delivery, file and column, and one with a
    NULL delivery for all of them together.

    ``filas`` and ``faltantes`` are exact, ``distintos_aprox`` lies within 5 per
    cent. ``valor_frecuente`` is the most frequent value or one whose count
    falls short of it by at most 1 per cent of the rows. If no value stands out
    from the sketch's error, any value is that close.
    """
    stored = warehouse.read(PROFILES)
    top = F.expr("try_element_at(approx_top_k_estimate(frecuentes, 1), 1).item")
    return stored.unionByName(merged(stored)).select(
        "entrega",
        "archivo",
        "columna",
        "filas",
        "faltantes",
        F.hll_sketch_estimate("distintos").alias("distintos_aprox"),
        F.coalesce(top, "algun_valor").alias("valor_frecuente"),
    )
