"""Client reports over a date range of the combined portfolio.

Every report groups by client, so one job reports on all clients at once; an
optional client list narrows it. Ranges are inclusive and default to the
first and last snapshot dates. A position held on several snapshot dates in
the range counts once per date. Parameters are Column literals, never text
spliced into SQL.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patrimonia.functions.groups import ordinal_within, spread
from patrimonia.functions.numbers import share
from patrimonia.operators.portfolio import (
    FOREIGN_CURRENCY,
    LOCAL_CURRENCY,
    PORTFOLIO_COLUMNS,
    SNAPSHOT_DATE_SQL_EXPR,
    portfolio_chain_sql,
    with_snapshot_date,
)
from patrimonia.schemas import SUM_AMOUNT
from patrimonia.sources.warehouse import materialize

c = F.col

# Shown for a missing label or class.
DASH = "—"
MONEY_PREFIX = "$ "

DateLike = datetime.date | str | None


def client_list(total: DataFrame) -> DataFrame:
    """Distinct client ids, ascending, a NULL id last."""
    return total.select("id_sistema_cliente").distinct().orderBy(c("id_sistema_cliente").asc_nulls_last())


def snapshot_dates(total: DataFrame) -> DataFrame:
    """Distinct snapshot dates, ascending, NULL last."""
    return with_snapshot_date(total).select("fecha").distinct().orderBy(c("fecha").asc_nulls_last())


def date_bounds(total: DataFrame) -> DataFrame:
    """One row: the least and greatest non-NULL snapshot date."""
    dated = with_snapshot_date(total)
    return dated.agg(F.min("fecha").alias("fecha_inicio"), F.max("fecha").alias("fecha_fin"))


def _as_date(value: DateLike) -> Column:
    return F.to_date(F.lit(str(value)))


def positions_in_range(
    total: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    clients: Iterable | DataFrame | None = None,
) -> DataFrame:
    """Rows whose snapshot date lies in [start, end] and whose client is listed.

    A missing bound defaults to the first or last snapshot date. Every dated
    row lies between those two by definition, so a default bound needs no
    comparison at all: only the other bound, or none, is applied, and no pass
    over the data is spent on finding the bounds. When ``total`` is stored
    partitioned by ``fecha``, literal bounds prune the partitions that are
    read. ``clients`` is a list of ids or a DataFrame with an
    ``id_sistema_cliente`` column (joined as a semi-join).
    """
    dated = total if "fecha" in total.columns else with_snapshot_date(total)
    cols = [*PORTFOLIO_COLUMNS, "fecha"]
    rows = dated.where(c("fecha").isNotNull())
    if start is not None:
        rows = rows.where(c("fecha") >= _as_date(start))
    if end is not None:
        rows = rows.where(c("fecha") <= _as_date(end))
    if clients is not None:
        if isinstance(clients, DataFrame):
            rows = rows.join(clients.select("id_sistema_cliente").distinct(), "id_sistema_cliente", "left_semi")
        else:
            ids = [F.lit(x).cast("decimal(38,0)") for x in clients]
            rows = rows.where(c("id_sistema_cliente").isin(*ids)) if ids else rows.where(F.lit(False))
    return rows.select(*cols)


def _range_aggregates() -> list[Column]:
    v = c("valor")
    return [
        F.coalesce(F.sum(F.when(c("moneda") == LOCAL_CURRENCY, v)), F.lit(0)).cast(SUM_AMOUNT).alias("aum_cop"),
        F.coalesce(F.sum(F.when(c("moneda") == FOREIGN_CURRENCY, v)), F.lit(0)).cast(SUM_AMOUNT).alias("aum_usd"),
        F.coalesce(F.sum(v), F.lit(0)).cast(SUM_AMOUNT).alias("aum_total"),
        F.count_distinct("nombre_activo").alias("num_activos"),
        F.max(v).alias("_mayor"),
        F.sum(v).alias("_suma"),
        F.sum(F.when(c("moneda") == FOREIGN_CURRENCY, v)).alias("_usd"),
        F.mode("perfil_riesgo", True).alias("_perfil"),
        F.mode("banca", True).alias("_banca"),
    ]


def _range_metric_columns() -> list[Column]:
    return [
        F.coalesce(share(c("_mayor"), c("_suma")), F.lit(0.0)).alias("pct_mayor_posicion"),
        F.coalesce(share(c("_usd"), c("_suma")), F.lit(0.0)).alias("pct_usd"),
        F.coalesce(c("_perfil"), F.lit(DASH)).alias("perfil_riesgo"),
        F.coalesce(c("_banca"), F.lit(DASH)).alias("banca"),
    ]


def client_range_report(rows: DataFrame) -> DataFrame:
    """All report-card figures per client from one aggregation."""
    agg = rows.groupBy("id_sistema_cliente").agg(*_range_aggregates())
    return agg.select("id_sistema_cliente", "aum_cop", "aum_usd", "aum_total", "num_activos", *_range_metric_columns())


def range_kpis(rows: DataFrame) -> DataFrame:
    """COP, USD and total AUM (0 when none) and distinct assets per client."""
    return client_range_report(rows).select("id_sistema_cliente", "aum_cop", "aum_usd", "aum_total", "num_activos")


def range_metrics(rows: DataFrame) -> DataFrame:
    """Concentration and USD share (0 when undefined), modal labels ('—' when none)."""
    return client_range_report(rows).select(
        "id_sistema_cliente", "pct_mayor_posicion", "pct_usd", "perfil_riesgo", "banca"
    )


def range_class_mix(rows: DataFrame) -> DataFrame:
    """COP value and share per asset class; rows without a class are left out."""
    by_class = (
        rows.where((c("moneda") == LOCAL_CURRENCY) & c("macroactivo").isNotNull())
        .groupBy("id_sistema_cliente", "macroactivo")
        .agg(F.sum("valor").cast(SUM_AMOUNT).alias("valor"))
    )
    total = F.sum("valor").over(Window.partitionBy("id_sistema_cliente"))
    return by_class.select("id_sistema_cliente", "macroactivo", "valor", share(c("valor"), total).alias("pct"))


def range_intl_assets(rows: DataFrame) -> DataFrame:
    """USD value per foreign asset name, numbered from the smallest value."""
    by_asset = (
        rows.where((c("moneda") == FOREIGN_CURRENCY) & c("nombre_activo").isNotNull())
        .groupBy("id_sistema_cliente", "nombre_activo")
        .agg(F.sum("valor").cast(SUM_AMOUNT).alias("valor"))
    )
    order = Window.partitionBy("id_sistema_cliente").orderBy(c("valor").asc_nulls_last(), c("nombre_activo"))
    return by_asset.withColumn("orden", F.row_number().over(order).cast("int"))


def top_local_assets(rows: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` local assets with the largest summed COP value per client.

    ``rows`` are local-view rows already limited to the date range. The rank
    filter on ``row_number`` lets Spark keep only the top ``n`` per client on
    the map side, before the window's shuffle.
    """
    grouped = rows.groupBy("id_sistema_cliente", "cod_activo", "nombre_activo", "macroactivo").agg(
        F.sum("valor").cast(SUM_AMOUNT).alias("valor_total")
    )
    order = Window.partitionBy("id_sistema_cliente").orderBy(
        c("valor_total").desc_nulls_last(),
        c("cod_activo").asc_nulls_last(),
        c("nombre_activo").asc_nulls_last(),
        c("macroactivo").asc_nulls_last(),
    )
    ranked = grouped.withColumn("rango", F.row_number().over(order).cast("int")).where(c("rango") <= n)
    return ranked.select("id_sistema_cliente", "rango", "cod_activo", "nombre_activo", "macroactivo", "valor_total")


def aum_history(total: DataFrame) -> DataFrame:
    """Per client and snapshot date: COP, USD and total AUM (0 when none).

    One aggregation over (client, date) with map-side combining; rows
    without a date are left out.
    """
    v = c("valor")
    dated = total if "fecha" in total.columns else with_snapshot_date(total)
    return (
        dated.where(c("fecha").isNotNull())
        .groupBy("id_sistema_cliente", "fecha")
        .agg(
            F.coalesce(F.sum(F.when(c("moneda") == LOCAL_CURRENCY, v)), F.lit(0)).cast(SUM_AMOUNT).alias("aum_cop"),
            F.coalesce(F.sum(F.when(c("moneda") == FOREIGN_CURRENCY, v)), F.lit(0)).cast(SUM_AMOUNT).alias("aum_usd"),
            F.coalesce(F.sum(v), F.lit(0)).cast(SUM_AMOUNT).alias("aum_total"),
        )
    )


NO_DATA = "Sin datos para el rango seleccionado."
CARDS = {
    "AUM COP": "aum_cop_txt",
    "AUM USD": "aum_usd_txt",
    "# Activos": "num_activos_txt",
    "Perfil de riesgo": "perfil_riesgo",
    "Banca": "banca",
}


def client_report(
    total: DataFrame, start: DateLike = None, end: DateLike = None, clients: list | None = None
) -> DataFrame:
    """The whole report of chosen clients, one row per line.

    Sections: ``tarjetas`` (five cards), ``composicion`` (class mix),
    ``internacional`` (foreign assets), ``top5`` (largest local assets), and
    ``aviso``, the only line of a client without positions in the range.
    ``clients`` defaults to all clients of ``total``, and the range to all its
    dates. ``total`` is read several times, so it should be a stored table.
    """
    spark = total.sparkSession
    if clients is None:
        asked = total.select("id_sistema_cliente").where(c("id_sistema_cliente").isNotNull()).distinct()
    else:
        ids = [(str(x),) for x in clients]
        asked = spark.createDataFrame(ids, "id string").select(c("id").cast("decimal(38,0)").alias("id_sistema_cliente"))
        asked = asked.distinct()
    rows = positions_in_range(total, start, end, clients).where(c("id_sistema_cliente").isNotNull())
    labels = report_labels(client_range_report(rows))
    cards = F.array(*[F.struct(F.lit(name).alias("etiqueta"), c(x).alias("texto")) for name, x in CARDS.items()])
    by_class = Window.partitionBy("id_sistema_cliente").orderBy("macroactivo")
    local = rows.where(c("moneda") == LOCAL_CURRENCY)
    sections = {
        "tarjetas": labels.select("id_sistema_cliente", F.posexplode(cards).alias("pos", "linea")).select(
            "id_sistema_cliente", (c("pos") + 1).alias("orden"), "linea.*"
        ),
        "composicion": range_class_mix(rows).select(
            "id_sistema_cliente", F.row_number().over(by_class).alias("orden"), c("macroactivo").alias("etiqueta"), "valor", "pct"
        ),
        "internacional": range_intl_assets(rows).withColumnRenamed("nombre_activo", "etiqueta"),
        "top5": top_local_assets(local).select(
            "id_sistema_cliente", c("rango").alias("orden"), c("cod_activo").alias("codigo"),
            c("nombre_activo").alias("etiqueta"), c("valor_total").alias("valor"),
            F.coalesce("macroactivo", F.lit(DASH)).alias("texto"),
        ),
        "aviso": asked.join(rows.select("id_sistema_cliente").distinct(), "id_sistema_cliente", "left_anti").select(
            "id_sistema_cliente", F.lit(1).alias("orden"), F.lit(NO_DATA).alias("texto")
        ),
    }
    out = None
    for name, lines in sections.items():
        lines = lines.withColumn("seccion", F.lit(name))
        out = lines if out is None else out.unionByName(lines, allowMissingColumns=True)
    return out.select(
        "id_sistema_cliente", "seccion", c("orden").cast("int").alias("orden"), "codigo", "etiqueta",
        c("valor").cast(SUM_AMOUNT).alias("valor"), "pct", "texto",
    )


def position_changes(total: DataFrame) -> DataFrame:
    """What each client opened, closed or changed from month to month.

    A position is a client's currency and asset name in a calendar month, with
    its summed value. Each month is held against the one before it that has
    any rows. The months of one asset of a client come together, so every row is
    sent once, and new, changed and closed positions show side by side. Only the
    list of months reaches the driver. Rows without a month, client or asset
    name are left out.
    """
    dated = total if "fecha" in total.columns else with_snapshot_date(total)
    rows = dated.where(c("fecha").isNotNull() & c("id_sistema_cliente").isNotNull() & c("nombre_activo").isNotNull())
    rows = rows.withColumn("mes", F.trunc("fecha", "month"))
    months = sorted(r[0] for r in rows.select("mes").distinct().collect())
    days = [F.lit(m) for m in months]
    following = F.element_at(F.create_map(*[x for pair in zip(days, days[1:]) for x in pair]), c("mes")) if months[1:] else F.lit(None).cast("date")
    asset = ["id_sistema_cliente", "moneda", "nombre_activo"]
    value = F.coalesce(c("valor"), F.lit(0)).cast(SUM_AMOUNT)
    none = F.lit(None).cast(SUM_AMOUNT)
    held = spread(rows.select(*asset, "mes", value.alias("valor")), *asset).groupBy(*asset, "mes")
    held = held.agg(F.sum("valor").cast(SUM_AMOUNT).alias("valor")).withColumn("siguiente", following)
    order = Window.partitionBy(*asset).orderBy("mes")
    earlier = F.when(F.lag("siguiente").over(order) == c("mes"), F.lag("valor").over(order))
    stays = F.coalesce(F.lead("mes").over(order) == c("siguiente"), F.lit(False))
    held = held.select(*asset, "mes", "valor", "siguiente", earlier.alias("valor_anterior"), stays.alias("sigue"))
    own = F.struct(c("mes"), c("valor"), c("valor_anterior"))
    closed = F.struct(c("siguiente").alias("mes"), none.alias("valor"), c("valor").alias("valor_anterior"))
    both = F.when(c("sigue"), F.array(own)).otherwise(F.array(own, closed))
    first = months[0] if months else None
    sums = held.select(*asset, F.explode(both).alias("x")).select(*asset, "x.*").where(c("mes") > F.lit(first).cast("date"))
    before, now = (F.coalesce(c(x), F.lit(0)).cast(SUM_AMOUNT) for x in ("valor_anterior", "valor"))
    change = F.when(c("valor_anterior").isNull(), "nueva").when(c("valor").isNull(), "cerrada").when(before != now, "valor")
    return sums.withColumn("cambio", change).where(c("cambio").isNotNull()).select(
        "mes", "id_sistema_cliente", "moneda", "nombre_activo", "cambio", before.alias("valor_anterior"), now.alias("valor"),
        (now - before).cast(SUM_AMOUNT).alias("diferencia"),
    )


def asset_recommendations(current: DataFrame, segments: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` assets most widely held in each client's segment that the
    client doesn't hold.

    Assets are ranked once per segment. A client who holds ``h`` of them finds
    the answer among the first ``h + n`` places, so only the places of the held
    assets are gathered per client, and only the free ones are looked up.
    """
    known = segments.where(c("segmento").isNotNull()).select(c("id_sistema_cliente").cast("decimal(38,0)").alias("id"), "segmento")
    clients = current.select(c("id_sistema_cliente").alias("id")).distinct().join(known, "id")
    held = current.where(c("nombre_activo").isNotNull()).select(c("id_sistema_cliente").alias("id"), "moneda", "nombre_activo")
    held = materialize(held.distinct().join(clients, "id"), "tenencias")
    sizes = clients.groupBy("segmento").agg(F.count(F.lit(1)).alias("de"))
    counts = held.groupBy("segmento", "moneda", "nombre_activo").agg(F.count(F.lit(1)).alias("clientes"))
    ranked = ordinal_within(counts, ["segmento"], [c("clientes").desc(), c("moneda"), c("nombre_activo")], "lugar")
    ranked = materialize(ranked.join(sizes, "segmento"), "lugares")
    places = held.join(ranked, ["segmento", "moneda", "nombre_activo"]).groupBy("id").agg(F.collect_set("lugar").alias("suyos"))
    last = ranked.groupBy("segmento").agg(F.max("lugar").alias("ultimo"))
    asking = clients.join(places, "id", "left").join(last, "segmento")
    own = F.coalesce("suyos", F.array().cast("array<int>"))
    free = F.array_except(F.sequence(F.lit(1), F.least(F.size(own) + n, "ultimo")), own)
    wanted = asking.select("id", "segmento", F.posexplode(F.slice(free, 1, n)).alias("pos", "lugar"))
    return wanted.join(ranked, ["segmento", "lugar"]).select(
        c("id").cast("bigint").alias("id_sistema_cliente"), (c("pos") + 1).cast("int").alias("rango"), "segmento", "moneda",
        "nombre_activo", "clientes", (c("clientes") / c("de") * 100).alias("pct"),
    )


def money_text(amount: Column, decimals: int) -> Column:
    """'$ ' and the amount with ',' every three digits, halves to even."""
    return F.concat(F.lit(MONEY_PREFIX), F.format_number(amount, decimals))


def report_labels(report: DataFrame) -> DataFrame:
    """Display texts of the report cards."""
    return report.select(
        "id_sistema_cliente",
        money_text(c("aum_cop"), 0).alias("aum_cop_txt"),
        money_text(c("aum_usd"), 0).alias("aum_usd_txt"),
        c("num_activos").cast("string").alias("num_activos_txt"),
        "perfil_riesgo",
        "banca",
    )


def top_assets_labels(top: DataFrame) -> DataFrame:
    """Display texts of the top-assets table."""
    return top.select(
        "id_sistema_cliente",
        "rango",
        "cod_activo",
        "nombre_activo",
        F.coalesce(c("macroactivo"), F.lit(DASH)).alias("macroactivo_txt"),
        money_text(c("valor_total"), 2).alias("valor_txt"),
    )


# DuckDB statements for the reports over the whole date range.
_RANGE = "v_dated WHERE fecha IS NOT NULL"
CLIENT_LIST_SQL = portfolio_chain_sql() + "\nSELECT DISTINCT id_sistema_cliente FROM v_total"
SNAPSHOT_DATES_SQL = portfolio_chain_sql() + "\nSELECT DISTINCT fecha FROM v_dated"
DATE_BOUNDS_SQL = portfolio_chain_sql() + "\nSELECT min(fecha) AS fecha_inicio, max(fecha) AS fecha_fin FROM v_dated"
POSITIONS_IN_RANGE_SQL = portfolio_chain_sql() + f"\nSELECT * FROM {_RANGE}"
_REPORT_SQL = f"""r AS (SELECT id_sistema_cliente,
    CAST(coalesce(sum(CASE WHEN moneda = 'COP' THEN valor END), 0) AS DECIMAL(38,4)) AS aum_cop,
    CAST(coalesce(sum(CASE WHEN moneda = 'USD' THEN valor END), 0) AS DECIMAL(38,4)) AS aum_usd,
    CAST(coalesce(sum(valor), 0) AS DECIMAL(38,4)) AS aum_total,
    count(DISTINCT nombre_activo) AS num_activos,
    coalesce(CASE WHEN sum(valor) <> 0 THEN CAST(max(valor) AS DOUBLE) / CAST(sum(valor) AS DOUBLE) * 100 END, 0.0)
        AS pct_mayor_posicion,
    coalesce(CASE WHEN sum(valor) <> 0 THEN CAST(sum(CASE WHEN moneda = 'USD' THEN valor END) AS DOUBLE)
        / CAST(sum(valor) AS DOUBLE) * 100 END, 0.0) AS pct_usd,
    coalesce(mode() WITHIN GROUP (ORDER BY perfil_riesgo), '{DASH}') AS perfil_riesgo,
    coalesce(mode() WITHIN GROUP (ORDER BY banca), '{DASH}') AS banca
    FROM {_RANGE} GROUP BY id_sistema_cliente)"""
CLIENT_RANGE_REPORT_SQL = portfolio_chain_sql() + f",\n{_REPORT_SQL}\nSELECT * FROM r"
RANGE_KPIS_SQL = (
    portfolio_chain_sql()
    + f",\n{_REPORT_SQL}\nSELECT id_sistema_cliente, aum_cop, aum_usd, aum_total, num_activos FROM r"
)
RANGE_METRICS_SQL = (
    portfolio_chain_sql()
    + f",\n{_REPORT_SQL}\nSELECT id_sistema_cliente, pct_mayor_posicion, pct_usd, perfil_riesgo, banca FROM r"
)
RANGE_CLASS_MIX_SQL = portfolio_chain_sql() + f""",
k AS (SELECT id_sistema_cliente, macroactivo, CAST(sum(valor) AS DECIMAL(38,4)) AS valor FROM {_RANGE}
    AND moneda = 'COP' AND macroactivo IS NOT NULL GROUP BY id_sistema_cliente, macroactivo)
SELECT id_sistema_cliente, macroactivo, valor,
    CASE WHEN sum(valor) OVER (PARTITION BY id_sistema_cliente) <> 0 THEN CAST(valor AS DOUBLE)
        / CAST(sum(valor) OVER (PARTITION BY id_sistema_cliente) AS DOUBLE) * 100 END AS pct FROM k"""
RANGE_INTL_ASSETS_SQL = portfolio_chain_sql() + f""",
a AS (SELECT id_sistema_cliente, nombre_activo, CAST(sum(valor) AS DECIMAL(38,4)) AS valor FROM {_RANGE}
    AND moneda = 'USD' AND nombre_activo IS NOT NULL GROUP BY id_sistema_cliente, nombre_activo)
SELECT id_sistema_cliente, nombre_activo, valor, CAST(row_number() OVER (PARTITION BY id_sistema_cliente
    ORDER BY valor ASC NULLS LAST, nombre_activo) AS INTEGER) AS orden FROM a"""
_TOP_SQL = """t AS (SELECT * FROM (SELECT id_sistema_cliente, CAST(row_number() OVER (PARTITION BY id_sistema_cliente
    ORDER BY valor_total DESC NULLS LAST, cod_activo ASC NULLS LAST, nombre_activo ASC NULLS LAST,
    macroactivo ASC NULLS LAST) AS INTEGER) AS rango, cod_activo, nombre_activo, macroactivo, valor_total
    FROM (SELECT id_sistema_cliente, cod_activo, nombre_activo, macroactivo,
        CAST(sum(valor) AS DECIMAL(38,4)) AS valor_total
        FROM (SELECT *, {date} AS fecha FROM v_local) AS d
        WHERE fecha IS NOT NULL GROUP BY id_sistema_cliente, cod_activo, nombre_activo, macroactivo) AS g) AS ranked
    WHERE rango <= 5)"""
TOP_LOCAL_ASSETS_SQL = (
    portfolio_chain_sql()
    + ",\n"
    + _TOP_SQL.replace("{date}", SNAPSHOT_DATE_SQL_EXPR)
    + "\nSELECT * FROM t"
)


def _money_sql(x: str, decimals: int) -> str:
    r = f"round_even({x}, {decimals})"
    whole = f"format('{{:,}}', CAST(trunc(abs({r})) AS HUGEINT))"
    sign = f"CASE WHEN {r} < 0 THEN '-' ELSE '' END"
    if decimals == 0:
        return f"'{MONEY_PREFIX}' || {sign} || {whole}"
    frac = f"lpad(CAST(CAST(abs({r}) * {10**decimals} AS HUGEINT) % {10**decimals} AS VARCHAR), {decimals}, '0')"
    return f"'{MONEY_PREFIX}' || {sign} || {whole} || '.' || {frac}"


REPORT_LABELS_SQL = portfolio_chain_sql() + f""",\n{_REPORT_SQL}
SELECT id_sistema_cliente, {_money_sql('aum_cop', 0)} AS aum_cop_txt, {_money_sql('aum_usd', 0)} AS aum_usd_txt,
    CAST(num_activos AS VARCHAR) AS num_activos_txt, perfil_riesgo, banca FROM r"""
TOP_ASSETS_LABELS_SQL = TOP_LOCAL_ASSETS_SQL.rsplit("\nSELECT * FROM t", 1)[0] + f"""
SELECT id_sistema_cliente, rango, cod_activo, nombre_activo, coalesce(macroactivo, '{DASH}') AS macroactivo_txt,
    CASE WHEN valor_total IS NOT NULL THEN {_money_sql('valor_total', 2)} END AS valor_txt FROM t"""
AUM_HISTORY_SQL = portfolio_chain_sql() + f"""
SELECT id_sistema_cliente, fecha,
    CAST(coalesce(sum(CASE WHEN moneda = 'COP' THEN valor END), 0) AS DECIMAL(38,4)) AS aum_cop,
    CAST(coalesce(sum(CASE WHEN moneda = 'USD' THEN valor END), 0) AS DECIMAL(38,4)) AS aum_usd,
    CAST(coalesce(sum(valor), 0) AS DECIMAL(38,4)) AS aum_total
FROM {_RANGE} GROUP BY id_sistema_cliente, fecha"""

# DuckDB statement of the month-to-month changes.
POSITION_CHANGES_SQL = (
    portfolio_chain_sql()
    + """,
dated AS (SELECT CAST(date_trunc('month', fecha) AS DATE) AS mes, * FROM v_dated
    WHERE fecha IS NOT NULL AND id_sistema_cliente IS NOT NULL AND nombre_activo IS NOT NULL),
positions AS (SELECT mes, id_sistema_cliente, moneda, nombre_activo, sum(coalesce(valor, 0)) AS valor
    FROM dated GROUP BY mes, id_sistema_cliente, moneda, nombre_activo),
months AS (SELECT mes, lag(mes) OVER (ORDER BY mes) AS anterior FROM (SELECT DISTINCT mes FROM positions)),
earlier AS (SELECT m.mes, p.* EXCLUDE (mes) FROM positions AS p JOIN months AS m ON m.anterior = p.mes),
later AS (SELECT p.* FROM positions AS p JOIN months AS m USING (mes) WHERE m.anterior IS NOT NULL)
SELECT mes, id_sistema_cliente, moneda, nombre_activo,
    CASE WHEN e.valor IS NULL THEN 'nueva' WHEN l.valor IS NULL THEN 'cerrada' ELSE 'valor' END AS cambio,
    coalesce(e.valor, 0) AS valor_anterior, coalesce(l.valor, 0) AS valor,
    coalesce(l.valor, 0) - coalesce(e.valor, 0) AS diferencia
FROM later AS l FULL JOIN earlier AS e USING (mes, id_sistema_cliente, moneda, nombre_activo)
WHERE l.valor IS DISTINCT FROM e.valor"""
)

# DuckDB statement of the recommended assets, by comparing each client with
# each asset of the segment.
ASSET_RECOMMENDATIONS_SQL = (
    portfolio_chain_sql()
    + """,
clients AS (SELECT DISTINCT s.id_sistema_cliente, s.segmento FROM cliente_segmento AS s
    JOIN v_current AS v ON v.id_sistema_cliente = s.id_sistema_cliente WHERE s.segmento IS NOT NULL),
held AS (SELECT DISTINCT k.*, v.moneda, v.nombre_activo FROM clients AS k
    JOIN v_current AS v ON v.id_sistema_cliente = k.id_sistema_cliente WHERE v.nombre_activo IS NOT NULL),
assets AS (SELECT segmento, moneda, nombre_activo, count(*) AS clientes FROM held GROUP BY ALL),
sizes AS (SELECT segmento, count(*) AS de FROM clients GROUP BY segmento),
lacking AS (SELECT k.id_sistema_cliente, a.*, 100.0 * a.clientes / z.de AS pct
    FROM clients AS k JOIN assets AS a USING (segmento) JOIN sizes AS z USING (segmento)
    ANTI JOIN held AS h ON h.id_sistema_cliente = k.id_sistema_cliente AND h.moneda = a.moneda
        AND h.nombre_activo = a.nombre_activo)
SELECT id_sistema_cliente, row_number() OVER (PARTITION BY id_sistema_cliente
    ORDER BY clientes DESC, moneda, nombre_activo) AS rango, segmento, moneda, nombre_activo, clientes, pct
FROM lacking QUALIFY rango <= 5"""
)
