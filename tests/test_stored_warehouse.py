"""Warehouses that outlive their session: reopening, deliveries, reports and
monthly segments."""

import os
import subprocess
import sys
from decimal import Decimal

import pytest

from patrimonia.operators import reports as rpt
from patrimonia.schemas import LOCAL_COLUMNS
from tests.helpers import canonical

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
LOCAL_HEADER = ",".join(LOCAL_COLUMNS)
RISKS = ["cod_perfil_riesgo,perfil_riesgo", "1466,Conservador"]


def rows_of(df):
    return canonical(map(tuple, df.collect()))


def command(tmp_path, *args):
    env = dict(os.environ, PYTHONPATH=REPO)
    done = subprocess.run(
        [sys.executable, "-m", "patrimonia", *args], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=900
    )
    assert done.returncode == 0, done.stderr[-2000:]
    return done.stdout


def position(client, value, asset="1001"):
    return f"2024,12,31,{client},FICs,{asset},{value},1466,PR,2024,12"


def lines(spark, files):
    rows = [(name, i, text.encode()) for name, texts in files.items() for i, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "archivo string, num_linea long, linea binary")


def local_file(delivery, *positions):
    return {f"{delivery}/historico_aba_macroactivos.csv": [LOCAL_HEADER, *positions]}


def portfolio(spark, rows):
    """(date, client, currency, asset, value) rows as a combined portfolio."""
    full = [(c, "1", a, "FICs", None if v is None else Decimal(v), m, None, None, *d.split("-")) for d, c, m, a, v in rows]
    types = ["id_sistema_cliente decimal(38,0)", "cod_activo string", "nombre_activo string", "macroactivo string"]
    types += ["valor decimal(24,4)", "moneda string", "perfil_riesgo string", "banca string"]
    types += ["ingestion_year string", "ingestion_month string", "ingestion_day string"]
    return spark.createDataFrame([(Decimal(r[0]) if r[0] else None, *r[1:]) for r in full], ", ".join(types))


def test_changes_of_a_client_who_leaves_and_returns(spark):
    rows = [("2024-01-31", 1, "COP", "a", 5), ("2024-03-31", 1, "COP", "a", 5), ("2024-02-29", 2, "COP", "b", None)]
    rows += [("2024-02-01", 2, "COP", "b", 3), ("2024-03-31", 2, "COP", "b", 3), ("2024-03-31", None, "COP", "b", 3)]
    got = [(f"{r.mes:%m}", int(r.id_sistema_cliente), r.cambio, int(r.diferencia)) for r in rpt.position_changes(portfolio(spark, rows)).collect()]
    assert sorted(got) == [("02", 1, "cerrada", -5), ("02", 2, "nueva", 3), ("03", 1, "nueva", 5)]
    assert rpt.position_changes(portfolio(spark, rows[:1])).collect() == []
    assert rpt.position_changes(portfolio(spark, [])).collect() == []
    # Rows are doubled for closed positions only after they were sent.
    plan = rpt.position_changes(portfolio(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")
