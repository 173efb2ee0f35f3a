"""The command-line ETL in its own process, on the smallest tables."""

import os
import subprocess
import sys


def test_cli_etl_reports_final_tables(small_folder, tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo)
    done = subprocess.run(
        [sys.executable, "-m", "patrimonia", "etl", "--tables", small_folder],
        cwd=tmp_path,
        env=env,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    for table in ["final.histo_macroactivos", "final.histo_internacional", "final.catalogo_activos"]:
        assert table in done.stdout
