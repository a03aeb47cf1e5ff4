"""Each job with a SQL statement of its result must match that SQL run by DuckDB."""
import glob
import math
import os

import duckdb
import pytest

from tallyrisk.plans import jobs

LIBRARY = os.path.join(os.path.dirname(jobs.__file__), "..")
SQL_FILES = {os.path.basename(p)[:-4]: p for p in glob.glob(os.path.join(LIBRARY, "**", "sql", "*.sql"), recursive=True)}
TABLES = ["usage_sessions", "raw_session_rows", "profile_store", "prediction_log", "scoring_rules", "training_rows"]
NAMES = sorted(SQL_FILES)


def norm(v):
    if isinstance(v, float):
        return float(f"{v:.12g}") if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/sf0.01/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_dir, duck, name):
    with open(SQL_FILES[name]) as fh:
        want = duck.execute(fh.read()).fetchall()
    got = getattr(jobs, f"{name}_job")(spark, f"{data_dir}/sf0.01").collect()
    key = repr
    assert sorted((tuple(norm(v) for v in r) for r in got), key=key) == \
        sorted((tuple(norm(v) for v in r) for r in want), key=key)
