"""Reports against their SQL restatements, run by DuckDB over the same
Parquet tables."""

import decimal
import os

import duckdb
import pytest

from dimstack.plans import operations, reports
from dimstack.plans.oracle import ORACLE_SQL

TABLES = ["raw_transactions", "raw_customers", "raw_branches", "exchange_rates", "run_log", "build_results", "landing_files"]


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(round(v, 6))
    return v


def key(row):
    return [(x is None, str(x)) for x in row]


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_dir):
    """The small scale, and its copy with NULLs, repeated rows and keys."""
    folder = f"{data_dir}/{request.param}"
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is missing")
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_report_matches_sql(spark, dataset, name):
    folder, con = dataset
    df = getattr(reports if hasattr(reports, name) else operations, name)(spark, folder)
    rel = con.execute(ORACLE_SQL[name])
    assert df.columns == [d[0] for d in rel.description]
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=key)
    want = sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=key)
    assert got == want
