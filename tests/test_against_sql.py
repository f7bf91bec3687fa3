"""Each job equals its plain-SQL statement, run by DuckDB over the same tables."""

import pytest

from tests.support import assert_same_rows, duckdb_rows, scale_dir
from tillwise import jobs
from tillwise.duckdb_sql import QUERY_SQL, UNMATCHED_PRODUCTS_SQL
from tillwise.operators.enrich import UnmatchedProductsError
from tillwise.plans import month_end
from tillwise.streaming import jobs as stream_jobs
from tillwise.streaming import missing_headers

FOLDERS = ("sf0.001", "odd")


def _job(name):
    for module in (jobs, month_end, stream_jobs, missing_headers):
        if hasattr(module, name):
            return getattr(module, name)
    if name == "monthly_extract":
        return month_end.monthly_extract_snapshot
    raise KeyError(name)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(QUERY_SQL))
def test_job_matches_sql(spark, name, folder):
    path = scale_dir(folder)
    cols, expected = duckdb_rows(path, QUERY_SQL[name])
    try:
        df = _job(name)(spark, path)
    except UnmatchedProductsError as blocked:
        # A month with an unknown product must fail after saving the list.
        saved = {r[0] for r in spark.read.parquet(blocked.saved_to).collect()}
        _, unmatched = duckdb_rows(path, UNMATCHED_PRODUCTS_SQL)
        assert name == "enrich_sales" and blocked.count == len(saved) > 0
        assert saved <= {r[0] for r in unmatched}
        return
    assert df.columns == cols, f"{name}: columns {df.columns} vs {cols}"
    assert_same_rows([tuple(r) for r in df.collect()], expected, f"{name}@{folder}")


def test_unmatched_sql_is_month_neutral(spark):
    path = scale_dir("sf0.001")
    _, expected = duckdb_rows(path, UNMATCHED_PRODUCTS_SQL)
    got = jobs.unmatched_products(spark, path).collect()
    assert sorted(r[0] for r in got) == sorted(r[0] for r in expected)
