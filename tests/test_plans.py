"""Plan shape: one shuffle of the facts up to the checks, pushed-down filters, broadcast maps."""

import re

import pytest

from tests.support import scale_dir
from tillwise import jobs


def _plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("all_keys", ["true", "false"])
def test_checks_shuffle_lines_and_headers_once(spark, capsys, all_keys):
    setting = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, all_keys)  # true is what a plain session has
    try:
        plan = _plan(jobs.checks(spark, scale_dir("sf0.001")), capsys)
    finally:
        spark.conf.set(setting, before)
    exchanges = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", plan)
    assert sum("order_key" in e for e in exchanges) == 2, exchanges
    assert all("check_id" not in e for e in exchanges), exchanges


def test_filters_reach_the_scan(spark, capsys):
    plan = _plan(jobs.sales_lines(spark, scale_dir("sf0.001")), capsys)
    assert "PushedFilters: [IsNotNull(line_deleted), EqualTo(line_deleted,0)" in plan


def test_mapping_lookups_broadcast_and_no_python(spark, capsys):
    plan = _plan(jobs.enriched_lines(spark, scale_dir("sf0.001")), capsys)
    assert plan.count("BroadcastHashJoin") >= 4
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_top_k_cuts_groups_before_the_shuffle(spark, capsys):
    for job in (jobs.audit_check_sample, jobs.top_products_per_store):
        plan = _plan(job(spark, scale_dir("sf0.001")), capsys)
        partial = plan.find("WindowGroupLimit") >= 0 and "Partial" in plan
        assert partial, plan[:2000]
