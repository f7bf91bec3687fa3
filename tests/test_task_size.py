"""Tasks keep their number of rows as the tables grow."""

import pytest

from tests.support import scale_dir
from tillwise import jobs
from tillwise.operators import common

REPORTS = [
    "frequent_product_sets",
    "product_pair_affinity",
    "check_baskets",
    "audit_check_sample",
    "checks",
    "type_attach_matrix",
    "store_channel_totals",
    "store_summary",
    "store_summary_corrected",
    "store_days_and_checks",
    "visitor_summary",
]


def tasks_of_500_lines(spark):
    return -(-spark.read.parquet(f"{scale_dir('sf0.001')}/order_lines.parquet").count() // 500)


def test_more_lines_make_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 500)
    lines = jobs.sales_lines(spark, scale_dir("sf0.001"))
    assert lines.rdd.getNumPartitions() == tasks_of_500_lines(spark) > 4


@pytest.mark.parametrize("report", REPORTS)
def test_reports_take_their_lines_in_such_tasks(spark, monkeypatch, report):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 500)
    taken, priced = [], jobs.sales_lines_of

    def noted(*args, **kwargs):
        taken.append(priced(*args, **kwargs))
        return taken[-1]

    monkeypatch.setattr(jobs, "sales_lines_of", noted)
    getattr(jobs, report)(spark, scale_dir("sf0.001"))
    assert taken and {lines.rdd.getNumPartitions() for lines in taken} == {tasks_of_500_lines(spark)}
