"""Plan shape: built-in expressions only, filters at the scan, per-key limits
applied before the shuffle, and partial aggregation."""

from __future__ import annotations

import pytest

from retarget import queries
from retarget.config import load_table
from retarget.operators.stored import table_versions
from retarget.sources.messages import parsed_messages
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "recent_unconverted_searches", "unconverted_searches", "purchase_counts", "persistent_searchers",
    "serve_ad_recommendations", "recent_by_user", "activity_quality_report", "unconverted_search_lists",
])
def test_batch_queries_stay_in_the_jvm(spark, name):
    plan = _plan(getattr(queries, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_flagship_plan(spark):
    df = queries.recent_unconverted_searches(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "PushedFilters: [" in plan and "EqualTo(action,search)" in plan
    # One shuffle per side: ranking, collapsing and the anti join share the
    # searches' partitioning by key; the buyers' key set is shuffled once.
    assert _plan(df).count("Exchange hashpartitioning") == 2


def test_counts_aggregate_partially(spark):
    plan = queries.purchase_counts(spark, data_dir("sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    assert "partial_count" in plan
    assert "EqualTo(action,buy)" in plan


def test_stage_counts_deal_rows_before_they_aggregate(spark):
    plan = _plan(queries.stage_counts(spark, data_dir("sf0.001")))
    assert "Aggregate" not in plan.split("REPARTITION_BY_NUM")[1].split("FileScan")[0]


def test_visits_order_a_day_at_a_time(spark):
    plan = _plan(queries.shopper_visits(spark, data_dir("sf0.001")))
    assert plan.count("REPARTITION_BY_NUM") == plan.count("Exchange hashpartitioning") == 2
    assert "_day" in [line for line in plan.splitlines() if "Exchange hashpartitioning" in line][-1]


def test_next_searches_are_dealt_once(spark):
    plan = _plan(queries.next_searched_products(spark, data_dir("sf0.001")))
    # Both uses of the dealt searches; the ends of days, the counts and the ranks.
    assert plan.count("REPARTITION_BY_NUM") == 2 and plan.count("Exchange hashpartitioning") == 5


def test_replayed_batches_stay_in_small_parts(spark):
    plan = _plan(queries.replayed_batch_local_targets(spark, data_dir("sf0.001")))
    assert plan.count("REPARTITION_BY_NUM") == plan.count("Exchange hashpartitioning") == 2


def test_versions_of_a_group_share_their_rows(spark):
    base, log = (load_table(spark, data_dir("sf0.001"), name) for name in ("stored_searches", "activity"))
    plan = _plan(table_versions(base, log, list(range(7))))
    # One shuffle puts the rows in order and one collects the purchases, which are few here; no row is repeated for a version.
    assert plan.count("Exchange hashpartitioning") == 2 and "Generate" not in plan


def test_messages_are_parsed_once(spark):
    messages = spark.read.parquet(f"{data_dir('sf0.001')}/activity_messages.parquet")
    assert _plan(parsed_messages(messages).where("accepted")).count("from_csv(") == 1
