"""SQL access to the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame


def register_activity(activity: DataFrame, view_name: str = "activity") -> str:
    """Register the log as a temporary view so analysts can query it with SQL."""
    activity.createOrReplaceTempView(view_name)
    return view_name


def sql_over_activity(activity: DataFrame, query: str, view_name: str = "activity") -> DataFrame:
    """Run ``query`` against the log registered as ``view_name``.  The view is a
    plan, not a copy, so filters and projections of the query reach the scan."""
    register_activity(activity, view_name)
    return activity.sparkSession.sql(query)
