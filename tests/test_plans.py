"""Physical plans: cleaning is one narrow stage in the JVM, filters reach the scan."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sluice.plans import orders, users


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_orders_has_no_shuffle_and_no_python(spark, small):
    lines = spark.read.parquet(os.path.join(small, "order_lines.parquet")).select("line_id", "line")
    plan = plan_text(orders.clean_orders(lines))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_inputs_are_spread_only_on_request(spark, small):
    from sluice.tables import read_table

    spread = read_table(spark, small, "order_lines", spread=True)
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert "RoundRobinPartitioning" in plan_text(spread)
    assert "Exchange" not in plan_text(read_table(spark, small, "order_lines"))


def test_user_reports_stay_in_the_jvm(spark, small):
    for job in (users.provider_counts_job, users.profile_export_job, users.classify_responses_job):
        plan = plan_text(job(spark, small))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_file_filter_and_columns_reach_the_scan(spark, small):
    lines = spark.read.parquet(os.path.join(small, "order_lines.parquet"))
    df = orders.clean_orders(lines.where(F.col("source_file") == "x.tsv").select("line_id", "line"))
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(source_file), EqualTo(source_file,x.tsv)]" in plan
    assert "ReadSchema: struct<line_id:bigint,source_file:string,line:string>" in plan


def test_report_projection_prunes_cleaning(spark, small):
    plan = plan_text(orders.departure_hour_counts_job(spark, small))
    assert "ReadSchema: struct<line:string>" in plan


def test_row_index_windows_and_broadcasts_only_partition_offsets(spark, small):
    plan = plan_text(orders.order_row_index_job(spark, small))
    assert plan.count("Window") == 1
    assert "BroadcastExchange" in plan
    window_at = plan.index("Window")
    assert "_part" in plan[window_at : window_at + 400]


def test_lines_are_split_once(spark, small):
    lines = spark.read.parquet(os.path.join(small, "order_lines.parquet")).select("line_id", "line")
    plan = orders.clean_orders(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert not [x for x in plan.splitlines() if "Filter" in x and "get(" in x]
