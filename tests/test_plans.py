"""Physical plans: filters reach the scan, no Python in the hot path, partial top-k."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from pacekit.operators.neighbours import knn_join, top_k_pairs
from pacekit.plans import live, panel


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_panel_scan_is_pruned_and_filtered(spark):
    text = plan_text(panel.panel_from_tables(spark, data_dir("sf0.001")))
    assert "EvalPython" not in text
    assert "GreaterThanOrEqual(issued_at" in text and "LessThan(issued_at" in text
    assert "In(status" in text and "EqualTo(installment,0)" in text
    # Only the columns the count needs are read from the agreements table.
    assert "ReadSchema: struct<agreement_id:bigint,issued_at:timestamp_ntz,agent_id:bigint,status:int,installment:int,source:string>" in text


def test_neighbour_ranking_limits_before_the_shuffle(spark):
    pairs = spark.range(5000).select(
        (F.col("id") % 3).alias("q_id"), F.col("id").alias("t_id"), ((F.col("id") * 37) % 101).cast("double").alias("d2")
    )
    text = plan_text(top_k_pairs(pairs, ["q_id"], ["t_id"], 3))
    # The plan tree lists parents first: a group limit below the exchange runs on each task's
    # rows before the shuffle, and another above it finishes the ranking.
    tree = text.split("\n\n")[0]
    assert tree.index("WindowGroupLimit") < tree.index("Exchange") < tree.rindex("WindowGroupLimit")


def test_neighbour_join_stays_in_the_jvm(spark):
    q = spark.range(50).select(F.col("id").alias("q_id"), (F.col("id") % 7).cast("double").alias("x"))
    t = spark.range(200).select(F.col("id").alias("t_id"), (F.col("id") % 11).cast("double").alias("x"))
    out = knn_join(q, t, ["x"], 3, ["q_id"], ["t_id"])
    assert "EvalPython" not in plan_text(out)


def test_live_view_from_a_stored_panel(spark, tmp_path):
    root = data_dir("sf0.001")
    path = str(tmp_path / "panel")
    panel.write_panel(panel.panel_from_tables(spark, root), path)
    stored = live.live_pace_report_table(spark, root, panel_path=path)
    rebuilt = live.live_pace_report_table(spark, root)
    assert sorted(stored.collect()) == sorted(rebuilt.collect())
    assert sorted(live.live_projection_table(spark, root, panel_path=path).collect()) == sorted(
        live.live_projection_table(spark, root).collect()
    )
    # Only today's agreements are scanned; history comes from earlier day partitions.
    text = plan_text(stored)
    assert "PartitionFilters: [isnotnull(day" in text and "LessThan(issued_at" in text
