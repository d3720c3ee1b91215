"""The agreement streams on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pacekit.operators.filters import kept_agent_keys
from pacekit.session import materialize, run_folder
from pacekit.sources.tables import AGENTS, AGREEMENTS, EXCLUSION_RULES
from pacekit.streaming import hourly_counts


def _tables(spark):
    """Agents with a repeated row, an excluded one, one without a name and one without an id; agreements of each."""
    at = dt.datetime(2026, 5, 4, 9, 15)
    agent = lambda number, name, source="s1": (number, source, name, f"login {name}", at)
    agents = [agent(1, "Ann"), agent(1, "Ann"), agent(2, "Bot 7"), agent(3, None), agent(None, "Eve"), agent(4, "Dan", "s2")]
    rules = [(1, "name", "prefix", "BOT", True), (2, "name", "equals", "ANN", False)]
    issued = lambda number, by, source="s1", status=1: (number, at, by, status, 0, 5, 1.0, source, at)
    rows = [issued(10, 1), issued(10, 1), issued(11, 1), issued(12, 2), issued(13, 3), issued(14, None), issued(15, 4), issued(16, 4, "s2"), issued(17, 1, status=None)]
    return spark.createDataFrame(rows, AGREEMENTS), spark.createDataFrame(agents, AGENTS), spark.createDataFrame(rules, EXCLUSION_RULES)


def _stream(spark, agreements):
    folder = run_folder(spark, "test_stream_input")
    agreements.write.parquet(folder)
    return spark.readStream.schema(AGREEMENTS).parquet(folder)


def test_stored_keys_spare_the_rules_in_each_batch(spark):
    agreements, agents, rules = _tables(spark)
    agents, rules = materialize(agents, "test_agents"), materialize(rules, "test_rules")
    kept = materialize(kept_agent_keys(agents, rules), "test_kept_agents")
    rows = hourly_counts.counted_stream(_stream(spark, agreements), agents, rules, kept_agents=kept)
    plan = rows._jdf.queryExecution().analyzed().toString()
    assert plan.count("Relation [") == 1 and "agent_name" not in plan


def test_stored_keys_keep_the_same_rows(spark):
    agreements, agents, rules = _tables(spark)
    kept = materialize(kept_agent_keys(agents, rules), "test_kept_agents")
    found = []
    for keys in (None, kept):
        seen = []
        rows = hourly_counts.counted_stream(_stream(spark, agreements), agents, rules, kept_agents=keys)
        query = rows.writeStream.foreachBatch(lambda batch, _: seen.extend((r["source"], r["agreement_id"]) for r in batch.collect()))
        query = query.option("checkpointLocation", run_folder(spark, "test_stream")).start()
        query.processAllAvailable()
        query.stop()
        found.append(sorted(seen))
    assert found == [[("s1", 10), ("s1", 11), ("s2", 16)]] * 2


def test_hourly_counts_read_only_the_stored_keys(spark):
    agreements, agents, rules = _tables(spark)
    agents, rules = materialize(agents, "test_agents"), materialize(rules, "test_rules")
    kept = materialize(kept_agent_keys(agents, rules), "test_kept_agents")
    table = run_folder(spark, "test_hourly_counts")
    query = hourly_counts.start_hourly_counts(
        _stream(spark, agreements), agents, rules, run_folder(spark, "test_stream"), table, kept_agents=kept
    )
    query.processAllAvailable()
    query.stop()
    plan = query._jsq.explainInternal(False)
    assert "StreamingDeduplicate" in plan and "agent_name" not in plan
    hour = dt.datetime(2026, 5, 4, 9)
    assert sorted(map(tuple, hourly_counts.read_hourly_counts(spark, table).collect())) == [("s1", hour, 2), ("s2", hour, 1)]
