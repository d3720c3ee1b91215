"""The hourly panel: extraction rules on small hand-built tables, and the DuckDB reference."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck_for
from pacekit import config as C
from pacekit.functions.columns import regime_label
from pacekit.plans import panel
from pacekit.plans.sql import load_sql
from pacekit.sources.tables import AGENTS, AGREEMENTS, EXCLUSION_RULES, LOADS, SOURCE_REGISTRY

T = dt.datetime
D = dt.date


def agreement(i, ts, agent=10, status=1, installment=0, source="A"):
    return (i, ts, agent, status, installment, 1, 1.0, source, ts)


@pytest.fixture()
def tables(spark):
    # Invented agents and rules for the tests; names and logins are made up.
    agents = spark.createDataFrame(
        [
            (10, "A", " Ana Souza ", "asouza", None),
            (11, "A", "Rui", " bot7 ", None),
            (12, "A", "Robot Desk", "robot", None),
            (13, "A", None, "nullname", None),
            (10, "B", "Bia", "bia", None),
        ],
        AGENTS,
    )
    rules = spark.createDataFrame(
        [(1, "login", "prefix", "BOT", True), (2, "name", "equals", "NOBODY", True), (3, "login", "prefix", "ROB", False)],
        EXCLUSION_RULES,
    )
    registry = spark.createDataFrame(
        [("A", "sys a", D(2024, 1, 1), True), ("B", "sys b", D(2024, 1, 1), True), ("C", "sys c", D(2024, 1, 1), False)],
        SOURCE_REGISTRY,
    )
    loads = spark.createDataFrame(
        [
            (1, "A", T(2024, 1, 6, 23, 21), 1, 20000, 10001),  # Saturday refresh of A
            (2, "A", T(2024, 1, 5, 9, 0), 1, 20000, 10000),  # exactly the bound: no refresh
            (3, "B", T(2024, 1, 5, 9, 0), 2, 20000, 50000),  # ad hoc loader: no refresh
            (4, "B", T(2024, 1, 5, 10, 0), 1, 20000, None),
        ],
        LOADS,
    )
    return agents, rules, registry, loads


def test_extraction_rules(spark, tables):
    agents, rules, registry, loads = tables
    rows = [
        agreement(1, T(2024, 1, 8, 7, 59, 59)),  # before working hours
        agreement(2, T(2024, 1, 8, 8, 0, 0)),
        agreement(3, T(2024, 1, 8, 19, 59, 59)),
        agreement(4, T(2024, 1, 8, 20, 0, 0)),  # after working hours
        agreement(5, T(2024, 1, 8, 9, 5)),
        agreement(5, T(2024, 1, 8, 9, 40)),  # same id, same hour: counts once
        agreement(5, T(2024, 1, 8, 10, 10)),  # same id, next hour: counts there too
        agreement(6, T(2024, 1, 8, 11, 0), agent=11),  # login ' bot7 ' is excluded
        agreement(7, T(2024, 1, 8, 11, 0), agent=12),  # 'robot' is kept: its rule is off
        agreement(8, T(2024, 1, 8, 11, 0), agent=13),  # NULL name drops the agent
        agreement(9, T(2024, 1, 8, 11, 0), agent=99),  # unknown agent
        agreement(10, T(2024, 1, 8, 11, 0), status=2),
        agreement(11, T(2024, 1, 8, 11, 0), installment=1),
        agreement(12, T(2024, 1, 8, 11, 0), status=None),
        agreement(13, T(2024, 1, 6, 11, 0)),  # Saturday
    ]
    agreements = spark.createDataFrame(rows, AGREEMENTS)
    cfg = C.PanelConfig(start=D(2024, 1, 5), end=D(2024, 1, 8))
    out = panel.build_panel(agreements, agents, rules, loads, registry, cfg)
    got = {(r.source, r.day, r.hour): r for r in out.collect()}
    # Active sources x 2 weekdays x 12 hours; the inactive source has no rows.
    assert len(got) == 2 * 2 * 12
    a = {h: got[("A", D(2024, 1, 8), h)] for h in range(8, 20)}
    bands = {h: a[h].cum_count - (a[h - 1].cum_count if h > 8 else 0) for h in range(8, 20)}
    assert bands[8] == 1 and bands[19] == 1
    assert bands[9] == 1 and bands[10] == 1
    assert bands[11] == 1  # only agreement 7
    assert a[19].day_total == 5
    assert a[8].weekday == 2
    # As-of refresh: A refreshed on Saturday 2024-01-06; Friday has none; B never.
    assert a[8].last_refresh_day == D(2024, 1, 6) and a[8].days_since_refresh == 2
    assert a[8].regime == "post_refresh"
    friday = got[("A", D(2024, 1, 5), 8)]
    assert friday.last_refresh_day is None and friday.regime == "steady"
    b = got[("B", D(2024, 1, 8), 12)]
    assert b.last_refresh_day is None and b.day_total == 0 and b.cum_share == 0.0


def test_windows_and_empty_day(spark, tables):
    agents, rules, registry, loads = tables
    rows = [agreement(i, T(2024, 1, 8, 8, i)) for i in range(2)]
    rows += [agreement(10, T(2024, 1, 8, 9, 0))]
    rows += [agreement(20 + i, T(2024, 1, 8, 11, i)) for i in range(5)]
    agreements = spark.createDataFrame(rows, AGREEMENTS)
    cfg = C.PanelConfig(start=D(2024, 1, 8), end=D(2024, 1, 8))
    out = panel.build_panel(agreements, agents, rules, loads, registry, cfg).where(F.col("source") == "A")
    got = {r.hour: r for r in out.collect()}
    assert [got[h].cum_count for h in (8, 9, 10, 11)] == [2, 3, 3, 8]
    assert [got[h].cum_share for h in (8, 9, 10, 11)] == [0.25, 0.375, 0.375, 1.0]
    empty = panel.build_panel(agreements, agents, rules, loads, registry, cfg).where(F.col("source") == "B").collect()
    assert len(empty) == 12 and all(r.cum_share == 0.0 for r in empty)


def test_regime_edges(spark):
    df = spark.createDataFrame([(0,), (5,), (6,), (15,), (16,), (None,)], "d int")
    got = [r[0] for r in df.select(regime_label(F.col("d"))).collect()]
    assert got == ["post_refresh", "post_refresh", "absorption", "absorption", "steady", "steady"]


def test_refresh_threshold(spark, tables):
    _, _, _, loads = tables
    got = panel.refresh_days(loads).collect()
    assert [(r.source, r.refresh_day, r.n_loads, r.max_new_clients) for r in got] == [("A", D(2024, 1, 6), 1, 10001)]


def test_inverted_window_is_rejected(spark, tables):
    agents, rules, registry, loads = tables
    agreements = spark.createDataFrame([], AGREEMENTS)
    with pytest.raises(ValueError):
        panel.build_panel(agreements, agents, rules, loads, registry, C.PanelConfig(start=D(2024, 2, 1), end=D(2024, 1, 1)))


@pytest.mark.parametrize("sf", ["sf0.001"])
def test_build_panel_matches_reference_sql(spark, sf):
    root = data_dir(sf)
    assert_same_rows(panel.panel_from_tables(spark, root), duck_for(root), load_sql("build_panel"))


def test_build_panel_on_odd_rows(spark):
    # The odd copy holds NULLs, repeated rows and repeated keys.
    root = data_dir("odd")
    assert_same_rows(panel.panel_from_tables(spark, root), duck_for(root), load_sql("build_panel"))


def test_sparse_panel_keeps_dense_totals(spark):
    root = data_dir("sf0.001")
    dense = panel.panel_from_tables(spark, root)
    sparse = panel.panel_from_tables(spark, root, dense=False)
    previous = F.lag("cum_count").over(Window.partitionBy("source", "day").orderBy("hour"))
    bands = dense.withColumn("band", F.col("cum_count") - F.coalesce(previous, F.lit(0)))
    want = bands.where(F.col("band") > 0).drop("band")
    assert sorted(map(tuple, sparse.collect())) == sorted(map(tuple, want.collect()))


def test_ordered_panel_sorts_and_previews(spark):
    rows = [("b", dt.date(2026, 1, 5), 9), ("a", dt.date(2026, 1, 6), 8), ("a", dt.date(2026, 1, 5), 19),
            ("a", dt.date(2026, 1, 5), 8), ("b", dt.date(2026, 1, 5), 8)]
    df = spark.createDataFrame(rows, "source string, day date, hour int").repartition(3)
    want = sorted(rows)
    assert [tuple(r) for r in panel.ordered_panel(df).collect()] == want
    assert [tuple(r) for r in panel.ordered_panel(df, 3).collect()] == want[:3]
