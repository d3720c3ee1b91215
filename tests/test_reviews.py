"""Reviews of sources, rules and past days on hand-made rows, and exact medians of large groups."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from pacekit.config import PanelConfig
from pacekit.operators.medians import selected_medians
from pacekit.plans import pace_history, source_reviews
from pacekit.sources.tables import AGENTS, AGREEMENTS, EXCLUSION_RULES, PANEL_SCHEMA, SOURCE_REGISTRY

D, T = dt.date, dt.datetime
#: From a Monday to the Friday of the week after.
CFG = PanelConfig(start=D(2024, 1, 1), end=D(2024, 1, 12))


def agreements(spark, rows):
    """Rows (source, id, agent, issued) that count if their agent does."""
    return spark.createDataFrame([(i, issued, agent, 1, 0, 1, 1.0, source, issued) for source, i, agent, issued in rows], AGREEMENTS)


def test_weekends_do_not_break_a_gap(spark):
    registry = [("A", "a", D(2023, 1, 1), True), ("B", "b", D(2024, 1, 10), True), ("C", "c", None, True), ("D", "d", None, False), ("E", "e", D(2024, 2, 1), True)]
    rows = [("A", 1, None, T(2024, 1, d, 3)) for d in (1, 2, 3, 6, 9, 9, 12)] + [("B", 1, 1, T(2024, 1, 11, 9)), ("a", 1, 1, T(2024, 1, 4, 9))]
    got = source_reviews.feed_gaps(agreements(spark, rows), spark.createDataFrame(registry, SOURCE_REGISTRY), CFG).collect()
    assert sorted((r.source, r.first_day.day, r.last_day.day, r.n_days, r.still_open) for r in got) == [
        ("A", 4, 8, 3, False), ("A", 10, 11, 2, False), ("B", 10, 10, 1, False), ("B", 12, 12, 1, True), ("C", 1, 12, 10, True),
    ]


def test_switching_one_rule(spark):
    # Made-up users: a robot under two rules, a tester under one, an agent with two rows, one without a login.
    people = [(1, "Robot one", "rob1"), (2, "tester", " QA7 "), (3, "Ann", "ann"), (3, "Annex", "ann"), (4, "Bob", None), (5, "Cy", "cy"), (6, "Annie", "x")]
    agents = spark.createDataFrame([(i, s, name, login, T(2024, 1, 1)) for s in "AB" for i, name, login in people], AGENTS)
    rules = [
        (1, "name", "prefix", "ROBOT", True), (2, "login", "equals", "ROB1", True), (3, "login", "prefix", "QA", True),
        (4, "name", "prefix", "ANN", False), (5, "name", "equals", "ANN", False), (6, "name", "equals", "BOB", True),
    ]
    at = T(2024, 1, 2, 9)
    rows = [("A", agent, agent, at) for agent in range(1, 7)] + [("A", 2, 2, at), ("A", 3, 5, at), ("A", 7, 2, at), ("A", 7, 5, at), ("A", 8, 3, T(2024, 1, 6, 9)), ("A", 9, 6, at)]
    registry = spark.createDataFrame([("A", "a", None, True), ("B", "b", None, True), ("C", "c", None, False)], SOURCE_REGISTRY)
    got = source_reviews.exclusion_rule_impact(agreements(spark, rows), agents, spark.createDataFrame(rules + rules[:1], EXCLUSION_RULES), registry, CFG).collect()
    assert len(got) == 12
    # agreements 3, 5, 6, 7 and 9 count now; 3 also has a row of agent 5
    assert {r.rule_id: (r.matched_agents, r.counted, r.switched, r.change) for r in got if r.source == "A"} == {
        1: (1, 5, 5, 0), 2: (1, 5, 5, 0), 3: (1, 5, 6, 1), 4: (2, 5, 3, -2), 5: (1, 5, 5, 0), 6: (1, 5, 5, 0),
    }
    assert {(r.counted, r.switched) for r in got if r.source == "B"} == {(0, 0)}


def panel(spark, days):
    """Rows (source, day, counts by hour, days since the last intake)."""
    rows = []
    for source, day, bands, age in days:
        regime = "steady" if age is None or age > 15 else "absorption" if age > 5 else "post_refresh"
        cum = np.cumsum(bands).tolist()
        rows += [(source, day, h, 2 + day.weekday(), cum[-1], c, c / cum[-1] if cum[-1] else 0.0, None if age is None else day - dt.timedelta(age), age, regime) for h, c in zip(range(8, 20), cum)]
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def test_response_to_an_intake(spark):
    flat = lambda n: [n] + [0] * 11
    days = [("A", D(2024, 1, 1), flat(4), None), ("A", D(2024, 1, 2), flat(9), 1), ("A", D(2024, 1, 3), flat(0), 2), ("A", D(2024, 1, 8), flat(6), 7), ("B", D(2024, 1, 2), flat(5), 0)]
    intakes = spark.createDataFrame([("A", D(2024, 1, 1), 1, 20_000), ("B", D(2024, 1, 2), 1, 10_001), ("B", D(2023, 1, 2), 1, 10_001)], "source string, refresh_day date, n_loads bigint, max_new_clients bigint")
    got = {(r.source, r.regime): tuple(r)[3:] for r in pace_history.intake_response(panel(spark, days), intakes).collect()}
    assert got == {("A", "post_refresh"): (20_000, 2, 4.5, 1.125), ("A", "absorption"): (20_000, 1, 6.0, 1.5), ("B", "post_refresh"): (10_001, 1, 5.0, None)}


def test_reliable_from_the_hour_when_errors_stay_small(spark):
    even, late = [1] * 12, [0] * 11 + [12]
    days = [("A", D(2024, 1, d), even, None) for d in (1, 2, 3)] + [("B", D(2024, 1, 3), late, None), ("B", D(2024, 1, 4), even, None), ("A", D(2024, 1, 4), even, 3)]
    got = {(r.source, r.hour): r for r in pace_history.projection_reliability(panel(spark, days), days=2).collect()}
    assert len(got) == 24
    assert (got["A", 8].n, got["A", 8].missing, got["A", 8].mape, got["A", 8].reliable) == (1, 1, 0.0, True)
    assert got["B", 8].n == 2 and got["B", 8].mape == pytest.approx(50) and [h for h in range(8, 20) if got["B", h].reliable] == [19]


def test_days_that_began_alike(spark):
    days = [("A", D(2024, 1, d), [n, 0] + [1] * 10, d) for d, n in ((1, 5), (2, 5), (3, 9), (8, 5), (9, 1))] + [("B", D(2024, 1, 1), [3] * 12, None)]
    registry = spark.createDataFrame([(s, s, None, True) for s in "AC"], SOURCE_REGISTRY)
    regimes = spark.createDataFrame([("A", 9), ("all", 9)], "source string, days_since_refresh int")
    today = spark.createDataFrame([("A", 8, 1), ("A", 10, 500)], "source string, hour int, n bigint")
    got = pace_history.similar_days(panel(spark, days), today, regimes, registry, D(2024, 1, 9), 3).orderBy("rank").collect()
    past = np.array([(d, np.sin(2 * np.pi * w / 5), np.cos(2 * np.pi * w / 5), n) for d, w, n in ((1, 0, 5), (2, 1, 5), (3, 2, 9), (8, 0, 5))])
    now = np.array([9, np.sin(2 * np.pi / 5), np.cos(2 * np.pi / 5), 1])
    d2 = (((past - now) / past.std(axis=0)) ** 2).sum(axis=1)
    assert [(r.source, r.rank, r.similar_day.day) for r in got] == [("A", i + 1, (1, 2, 3, 8)[k]) for i, k in enumerate(np.argsort(d2)[:3])]
    assert [r.d2 for r in got] == pytest.approx(sorted(d2)[:3], abs=1e-9)


@pytest.mark.parametrize("most", [1, 7, 1_000_000])
def test_medians_without_sorting_a_whole_group(spark, most):
    rng = np.random.default_rng(2)
    groups = {"a": rng.exponential(1, 400), "b": np.repeat([0.0, 1.0], 50), "c": np.array([2.5]), None: rng.normal(0, 1e-9, 301).round(11)}
    rows = [(k, float(v)) for k, values in groups.items() for v in values]
    counts = spark.createDataFrame(rows, "k string, v double").groupBy("k", "v").count()
    got = {r.k: (r["median"], r.n) for r in selected_medians(counts, ["k"], "v", "count", most).collect()}
    assert got == {k: (float(np.median(v)), len(v)) for k, v in groups.items()}
