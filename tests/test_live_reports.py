"""The live view, its alerts, plans and replays on hand-made rows."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from pacekit.config import JobConfig, PanelConfig
from pacekit.operators.asof import asof_latest
from pacekit.operators.lookups import median_band_lookup
from pacekit.operators.medians import growing_medians
from pacekit.plans import live, model_view, outlook, pace_history
from pacekit.plans.panel import replace_days
from pacekit.sources import model_store
from pacekit.sources.panel_export import write_panel_csv
from pacekit.sources.tables import AGENTS, AGREEMENTS, EXCLUSION_RULES, LOADS, PLANNED_LOADS, SOURCE_REGISTRY
from pacekit.sources.versions import newest_version, next_version
from pacekit.streaming import live_pace

D, T = dt.date, dt.datetime
AT = T(2024, 1, 30, 11, 30)  # a Tuesday


@pytest.fixture(scope="module")
def registry(spark):
    return spark.createDataFrame([("A", "a", D(2024, 1, 1), True), ("B", "b", D(2024, 1, 1), True), ("C", "c", D(2024, 1, 1), False)], SOURCE_REGISTRY)


@pytest.fixture(scope="module")
def regimes(spark):
    rows = [("A", D(2024, 1, 20), 10, "absorption"), ("B", None, None, "steady"), ("all", D(2024, 1, 20), 10, "absorption")]
    return spark.createDataFrame(rows, "source string, last_refresh_day date, days_since_refresh int, regime string")


def agreement(spark, rows):
    """Rows (source, id, issued, ingested) that count."""
    return spark.createDataFrame([(i, issued, 1, 1, 0, 1, 1.0, source, ingested) for source, i, issued, ingested in rows], AGREEMENTS)


def people(spark):
    agents = spark.createDataFrame([(1, s, "Ann", "ann", T(2024, 1, 1)) for s in "ABC"], AGENTS)
    return agents, spark.createDataFrame([], EXCLUSION_RULES)


def counts(spark, rows):
    return spark.createDataFrame(rows, "source string, hour int, n bigint")


def test_an_id_issued_in_two_hours_counts_in_both(spark, registry, regimes):
    rows = agreement(spark, [("A", 7, AT.replace(hour=9), AT), ("A", 7, AT.replace(hour=10), AT), ("A", 7, AT.replace(hour=10, minute=5), AT), ("A", 8, AT, AT)])
    today = live.hourly_counts(live.today_counts(rows, *people(spark), AT))
    shares = spark.createDataFrame([(11, "absorption", 0.5), (11, "steady", 0.0)], "hour int, regime string, share double")
    got = {r.source: (r.cum_count, r.projected_close) for r in live.live_projection(today, shares, regimes, registry, AT).collect()}
    assert got == {"A": (3, 6), "B": (0, None)}


def test_closed_hours_ignore_the_hour_in_progress(spark, registry, regimes):
    shares = spark.createDataFrame([(h, "absorption", h / 20) for h in range(8, 20)], "hour int, regime string, share double")
    project = lambda rows, at=AT: sorted(map(tuple, live.closed_hours_projection(counts(spark, rows), shares, regimes, registry, at).collect()))
    got = project([("A", 8, 2), ("A", 10, 3), ("A", 11, 90)])
    assert got[:3] == [("A", 8, 2, 0.4, 5), ("A", 9, 2, 0.45, 4), ("A", 10, 5, 0.5, 10)]
    assert got[3:] == [("B", h, 0, None, None) for h in (8, 9, 10)]
    assert project([("A", 8, 2), ("A", 10, 3)]) == got
    assert project([], AT.replace(hour=8)) == []


def test_alerts_are_runs_of_low_closed_hours(spark):
    deltas = {"A": [-3, -4, 0, -3, None], "B": [0, -9, -3, -5, None], "C": [-3, -2, -3, -1, None], "D": [1, 1, -3, -3, None]}
    rows = [(s, 8 + i, 9, None if d is None else 9 + d, d) for s, ds in deltas.items() for i, d in enumerate(ds)]
    bands = spark.createDataFrame(rows, "source string, hour int, expected bigint, actual bigint, delta bigint")
    got = sorted((r.source, r.hour, r.run_start, r.run_length) for r in live.pace_alerts(bands).collect())
    assert got == [("A", 8, 8, 2), ("A", 9, 8, 2), ("B", 9, 9, 3), ("B", 10, 9, 3), ("B", 11, 9, 3), ("D", 10, 10, 2), ("D", 11, 10, 2)]


def test_all_sources_take_medians_of_sums(spark, registry, regimes):
    history = [(D(2024, 1, d), h, s, n, n * (h - 7), n * 12, age) for d, a, b in ((22, 0, 5), (23, 5, 0), (24, 4, 0)) for h in range(8, 20) for s, n, age in (("A", a, 8), ("B", b, None))]
    history = spark.createDataFrame(history, "day date, hour int, source string, band_count bigint, cum_count bigint, day_total bigint, days_since_refresh int")
    bands = live.pace_bands(counts(spark, [("A", 8, 2), ("B", 8, 4), ("B", 11, 1)]), median_band_lookup(live.summed_history(history)), regimes, registry, AT)
    shares = spark.createDataFrame([], "hour int, regime string, share double")
    projection = live.live_projection(counts(spark, [("A", 8, 2), ("B", 8, 4), ("B", 11, 1)]), shares, regimes, registry, AT)
    (row,) = live.all_sources_payload(history, bands, projection, regimes, AT).collect()
    assert (row.source, row.meta.regime, row.meta.days_since_refresh, row.errors) == ("all", "absorption", 10, [])
    assert (row.data.cum_count, row.data.projected_close) == (7, 21)  # a third of the day by 11
    assert [tuple(b)[1:] for b in row.data.bands[:5]] == [(5, 6, 1, "above"), (5, 0, -5, "below"), (5, 0, -5, "below"), (5, None, None, "in_progress"), (5, None, None, "future")]
    (payload,) = [r for r in live.pace_payload(bands, projection, regimes, AT).collect() if r.source == "A"]
    assert (payload.data.cum_count, payload.data.current_hour, len(payload.data.bands), payload.data.bands[0].actual) == (2, 11, 12, 2)


def test_documents_read_the_agreements_once_for_each_part(spark, registry, tmp_path, monkeypatch):
    """Repeated rows, an agreement without an agent, and a source without agents or loads."""
    early = AT.replace(day=29, hour=9)
    rows = [("A", 1, early, AT), ("A", 1, early, AT), ("A", 2, AT.replace(hour=9), AT), ("A", 2, AT.replace(hour=9), AT), ("A", 3, AT, AT)]
    nobody = spark.createDataFrame([(4, AT, None, 1, 0, None, None, "A", AT)], AGREEMENTS)
    tables = {
        "agreements": agreement(spark, rows).unionByName(nobody),
        "agents": spark.createDataFrame([(1, "A", "Ann", "ann", AT)] * 2, AGENTS),
        "exclusion_rules": spark.createDataFrame([], EXCLUSION_RULES),
        "loads": spark.createDataFrame([(1, "A", T(2024, 1, 28), 1, 5, 20_000), (2, "A", AT, 1, 5, None)], LOADS),
        "source_registry": registry,
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    read, build, write = [], live.pace_payload, live.write_payload_json
    monkeypatch.setattr(live, "pace_payload", lambda bands, projection, *rest: read.extend([bands, projection]) or build(bands, projection, *rest))
    monkeypatch.setattr(live, "write_payload_json", lambda payload, path: read.append(path) or write(payload, path))
    payload = live.pace_payload_table(spark, str(tmp_path), JobConfig(as_of=AT, panel=PanelConfig(start=D(2024, 1, 29), end=D(2024, 1, 30))))
    bands, projection, path = read
    assert not [f for part in (bands, projection, payload) for f in part.inputFiles() if "agreements.parquet" in f]

    got = {r.source: r for r in payload.collect()}
    assert set(got) == {"A", "B"}
    assert (got["A"].meta.regime, got["A"].meta.days_since_refresh, got["A"].data.cum_count, got["A"].data.projected_close) == ("post_refresh", 2, 2, 2)
    assert [(b.hour, b.actual, b.status) for b in got["A"].data.bands][:4] == [(8, 0, "ok"), (9, 1, "ok"), (10, 0, "ok"), (11, None, "in_progress")]
    assert (got["B"].meta.days_since_refresh, got["B"].data.cum_count, got["B"].errors) == (None, 0, [])
    texts = [r.value for r in spark.read.text(path).collect()]
    assert len(texts) == 2 and all('"actual":null' in text for text in texts)


def test_calendar_joins_what_happened_and_what_is_planned(spark, registry):
    load = lambda i, s, at, new, loader=1: (i, s, at, loader, new)
    rows = [load(1, "A", T(2024, 1, 27, 9), 20_000), load(2, "A", T(2024, 1, 31, 9), 20_000), load(3, "A", T(2024, 1, 29, 9), 10_000)]  # a Saturday; after the moment; too few
    loads = spark.createDataFrame([{"load_id": i, "source": s, "loaded_at": at, "loader_id": who, "new_clients": n} for i, s, at, who, n in rows], LOADS)
    plans = [load(1, "A", T(2024, 2, 3, 9), 10_001), load(1, "A", T(2024, 2, 3, 9), 10_001), load(2, "A", T(2024, 1, 30, 9), 50_000), load(3, "A", T(2024, 2, 5), None), load(4, "A", T(2024, 2, 6), 20_000, 2)]
    plans = spark.createDataFrame([(i, s, at, who, n) for i, s, at, who, n in plans], PLANNED_LOADS)
    got = outlook.regime_calendar(loads, plans, registry, AT, D(2024, 2, 1), D(2024, 2, 9)).collect()
    a = {r.day.day: (r.last_refresh_day, r.planned, r.days_since_refresh, r.regime) for r in got if r.source == "A"}
    happened, planned = D(2024, 1, 27), D(2024, 2, 3)
    assert a == {1: (happened, False, 5, "post_refresh"), 2: (happened, False, 6, "absorption")} | {d: (planned, True, d - 3, "post_refresh" if d < 9 else "absorption") for d in range(5, 10)}
    assert {(r.last_refresh_day, r.planned, r.days_since_refresh, r.regime) for r in got if r.source != "A"} == {(None, False, None, "steady")}
    lookup = median_band_lookup(spark.createDataFrame([(8, "steady", 4), (8, "absorption", 9)], "hour int, regime string, band_count bigint"))
    plan = outlook.plan_expected_bands(spark.createDataFrame(got), lookup).where("hour < 10").collect()
    assert {(r.regime, r.hour): r.expected for r in plan} == {("steady", 8): 4, ("absorption", 8): 9, ("post_refresh", 8): 6} | {(r, 9): 0 for r in ("steady", "absorption", "post_refresh")}


def test_asof_tells_which_event_answered(spark):
    left = spark.createDataFrame([("A", 5), ("A", 1), ("B", 5)], "s string, t int")
    events = spark.createDataFrame([("A", 2, "x"), ("A", 4, "y"), ("A", 4, "z")], "s string, e int, name string")
    got = asof_latest(left, events, "s", "t", "e", "last", ["name"]).collect()
    assert sorted(map(tuple, got), key=repr) == [("A", 1, None, None), ("A", 5, 4, "z"), ("B", 5, None, None)]


def test_late_and_repeated_arrivals(spark, registry):
    day = T(2024, 1, 12, 9)  # a Friday; its panel is made on Saturday at six
    in_time, late = T(2024, 1, 13, 5, 59, 59), T(2024, 1, 13, 6)
    rows = [("A", 1, day, in_time), ("A", 1, day, late), ("A", 2, day, late), ("A", 3, day.replace(hour=10), T(2024, 1, 15)), ("A", 3, day, in_time)]
    rows += [("B", 1, day, in_time), ("B", 1, day, T(2024, 2, 1)), ("C", 1, day, late), ("A", 9, T(2024, 1, 13, 9), T(2024, 1, 20))]
    cfg = PanelConfig(start=D(2024, 1, 1), end=D(2024, 1, 31))
    got = pace_history.stale_panel_days(agreement(spark, rows), *people(spark), registry, cfg).collect()
    assert [tuple(r) for r in got] == [("A", day.date(), 2, 4, 2, T(2024, 1, 15))]


def made_up_panel(spark, days, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for d in days:
        for s in "AB":
            bands = rng.integers(0, 9, 12).tolist()
            regime = ("post_refresh", "steady")[int(rng.integers(2))]
            rows += [(s, d, h, 2 + d.weekday(), sum(bands), sum(bands[: h - 7]), 0.5, None, None, regime) for h in range(8, 20)]
    from pacekit.sources.tables import PANEL_SCHEMA

    return spark.createDataFrame(rows, PANEL_SCHEMA)


def test_replayed_days_know_only_earlier_ones(spark, tmp_path):
    days = [D(2024, 1, d) for d in (1, 2, 3, 4, 5, 8, 9, 10)]
    panel = made_up_panel(spark, days)
    got = pace_history.replay_pace_days(panel, 5)
    by_key = {(r.source, r.day, r.hour): r for r in got.collect()}
    assert {k[1] for k in by_key} == set(days[-5:]) and len(by_key) == 5 * 24
    rows = [r.asDict() for r in panel.collect()]
    cum = {(r["source"], r["day"], r["hour"]): r["cum_count"] for r in rows}
    band = {k: v - cum.get((k[0], k[1], k[2] - 1), 0) for k, v in cum.items()}
    regime = {(r["source"], r["day"]): r["regime"] for r in rows}
    for (s, d, h), r in by_key.items():
        earlier = {k: n for k, n in band.items() if k[1] < d and k[2] == h}
        same = [n for k, n in earlier.items() if regime[k[:2]] == regime[s, d]]
        expected = round(float(np.median(same or list(earlier.values()))))
        assert (r.actual, r.expected, r.delta) == (band[s, d, h], expected, band[s, d, h] - expected)
    # a rerun over fewer days replaces those days and leaves the others
    path = str(tmp_path / "pace")
    replace_days(got, path)
    replace_days(pace_history.replay_pace_days(panel, 2), path)
    assert sorted(map(repr, spark.read.schema(got.schema).parquet(path).select(*got.columns).collect())) == sorted(map(repr, by_key.values()))


def test_growing_medians_of_ties_and_gaps(spark):
    rows = spark.createDataFrame([("x", 1.0, 0), ("x", 1.0, 0), ("x", 4.0, 1), ("x", 9.0, 3), ("x", None, 0), ("y", 5.0, 2), ("y", 7.0, 9)], "k string, v double, since int")
    got = {(r.k, r.step): (r.median, r.n) for r in growing_medians(rows, ["k"], "v", "since", 3).collect()}
    assert got == {("x", 0): (1.0, 2), ("x", 1): (1.0, 3), ("x", 2): (1.0, 3), ("x", 3): (2.5, 4), ("y", 2): (5.0, 1), ("y", 3): (5.0, 1)}


def test_the_view_finds_the_newest_complete_model(spark, registry, regimes, tmp_path):
    folder = str(tmp_path / "models")
    panel = made_up_panel(spark, [D(2024, 1, d) for d in (22, 23, 24, 25, 26)])
    model_view.train_pace_model(panel.where("day < '2024-01-24'"), folder)
    model_view.train_pace_model(panel, folder)
    os.makedirs(next_version(spark, folder))  # a training job that stopped half-way
    model = model_store.newest_model(spark, folder)
    assert model["train"].count() == panel.count()
    features = model_view.todays_features(counts(spark, [("A", 8, 2), ("A", 9, 500), ("A", 11, 7)]), regimes, registry, AT, "A")
    got = {(r.source, r.hour): r for r in model_view.model_pace_report(model, features, AT).collect()}
    assert set(got) == {(s, h) for s in "AB" for h in (8, 9, 10, 11)}
    assert (got["A", 9].actual, got["A", 9].delta) == (500, 500 - got["A", 9].expected)
    assert got["A", 11].actual is None and got["A", 11].delta is None and got["A", 11].expected is not None
    assert got["A", 10].out_of_range == ["days_since_refresh", "cum_lag", "source_flag", "early_total"] and got["B", 8].out_of_range == []


def test_a_stopped_export_leaves_the_old_one(spark, tmp_path):
    folder = str(tmp_path / "export")
    panel = made_up_panel(spark, [D(2024, 1, 1)])
    write_panel_csv(panel, next_version(spark, folder))
    os.makedirs(next_version(spark, folder) + "/_temporary")
    assert spark.read.text(newest_version(spark, folder)).count() == 24
    write_panel_csv(panel.where("source = 'A'"), next_version(spark, folder))
    assert spark.read.text(newest_version(spark, folder)).count() == 12
    with pytest.raises(FileNotFoundError):
        newest_version(spark, str(tmp_path / "nothing"))


def test_the_stream_adds_to_its_counts_and_changes_the_day(spark, registry, regimes, tmp_path):
    landing, tables, moments, loaded = str(tmp_path / "in"), live_pace.PaceTables(str(tmp_path / "out")), [AT], []
    lookups = live_pace.PaceLookups(
        median_band_lookup(spark.createDataFrame([(h, "steady", 3) for h in range(8, 20)], "hour int, regime string, band_count bigint")),
        spark.createDataFrame([(h, r, 0.5) for h in range(8, 20) for r in ("steady", "absorption")], "hour int, regime string, share double"), regimes,
    )

    def lookups_of(as_of):
        loaded.append(as_of.date())
        return lookups

    def run(rows):
        agreement(spark, rows).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(AGREEMENTS).parquet(landing)
        query = live_pace.start_live_pace(stream, *people(spark), registry, lookups_of, lambda: moments[-1], str(tmp_path / "checkpoint"), tables)
        query.processAllAvailable()
        query.stop()
        return {(r.source, r.hour): r.actual for r in live_pace.read_pace(spark, tables).collect() if r.actual}, {r.source: r.cum_count for r in live_pace.read_projection(spark, tables).collect()}

    nine, ten = AT.replace(hour=9), AT.replace(hour=10)
    assert run([("A", 1, nine, nine), ("A", 1, nine, AT), ("B", 1, ten, AT)]) == ({("A", 9): 1, ("B", 10): 1}, {"A": 1, "B": 1})
    assert run([("A", 1, nine, AT), ("A", 2, nine, AT), ("A", 1, ten, AT)]) == ({("A", 9): 2, ("A", 10): 1, ("B", 10): 1}, {"A": 3, "B": 1})
    moments.append(AT + dt.timedelta(days=1))
    assert run([("B", 5, nine + dt.timedelta(days=1), moments[-1])]) == ({("B", 9): 1}, {"A": 0, "B": 1})
    assert loaded == [AT.date(), AT.date(), moments[-1].date()]  # once for each start or day
