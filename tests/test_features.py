"""Panel exports, running-total recovery, features and splits."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from pacekit.operators import splits
from pacekit.operators.windows import band_from_cumulative
from pacekit.plans import features, panel
from pacekit.sources.load_logs import parse_load_log_lines
from pacekit.sources.panel_export import format_panel_lines, parse_panel_lines
from pacekit.sources.tables import LOADS, RAW_LINES, scan_source_tables
from pacekit.sources.text_files import read_numbered_lines

D = dt.date
BOM = "﻿"


def test_parse_panel_lines_quarantines_bad_keys(spark):
    # Made-up export lines, some deliberately broken.
    lines = [
        ("a.csv", 1, BOM + "S1;2024-01-08;8;2;8;2;0,25;2024-01-06;2;post_refresh\r"),
        ("a.csv", 2, "S1;2024-01-08;9;2;8;3;0.375;NULL;NULL;steady"),
        ("a.csv", 3, "S1;2024-02-30;9;2;8;3;0,375;NULL;NULL;steady"),  # impossible date
        ("a.csv", 4, "S1;2024-01-08;x;2;8;3;0,375;NULL;NULL;steady"),  # unreadable hour
        ("a.csv", 5, "S1;2024-01-08;10;2;8"),  # too few fields
        ("a.csv", 6, ""),  # final empty line
        ("b.csv", 1, "S1;2024-01-08;8;2;99;99;0,5;NULL;NULL;steady"),  # repeats a key: a.csv:1 wins
    ]
    panel_rows, rejected = parse_panel_lines(spark.createDataFrame(lines, RAW_LINES))
    got = {(r.source, r.day, r.hour): r for r in panel_rows.collect()}
    assert set(got) == {("S1", D(2024, 1, 8), 8), ("S1", D(2024, 1, 8), 9)}
    first = got[("S1", D(2024, 1, 8), 8)]
    assert (first.day_total, first.cum_count, first.cum_share, first.regime) == (8, 2, 0.25, "post_refresh")
    assert first.last_refresh_day == D(2024, 1, 6) and first.days_since_refresh == 2
    second = got[("S1", D(2024, 1, 8), 9)]
    assert second.cum_share == 0.375 and second.last_refresh_day is None
    reasons = {(r.file_name, r.line_no): r.reason for r in rejected.collect()}
    assert reasons == {("a.csv", 3): "bad_day", ("a.csv", 4): "bad_hour", ("a.csv", 5): "field_count"}


def test_export_round_trip(spark):
    built = panel.panel_from_tables(spark, data_dir("sf0.001"))
    lines = format_panel_lines(built).select(
        F.lit("export.csv").alias("file_name"), F.lit(1).alias("line_no"), "line"
    )
    parsed, rejected = parse_panel_lines(lines)
    assert rejected.count() == 0
    assert sorted(map(tuple, parsed.collect())) == sorted(map(tuple, built.collect()))


def test_falling_running_total(spark):
    df = spark.createDataFrame(
        [("S", D(2024, 1, 8), h, c) for h, c in zip((8, 9, 10, 11), (3, 5, 4, 9))] + [("S", D(2024, 1, 9), 8, None), ("S", D(2024, 1, 9), 9, 4)],
        "source string, day date, hour int, cum_count bigint",
    )
    got = {(r.day, r.hour): (r.band_count, r.raw_negative) for r in band_from_cumulative(df).collect()}
    assert [got[(D(2024, 1, 8), h)] for h in (8, 9, 10, 11)] == [(3, False), (2, False), (0, True), (5, False)]
    assert got[(D(2024, 1, 9), 8)] == (None, False) and got[(D(2024, 1, 9), 9)] == (None, False)


def test_feature_windows(spark):
    rows = [("S", D(2024, 1, 8), h, 2, 8, c, 0.0, None, None, "steady") for h, c in zip((8, 9, 10, 11), (2, 3, 3, 8))]
    df = spark.createDataFrame(
        rows,
        "source string, day date, hour int, weekday int, day_total bigint, cum_count bigint, cum_share double, "
        "last_refresh_day date, days_since_refresh int, regime string",
    )
    got = {r.hour: r for r in features.build_features(df, "S").collect()}
    assert [got[h].band_count for h in (8, 9, 10, 11)] == [2, 1, 0, 5]
    assert [got[h].cum_lag for h in (8, 9, 10, 11)] == [0, 2, 3, 3]
    assert [got[h].early_total for h in (8, 9, 10, 11)] == [0, 0, 3, 3]
    assert all(got[h].days_since_refresh == 30 and got[h].source_flag == 1 for h in got)
    assert got[8].weekday_sin == pytest.approx(0.0) and got[8].weekday_cos == pytest.approx(1.0)


def test_walk_forward_folds(spark):
    days = spark.createDataFrame([(D(2024, 1, 1) + dt.timedelta(days=i),) for i in range(131)], "day date")
    folds = splits.walk_forward_folds(days, 4, 10)
    starts = {r.fold: r.start for r in folds.where(F.col("role") == "test").groupBy("fold").agg(F.min("day_idx").alias("start")).collect()}
    assert starts == {1: 91, 2: 101, 3: 111, 4: 121}
    train_ends = {r.fold: r.end for r in folds.where(F.col("role") == "train").groupBy("fold").agg(F.max("day_idx").alias("end")).collect()}
    assert train_ends == {1: 90, 2: 100, 3: 110, 4: 120}
    few = spark.createDataFrame([(D(2024, 1, 1) + dt.timedelta(days=i),) for i in range(49)], "day date")
    with pytest.raises(Exception):
        splits.walk_forward_folds(few, 4, 10).collect()


def test_head_split_and_integrity(spark):
    days = spark.createDataFrame([(D(2024, 1, 1) + dt.timedelta(days=i),) for i in range(131)], "day date")
    split = splits.head_days(days, 100, 30)
    roles = {r.role: r.n for r in split.groupBy("role").count().withColumnRenamed("count", "n").collect()}
    assert roles == {"train": 100, "test": 30, "none": 1}
    checks = {r.check: (r.n_days, r.ok) for r in splits.split_integrity(days, split).collect()}
    assert checks == {"shared": (0, True), "missing": (1, False)}
    with pytest.raises(Exception):
        splits.head_days(days, 120, 30).collect()


def test_holdout_split_takes_last_days_of_all_sources(spark):
    rows = [(s, D(2024, 1, 1) + dt.timedelta(days=i)) for s in ("A", "B") for i in range(40)]
    df = spark.createDataFrame(rows, "source string, day date")
    test_days = {r.day for r in splits.holdout_split(df, 30).where(F.col("role") == "test").collect()}
    assert min(test_days) == D(2024, 1, 11) and len(test_days) == 30


def test_load_log_layouts(spark):
    # Made-up load-log lines in both layouts.
    lines = [
        ("t.csv", 1, BOM + "2026-05-03 09:33:40.370;125;23;1"),
        ("t.csv", 2, "2026-05-03 09:33:40.370;125;NULL;1\r"),
        ("t.csv", 3, "2026-13-03 09:33:40.370;125;23;1"),  # impossible month
        ("d.csv", 1, "2026-05-04;300;NULL"),
        ("d.csv", 2, "2026-05-04;300;NULL"),  # repeated line stays
        ("d.csv", 3, "2026-05-04;300"),
    ]
    rows, rejected = parse_load_log_lines(spark.createDataFrame(lines, RAW_LINES))
    got = {(r.file_name, r.line_no): r for r in rows.collect()}
    assert set(got) == {("t.csv", 1), ("t.csv", 2), ("d.csv", 1), ("d.csv", 2)}
    assert got[("t.csv", 1)].loaded_at == dt.datetime(2026, 5, 3, 9, 33, 40, 370000) and got[("t.csv", 1)].loader_id == 1
    assert got[("t.csv", 2)].new_clients is None
    assert got[("d.csv", 1)].load_day == D(2026, 5, 4) and got[("d.csv", 1)].loaded_at is None
    assert {(r.file_name, r.line_no): r.reason for r in rejected.collect()} == {("t.csv", 3): "bad_time", ("d.csv", 3): "field_count"}


def test_scan_source_tables_tags_rows(spark, tmp_path):
    # Two made-up per-source copies of the loads table, without a source column.
    own = [f.name for f in LOADS.fields if f.name != "source"]
    for source, n in (("east", 2), ("west", 3)):
        rows = [(i, dt.datetime(2024, 1, 1, 8), 1, 10, 20000) for i in range(n)]
        spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(own, ["bigint", "timestamp_ntz", "int", "bigint", "bigint"]))).write.parquet(str(tmp_path / source))
    out = scan_source_tables(spark, {"east": str(tmp_path / "east"), "west": str(tmp_path / "west")}, "loads")
    assert out.columns == LOADS.fieldNames()
    assert {r.source: r.n for r in out.groupBy("source").count().withColumnRenamed("count", "n").collect()} == {"east": 2, "west": 3}


def test_text_files_are_numbered_across_splits(spark, tmp_path):
    # Made-up export file, large enough to be read in several splits, plus a small one.
    lines = ["S1;2024-01-08;8;2;8;2;0,25;NULL;NULL;steady"] + [f"S1;2024-01-09;{h};3;9;{h};0,5;NULL;NULL;steady" for h in range(8, 20)] * 20
    (tmp_path / "a.csv").write_bytes(("﻿" + "\r\n".join(lines) + "\r\n").encode("utf-8"))
    (tmp_path / "b.txt").write_text("one\ntwo\nthree")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        got = read_numbered_lines(spark, str(tmp_path)).collect()
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 2
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    by_file = {}
    for r in got:
        by_file.setdefault(r.file_name, {})[r.line_no] = r.line
    assert [by_file["a.csv"][i + 1].lstrip("﻿") for i in range(len(lines))] == lines
    assert by_file["b.txt"] == {1: "one", 2: "two", 3: "three"}
