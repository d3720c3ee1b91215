"""Jobs that replace stored output give the same result when a scheduler runs them again."""

from __future__ import annotations

from conftest import data_dir

from pacekit import config as C
from pacekit.plans import panel
from pacekit.session import materialize, run_folder
from pacekit.sources.panel_export import write_panel_csv


def test_rerun_replaces_instead_of_adding(spark):
    job = C.DEFAULT_JOB
    rows = materialize(panel.panel_from_tables(spark, data_dir("sf0.001"), job.panel), "panel")
    stored, export = run_folder(spark, "stored_panel"), run_folder(spark, "panel_export")
    panel.write_panel(rows, stored)
    want = sorted(map(tuple, rows.select(*panel.PANEL_COLUMNS).collect()), key=str)
    window = rows.where(rows.day >= job.replace_start)
    for _ in range(2):
        panel.replace_days(window, stored)
        write_panel_csv(rows, export)
        assert sorted(map(tuple, panel.read_panel(spark, stored).collect()), key=str) == want
        assert spark.read.text(export).count() == len(want)
