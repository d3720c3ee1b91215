"""Separate databases as one data set, and the order of the panel."""

from __future__ import annotations

from conftest import data_dir
from pacekit.plans import panel
from pacekit.sources.tables import separate_databases_table


def test_every_stored_row_comes_back_with_its_source(spark):
    root = data_dir("sf0.001")
    rows = separate_databases_table(spark, root)
    assert rows.columns == [
        "source", "table_name", "agreement_id", "issued_at", "agent_id", "status", "installment", "debtor_id", "amount", "ingested_at",
        "agent_name", "agent_login", "created_at", "load_id", "loaded_at", "loader_id", "rows_loaded", "new_clients",
    ]
    for source in ("east", "west"):
        for table in ("agreements", "agents", "loads"):
            stored = spark.read.parquet(f"{root}/{source}_{table}.parquet")
            own = rows.where(f"source = '{source}' AND table_name = '{table}'")
            assert own.count() == stored.count()
            assert own.select(stored.columns).exceptAll(stored).isEmpty()
            assert own.select([c for c in rows.columns[2:] if c not in stored.columns]).dropna(how="all").isEmpty()


def test_panel_order(spark):
    keys = [(r.source, r.day, r.hour) for r in panel.ordered_panel_table(spark, data_dir("sf0.001")).collect()]
    assert keys == sorted(keys) and len(keys) > 1000
