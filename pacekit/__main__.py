"""Run one job from the command line and store its result as Parquet.

    python -m pacekit JOB TABLE_FOLDER OUTPUT_FOLDER

TABLE_FOLDER holds one Parquet table per input (agreements.parquet, agents.parquet, ...).
The session takes its settings (master, spark.checkpoint.dir, ...) from spark-submit or the
environment; OUTPUT_FOLDER must not exist yet.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from pacekit.plans import band_model, close_model, features, live, loads, panel, projections

JOBS = {
    "build_panel": panel.build_panel_table,
    "build_sparse_panel": panel.build_sparse_panel_table,
    "replace_panel_days": panel.replace_panel_days_table,
    "export_panel_csv": panel.export_panel_csv_table,
    "filter_reconciliation": panel.filter_reconciliation_table,
    "classify_loads_by_new_clients": loads.classify_loads_by_new_clients_table,
    "parse_load_logs": loads.parse_load_logs_table,
    "parse_panel_exports": features.parse_panel_exports_table,
    "build_features": features.build_features_table,
    "data_quality_report": features.data_quality_report_table,
    "dataset_profile": features.dataset_profile_table,
    "regime_merge_study": projections.regime_merge_study,
    "weekday_key_study": projections.weekday_key_study,
    "train_band_model": band_model.train_band_model,
    "ablation_study": band_model.ablation_study_table,
    "blocked_knn_close_study": close_model.blocked_knn_close_study,
    "global_knn_close_study": close_model.global_knn_close_study,
    "short_window_study": close_model.short_window_study,
    "live_pace_report": live.live_pace_report_table,
    "live_projection": live.live_projection_table,
    "pace_payload": live.pace_payload_table,
}


def main(argv: list[str]) -> int:
    if len(argv) != 3 or argv[0] not in JOBS:
        print(__doc__.strip(), file=sys.stderr)
        print("jobs: " + ", ".join(sorted(JOBS)), file=sys.stderr)
        return 2
    job, root, out = argv
    spark = SparkSession.builder.appName(f"pacekit-{job}").getOrCreate()
    JOBS[job](spark, root).write.mode("errorifexists").parquet(out)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
