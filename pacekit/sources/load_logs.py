"""Load-log extracts in two layouts: timestamped (four fields) and dated (three fields)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekit.sources.panel_export import int_field, split_lines, text_field

# Timestamps of the four-field layout: yyyy-MM-dd HH:mm:ss.SSS, zone-less.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"


def parse_load_log_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse raw load-log lines into (typed rows, rejected lines with a reason).

    Every accepted line is one row; repeated lines stay repeated.
    """
    f = F.col("f")
    split = split_lines(lines)
    first = text_field(f[0])
    # Shape check, then a zone-less cast: impossible dates and times become NULL.
    ts = F.when(first.rlike(TIMESTAMP_PATTERN), first.try_cast("timestamp_ntz"))
    four = F.col("n_fields") == 4
    three = F.col("n_fields") == 3
    typed = split.select(
        "file_name",
        "line_no",
        "text",
        "n_fields",
        F.when(four, ts).alias("loaded_at"),
        F.when(four, F.to_date(ts)).when(three, F.try_to_date(first, "yyyy-MM-dd")).alias("load_day"),
        int_field(f[1], "bigint").alias("rows_loaded"),
        int_field(f[2], "bigint").alias("new_clients"),
        F.when(four, int_field(f[3], "int")).alias("loader_id"),
    )
    reason = (
        F.when(~(four | three), F.lit("field_count"))
        .when(four & F.col("loaded_at").isNull(), F.lit("bad_time"))
        .when(three & F.col("load_day").isNull(), F.lit("bad_day"))
    )
    typed = typed.withColumn("reason", reason)
    rejected = typed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "text", "reason")
    accepted = typed.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "loaded_at", "load_day", "rows_loaded", "new_clients", "loader_id"
    )
    return accepted, rejected
