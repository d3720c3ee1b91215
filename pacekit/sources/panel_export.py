"""Legacy panel exports: headerless ``;``-separated text with a decimal comma.

Raw lines arrive as rows (file_name, line_no, line).  Parsing is a projection over those
rows with a declared target schema: nothing is inferred, unparseable values become NULL,
and lines whose key cannot be read are quarantined with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekit.sources.tables import PANEL_COLUMNS

NULL_TEXT = "NULL"
FIELD_COUNT = 10


def clean_line(line: Column) -> Column:
    """Drop one leading byte order mark and any trailing carriage returns."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r+$", "")


def text_field(c: Column) -> Column:
    """The literal NULL or an empty field is NULL; other text is kept as written."""
    return F.when((c == NULL_TEXT) | (c == ""), F.lit(None).cast("string")).otherwise(c)


def int_field(c: Column, type_name: str = "int") -> Column:
    return text_field(c).try_cast(type_name)


def decimal_field(c: Column) -> Column:
    """A number with either a comma or a point as radix mark."""
    return F.translate(text_field(c), ",", ".").try_cast("double")


def date_field(c: Column) -> Column:
    return F.try_to_date(text_field(c), "yyyy-MM-dd")


def split_lines(lines: DataFrame) -> DataFrame:
    """Clean each line and split it on ';', skipping empty lines."""
    return (
        lines.select("file_name", "line_no", clean_line(F.col("line")).alias("text"))
        .where(F.col("text") != "")
        .withColumn("f", F.split(F.col("text"), ";", -1))
        .withColumn("n_fields", F.size("f"))
    )


def typed_panel_fields(split: DataFrame) -> DataFrame:
    f = F.col("f")
    return split.select(
        "file_name",
        "line_no",
        "text",
        "n_fields",
        text_field(f[0]).alias("source"),
        date_field(f[1]).alias("day"),
        int_field(f[2]).alias("hour"),
        int_field(f[3]).alias("weekday"),
        int_field(f[4], "bigint").alias("day_total"),
        int_field(f[5], "bigint").alias("cum_count"),
        decimal_field(f[6]).alias("cum_share"),
        date_field(f[7]).alias("last_refresh_day"),
        int_field(f[8]).alias("days_since_refresh"),
        text_field(f[9]).alias("regime"),
    )


def _reject_reason() -> Column:
    return (
        F.when(F.col("n_fields") != FIELD_COUNT, F.lit("field_count"))
        .when(F.col("day").isNull(), F.lit("bad_day"))
        .when(F.col("hour").isNull(), F.lit("bad_hour"))
    )


def parse_panel_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse raw panel lines into (panel rows, rejected lines).

    One panel row per distinct (source, day, hour) among accepted lines; when several lines
    give the same key, the values of the first by (file_name, line_no) win.  ``min_by`` is an
    aggregate with a partial, map-side step, so a key repeated many times never gathers its
    copies in one place.
    """
    typed = typed_panel_fields(split_lines(lines)).withColumn("reason", _reject_reason())
    rejected = typed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "text", "reason")
    accepted = typed.where(F.col("reason").isNull())
    values = [c for c in PANEL_COLUMNS if c not in ("source", "day", "hour")]
    panel = (
        accepted.groupBy("source", "day", "hour")
        .agg(
            F.min_by(
                F.struct(*[F.col(c) for c in values]),
                F.struct(F.col("file_name"), F.col("line_no")),
            ).alias("v")
        )
        .select("source", "day", "hour", *[F.col(f"v.{c}").alias(c) for c in values])
    )
    return panel.select(*PANEL_COLUMNS), rejected


def format_panel_lines(panel: DataFrame) -> DataFrame:
    """One export line per panel row: ten fields, dates yyyy-MM-dd, decimal comma, NULL literal."""

    def txt(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit(NULL_TEXT))

    line = F.concat_ws(
        ";",
        txt(F.col("source")),
        txt(F.date_format("day", "yyyy-MM-dd")),
        txt(F.col("hour")),
        txt(F.col("weekday")),
        txt(F.col("day_total")),
        txt(F.col("cum_count")),
        txt(F.translate(F.col("cum_share").cast("string"), ".", ",")),
        txt(F.date_format("last_refresh_day", "yyyy-MM-dd")),
        txt(F.col("days_since_refresh")),
        txt(F.col("regime")),
    )
    return panel.select("source", "day", "hour", line.alias("line"))


def write_panel_csv(panel: DataFrame, path: str) -> DataFrame:
    """Write the panel as headerless ``;`` text files under ``path``; returns the lines."""
    lines = format_panel_lines(panel)
    (
        lines.repartition("source")
        .sortWithinPartitions("source", "day", "hour")
        .select("line")
        .write.mode("overwrite")
        .text(path)
    )
    return lines
