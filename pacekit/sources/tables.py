"""Raw input tables, read with declared schemas.

Every source database exposes the same tables; rows carry the name of the source they came
from.  Tables are read from Parquet by default; any Spark data source with the same columns
(JDBC, ORC, a catalog table) can be passed to :func:`scan_source_tables` instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AGREEMENTS = T.StructType(
    [
        T.StructField("agreement_id", T.LongType()),
        T.StructField("issued_at", T.TimestampNTZType()),
        T.StructField("agent_id", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("installment", T.IntegerType()),
        T.StructField("debtor_id", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("source", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

AGENTS = T.StructType(
    [
        T.StructField("agent_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("agent_name", T.StringType()),
        T.StructField("agent_login", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

LOADS = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("loader_id", T.IntegerType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("new_clients", T.LongType()),
    ]
)

SOURCE_REGISTRY = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("system_name", T.StringType()),
        T.StructField("onboarded_on", T.DateType()),
        T.StructField("active", T.BooleanType()),
    ]
)

EXCLUSION_RULES = T.StructType(
    [
        T.StructField("rule_id", T.IntegerType()),
        T.StructField("field", T.StringType()),
        T.StructField("match", T.StringType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("active", T.BooleanType()),
    ]
)

RAW_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# The hourly panel, in the column order of its text export.
PANEL_COLUMNS = (
    "source",
    "day",
    "hour",
    "weekday",
    "day_total",
    "cum_count",
    "cum_share",
    "last_refresh_day",
    "days_since_refresh",
    "regime",
)

PANEL_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("weekday", T.IntegerType()),
        T.StructField("day_total", T.LongType()),
        T.StructField("cum_count", T.LongType()),
        T.StructField("cum_share", T.DoubleType()),
        T.StructField("last_refresh_day", T.DateType()),
        T.StructField("days_since_refresh", T.IntegerType()),
        T.StructField("regime", T.StringType()),
    ]
)


PLANNED_LOADS = T.StructType(
    [
        T.StructField("plan_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("planned_at", T.TimestampNTZType()),
        T.StructField("loader_id", T.IntegerType()),
        T.StructField("new_clients", T.LongType()),
    ]
)


SCHEMAS: Mapping[str, T.StructType] = {
    "agreements": AGREEMENTS,
    "agents": AGENTS,
    "loads": LOADS,
    "planned_loads": PLANNED_LOADS,
    "source_registry": SOURCE_REGISTRY,
    "exclusion_rules": EXCLUSION_RULES,
    "panel_lines": RAW_LINES,
    "load_log_lines": RAW_LINES,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table stored as ``{root}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def scan_source_tables(
    spark: SparkSession,
    locations: Mapping[str, str],
    table: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read one table from several per-source locations and tag each row with its source.

    ``locations`` maps a source name to the path (or JDBC table) of that source's copy of
    ``table``.  The copies are read with the declared schema minus ``source`` and combined
    with ``unionByName``; the result has the same columns as the combined table.
    """
    schema = SCHEMAS[table]
    own = T.StructType([f for f in schema.fields if f.name != "source"])
    frames = []
    for source, location in sorted(locations.items()):
        reader = spark.read.format(fmt).options(**(options or {}))
        if fmt != "jdbc":
            reader = reader.schema(own)
            frame = reader.load(location)
        else:
            frame = reader.option("dbtable", location).load()
        frames.append(frame.withColumn("source", F.lit(source)).select(schema.fieldNames()))
    if not frames:
        raise ValueError("no source locations given")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def separate_databases_table(spark: SparkSession, root: str, databases: Sequence[str] = ("east", "west")) -> DataFrame:
    """Agreements, agents and loads of sources that keep databases of their own, as one data set.

    Every stored row comes back once, tagged with its source and table_name; columns that its
    table does not have are NULL.  Ids mean something only together with the source.
    """
    parts = []
    for table in ("agreements", "agents", "loads"):
        copies = {name: f"{root.rstrip('/')}/{name}_{table}.parquet" for name in databases}
        parts.append(scan_source_tables(spark, copies, table).withColumn("table_name", F.lit(table)))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    first = ["source", "table_name"]
    return rows.select(*first, *[c for c in rows.columns if c not in first])
