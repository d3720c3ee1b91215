"""Row filters of the extraction: time window, valid agreements, working hours, agents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekit import config as C
from pacekit.functions.columns import operating_time, ts_literal


def filter_date_window(df: DataFrame, ts: str, start: dt.date, end: dt.date | None = None) -> DataFrame:
    """``start <= ts < end + 1 day`` on the raw column, so the range reaches the Parquet scan."""
    cond = F.col(ts) >= ts_literal(dt.datetime.combine(start, dt.time()))
    if end is not None:
        cond = cond & (F.col(ts) < ts_literal(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())))
    return df.where(cond)


def filter_valid_agreements(
    df: DataFrame, statuses: tuple = C.VALID_STATUSES, installment: int = C.AGREEMENT_INSTALLMENT
) -> DataFrame:
    """Closed agreements only; NULL status or installment never passes."""
    return df.where(F.col("status").isin(*statuses) & (F.col("installment") == installment))


def filter_business_hours(
    df: DataFrame, ts: str, first: int = C.FIRST_HOUR, last: int = C.LAST_HOUR
) -> DataFrame:
    """Keeps first:00:00 through last:59:59."""
    return df.where(F.hour(F.col(ts)).between(first, last))


def normalise_text(c: Column) -> Column:
    """Upper case with leading and trailing white space removed."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def agent_texts(agents: DataFrame) -> DataFrame:
    """Distinct (field, text) pairs of agent names and logins, normalised; NULL texts are left out."""
    return (
        agents.select(
            F.explode(
                F.array(
                    F.struct(F.lit("name").alias("field"), normalise_text(F.col("agent_name")).alias("text")),
                    F.struct(F.lit("login").alias("field"), normalise_text(F.col("agent_login")).alias("text")),
                )
            ).alias("t")
        )
        .select("t.field", "t.text")
        .where(F.col("text").isNotNull())
        .distinct()
    )


def rule_matches(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct (field, text, rule_id): every text with each rule that matches it, active or not.

    ``equals`` rules are an equi-join on the whole text.  ``prefix`` rules are an equi-join
    on the text's beginnings of the lengths that such rules have, so no rule is ever compared
    with every agent.
    """
    equals = rules.where(F.col("match") == "equals").select("rule_id", "field", F.col("pattern").alias("text"))
    prefixes = rules.where(F.col("match") == "prefix").select("rule_id", "field", F.col("pattern").alias("prefix"))
    by_equals = texts.join(equals, ["field", "text"]).select("field", "text", "rule_id")
    lengths = prefixes.agg(F.collect_set(F.length("prefix"))).scalar()
    by_prefix = (
        texts.withColumn("n", F.explode(lengths))
        .withColumn("prefix", F.substring("text", 1, F.col("n")))
        .join(prefixes, ["field", "prefix"])
        .select("field", "text", "rule_id")
    )
    return by_equals.unionByName(by_prefix).distinct()


def excluded_texts(agents: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct (field, text) pairs of agent names and logins that an active rule matches."""
    return rule_matches(agent_texts(agents), rules.where(F.col("active"))).select("field", "text").distinct()


def kept_agent_rows(agents: DataFrame, rules: DataFrame) -> DataFrame:
    """Agents rows that are people: name and login present and matched by no active rule."""
    hits = excluded_texts(agents, rules)
    names = hits.where(F.col("field") == "name").select(F.col("text").alias("_name"))
    logins = hits.where(F.col("field") == "login").select(F.col("text").alias("_login"))
    rows = (
        agents.withColumn("_name", normalise_text(F.col("agent_name")))
        .withColumn("_login", normalise_text(F.col("agent_login")))
        .where(F.col("_name").isNotNull() & F.col("_login").isNotNull())
    )
    rows = rows.join(names, "_name", "left_anti").join(logins, "_login", "left_anti")
    return rows.drop("_name", "_login")


def filter_excluded_agents(agents: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per (source, agent_id) with at least one kept agents row, and how many."""
    return (
        kept_agent_rows(agents, rules)
        .groupBy("source", "agent_id")
        .agg(F.count(F.lit(1)).alias("kept_rows"))
    )


def kept_agent_keys(agents: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct (source, agent_id) keys that pass the exclusion rules."""
    return kept_agent_rows(agents, rules).select("source", "agent_id").distinct()


def countable_agreements(agreements: DataFrame, cfg: C.PanelConfig = C.DEFAULT_PANEL, window: bool = True) -> DataFrame:
    """Agreement rows that count if their agent does: valid, in the window, in working hours."""
    rows = agreements
    if window:
        rows = filter_date_window(rows, "issued_at", cfg.start, cfg.end)
    rows = filter_valid_agreements(rows, cfg.statuses, cfg.installment)
    rows = filter_business_hours(rows, "issued_at", cfg.first_hour, cfg.last_hour)
    return rows.where(F.col("agent_id").isNotNull())


def counted_agreements(
    agreements: DataFrame,
    agents: DataFrame,
    rules: DataFrame,
    cfg: C.PanelConfig = C.DEFAULT_PANEL,
    window: bool = True,
) -> DataFrame:
    """Agreement rows that count: valid, in the window, in working hours, by a kept agent.

    The agent test is a semi-join on (source, agent_id): agent ids are local to each source
    database, and one kept agents row is enough.  Runtime statistics let AQE broadcast the
    kept keys when they are small and fall back to a shuffle join when they are not.
    """
    rows = countable_agreements(agreements, cfg, window)
    return rows.join(kept_agent_keys(agents, rules), ["source", "agent_id"], "left_semi")


def flag_operating_time(agreements: DataFrame, start: float = 8.0, stop: float = 19.5) -> DataFrame:
    """Every agreements row with whether it was issued Monday-Friday in [start, stop) hours."""
    return agreements.select(
        "agreement_id",
        "installment",
        "issued_at",
        operating_time(F.col("issued_at"), start, stop).alias("operating"),
    )
