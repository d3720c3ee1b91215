"""Reviews of what the sources deliver and of whose agreements count, before a model is trained again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacekit import config as C
from pacekit.operators.calendar import active_sources, source_days
from pacekit.operators.filters import agent_texts, countable_agreements, filter_date_window, normalise_text, rule_matches
from pacekit.session import materialize
from pacekit.sources.tables import read_table


def feed_gaps(agreements: DataFrame, registry: DataFrame, cfg: C.PanelConfig = C.DEFAULT_PANEL) -> DataFrame:
    """Unbroken runs of working days on which an active source delivered no agreement of any kind.

    A source's days begin when it was taken on.  Weekends neither break nor lengthen a run.
    """
    since = registry.where(F.col("active")).groupBy("source").agg(F.min("onboarded_on").alias("_since"))
    days = source_days(registry, cfg.start, cfg.end, cfg.weekdays).join(since, "source").where("_since IS NULL OR day >= _since")
    delivered = filter_date_window(agreements, "issued_at", cfg.start, cfg.end).select("source", F.to_date("issued_at").alias("day"), F.lit(True).alias("_delivered"))
    in_order = Window.partitionBy("source").orderBy("day")
    place = F.row_number().over(in_order)
    marked = days.join(delivered.distinct(), ["source", "day"], "left").select(
        "source", "day", "_delivered", place.alias("_place"), F.max("day").over(Window.partitionBy("source")).alias("_end")
    )
    # in a run the day's place among all days and among silent ones grow together
    silent = marked.where("_delivered IS NULL").withColumn("_run", F.col("_place") - place)
    return silent.groupBy("source", "_run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").cast("int").alias("n_days"), (F.max("day") == F.max("_end")).alias("still_open")
    ).drop("_run")


def _common(lists: Column) -> Column:
    """What all lists in a list of lists have; NULL if there is none."""
    return F.reduce(lists, F.get(lists, F.lit(0)), F.array_intersect)


def _matches_of_agents(agents: DataFrame, rules: DataFrame) -> DataFrame:
    """Every different agents row with the active (``on``) and inactive (``off``) rules that match it."""
    active = F.coalesce("active", F.lit(False))
    ids = lambda chosen: F.array_sort(F.collect_set(F.when(chosen, F.col("rule_id"))))
    flags = rules.select("rule_id", "active").distinct()
    matched = rule_matches(agent_texts(agents), rules).join(flags, "rule_id").groupBy("field", "text").agg(ids(active).alias("on"), ids(~active).alias("off"))
    rows = agents.select("source", "agent_id", normalise_text(F.col("agent_name")).alias("name"), normalise_text(F.col("agent_login")).alias("login")).distinct()
    for field in ("name", "login"):
        of_field = matched.where(F.col("field") == field).select(F.col("text").alias(field), F.col("on").alias(f"{field}_on"), F.col("off").alias(f"{field}_off"))
        rows = rows.join(of_field, field, "left")
    none = F.array().cast("array<int>")
    either = lambda kind: F.array_sort(F.array_union(F.coalesce(f"name_{kind}", none), F.coalesce(f"login_{kind}", none)))
    return rows.select("source", "agent_id", (F.col("name").isNotNull() & F.col("login").isNotNull()).alias("complete"), either("on").alias("on"), either("off").alias("off"))


def exclusion_rule_impact(
    agreements: DataFrame, agents: DataFrame, rules: DataFrame, registry: DataFrame, cfg: C.PanelConfig = C.DEFAULT_PANEL
) -> DataFrame:
    """What each source would count if one exclusion rule were switched on or off and all else stayed.

    Agents are reduced to whether they count and which single rules would change that.  The
    agreements are read once and then only counted by these properties, so the work does not
    grow with the number of rules.
    """
    matches = materialize(_matches_of_agents(agents, rules), "agent_rule_matches")
    counts = F.col("complete") & (F.size("on") == 0)
    held_by_one = F.col("complete") & (F.size("on") == 1)
    roles = (
        matches.groupBy("source", "agent_id")
        .agg(F.bool_or(counts).alias("counts"), F.collect_set(F.when(counts, F.col("off"))).alias("_off"), F.collect_set(F.when(held_by_one, F.col("on"))).alias("_on"))
        .select("source", "agent_id", "counts", F.when(F.col("counts"), _common(F.col("_off"))).otherwise(F.array_sort(F.array_distinct(F.flatten("_on")))).alias("rules"))
        .where("counts OR size(rules) > 0")
    )
    # an agreement may have rows of several agents; one that counts is enough
    cells = (
        countable_agreements(agreements, cfg)
        .where(F.dayofweek("issued_at").isin(*cfg.weekdays))
        .join(roles, ["source", "agent_id"])
        .groupBy("source", F.to_date("issued_at").alias("day"), F.hour("issued_at").alias("hour"), "agreement_id")
        .agg(F.array_sort(F.collect_set(F.struct("counts", "rules"))).alias("roles"))
    )
    tally = materialize(cells.groupBy("source", "roles").agg(F.count("*").alias("n")), "agreements_by_role")
    counting = F.filter("roles", lambda r: r["counts"])
    counted = F.size(counting) > 0
    rules_of = lambda roles: F.transform(roles, lambda r: r["rules"])
    decisive = F.when(counted, _common(rules_of(counting))).otherwise(F.array_distinct(F.flatten(rules_of(F.col("roles")))))
    totals = tally.groupBy("source").agg(F.sum(F.when(counted, F.col("n"))).alias("_counted"))
    changes = tally.select("source", F.when(counted, -F.col("n")).otherwise(F.col("n")).alias("n"), F.explode(decisive).alias("rule_id"))
    changes = changes.groupBy("source", "rule_id").agg(F.sum("n").alias("_change"))
    matched = matches.select("source", "agent_id", F.explode(F.array_union("on", "off")).alias("rule_id"))
    matched = matched.groupBy("source", "rule_id").agg(F.count_distinct("agent_id").alias("_agents"))
    every_rule = F.explode(rules.agg(F.collect_set(F.struct("rule_id", "active"))).scalar())
    grid = active_sources(registry).select("source", every_rule.alias("rule")).select("source", "rule.*")
    rows = grid.join(totals, "source", "left").join(changes, ["source", "rule_id"], "left").join(matched, ["source", "rule_id"], "left")
    counted_now, change = F.coalesce("_counted", F.lit(0)), F.coalesce("_change", F.lit(0))
    return rows.select(
        "rule_id", "source", "active", F.coalesce("_agents", F.lit(0)).alias("matched_agents"), counted_now.alias("counted"), (counted_now + change).alias("switched"), change.alias("change")
    )


def feed_gaps_table(spark: SparkSession, root: str, cfg: C.PanelConfig = C.DEFAULT_PANEL) -> DataFrame:
    return feed_gaps(read_table(spark, root, "agreements"), read_table(spark, root, "source_registry"), cfg)


def exclusion_rule_impact_table(spark: SparkSession, root: str, cfg: C.PanelConfig = C.DEFAULT_PANEL) -> DataFrame:
    tables = (read_table(spark, root, name) for name in ("agreements", "agents", "exclusion_rules", "source_registry"))
    return exclusion_rule_impact(*tables, cfg)
