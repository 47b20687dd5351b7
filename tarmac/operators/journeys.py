"""Leads and the site visitors who became them.

``visitors`` names the visitor (``user_id``) of each lead.  Some visitors send
a large share of all events, so no step orders all events of one visitor: events
meet leads by visitor and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.asof import asof_backward
from tarmac.operators.experiments import DAY_MICROS, assignments
from tarmac.operators.funnel import DIMS, _dimension_rows
from tarmac.operators.quantiles import exact_quantiles, same_keys


def _days(start, end) -> F.Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(DAY_MICROS)


def stage_durations(attributed: DataFrame, leads: DataFrame, visitors: DataFrame, events: DataFrame, contracts: DataFrame) -> DataFrame:
    """``attributed`` with a row for each ``stage`` that a lead completed and the ``days`` it took.

    visit_to_lead starts at the visitor's first event, lead_to_mql and
    lead_to_signed at the lead; the last one counts whole days until the lead's
    brand first signs.  Stages that end before they start are left out.
    """
    first_visit = events.groupBy("user_id").agg(F.min("ts").alias("_visit")).join(visitors, "user_id").select("lead_id", "_visit")
    # At most one entry for each calendar day, however many contracts a brand signs.
    signed = contracts.groupBy("brand").agg(F.collect_set("signed_on").alias("_signed"))
    rows = attributed.join(leads.select("lead_id", "mql_at"), "lead_id").join(first_visit, "lead_id", "left").join(signed, "brand", "left")
    day = F.to_date("created_at")
    stages = {
        "visit_to_lead": _days(F.col("_visit"), F.col("created_at")),
        "lead_to_mql": _days(F.col("created_at"), F.col("mql_at")),
        "lead_to_signed": F.datediff(F.array_min(F.filter("_signed", lambda d: d >= day)), day).cast("double"),
    }
    taken = F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), d.alias("days")) for s, d in stages.items()]))
    return rows.select(*attributed.columns, taken.alias("_s")).select(*attributed.columns, "_s.stage", "_s.days").where(F.col("days") >= 0)


def sales_cycle(durations: DataFrame, dims=DIMS, within: int = 30) -> DataFrame:
    """Median, 90th percentile and share of at most ``within`` days for each stage, overall and per value of each dimension."""
    keys = ["dim", "dim_value", "stage"]
    rows = _dimension_rows(durations, dims)
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("leads"), F.avg((F.col("days") <= within).cast("int")).alias(f"share_{within}d"))
    middle = exact_quantiles(rows, keys, "days", {"median_days": 0.5, "p90_days": 0.9}, width=1 / 24)
    middle = middle.select(*[F.col(k).alias(f"_{k}") for k in keys], "median_days", "p90_days")
    return counts.join(middle, same_keys(counts, middle, keys)).select(*keys, "leads", "median_days", "p90_days", f"share_{within}d")


def _lead_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_name") == "generate_lead")


def event_owners(leads: DataFrame, visitors: DataFrame, events: DataFrame) -> DataFrame:
    """The lead that each moment's lead events of a visitor belong to: ``user_id, ts, lead_id, events``.

    It is the visitor's lead created nearest to them, at most a day away; of
    two as near, the earlier one, then the one with the smaller id.
    """
    moments = _lead_events(events).groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("events")).withColumn("_day", F.to_date("ts"))
    day = F.to_date("created_at")
    near = leads.join(visitors, "lead_id").select(
        "user_id", "lead_id", "created_at", F.explode(F.array(F.date_sub(day, 1), day, F.date_add(day, 1))).alias("_day")
    )
    away = F.abs(F.unix_micros("ts") - F.unix_micros("created_at"))
    pairs = moments.join(near, ["user_id", "_day"]).where(away <= DAY_MICROS)
    return pairs.groupBy("user_id", "ts").agg(
        F.min(F.struct(away.alias("away"), "created_at", "lead_id"))["lead_id"].alias("lead_id"), F.max("events").alias("events")
    )


def conversion_history(leads: DataFrame, visitors: DataFrame, owners: DataFrame) -> DataFrame:
    """Every lead with its source and how often site analytics counted it.

    Repeated events count each time, because tags that fire twice are among the faults looked for.
    """
    tracked = owners.groupBy("lead_id").agg(F.sum("events").alias("_n"))
    rows = leads.join(visitors.select("lead_id", F.lit(True).alias("_known")), "lead_id", "left").join(tracked, "lead_id", "left")
    n = F.coalesce("_n", F.lit(0)).cast("long")
    status = F.when(F.col("_known").isNull(), "no_visitor").when(n == 0, "missing").when(n == 1, "counted").otherwise("repeated")
    return rows.select("lead_id", "site", "created_at", "channel", n.alias("tracked"), status.alias("status"))


def ownerless_events(events: DataFrame, owners: DataFrame) -> DataFrame:
    """Lead events that belong to no lead."""
    return _lead_events(events).join(owners.select("user_id", "ts"), ["user_id", "ts"], "left_anti").select(*events.columns)


def daily_conversions(history: DataFrame) -> DataFrame:
    """Conversions per site and day as the leads have them, beside those that were tracked."""
    return history.groupBy("site", F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("conversions"), F.sum("tracked").alias("tracked"))


def mql_events(leads: DataFrame, visitors: DataFrame, events: DataFrame, experiment_days: int = 30) -> DataFrame:
    """Each lead's marketing qualification as an event of the visitor who became that lead.

    Source and medium are those of the visitor's last event up to the lead's
    creation.  The last day that has an event by then holds it, so only
    that day's events are looked through.  ``experiments`` names the variants
    assigned in the ``experiment_days`` before the qualification.
    """
    mqls = leads.where(F.col("mql_at").isNotNull()).join(visitors, "lead_id").select(
        "lead_id", "user_id", "product", "mql_at", "created_at", F.unix_micros("created_at").alias("_created")
    )
    day = F.to_date("ts")
    days = events.groupBy("user_id", day.alias("_day")).agg(F.unix_micros(F.min("ts")).alias("_first"))
    days = days.join(mqls.select("user_id").distinct(), "user_id", "left_semi")
    dated = asof_backward(mqls, days, ["user_id"], "_created", "_first", ["_day"]).select("lead_id", "user_id", "created_at", F.col("match._day").alias("_day"))
    seen = dated.join(events.select("user_id", day.alias("_day"), "ts", "source", "medium"), ["user_id", "_day"]).where(F.col("ts") <= F.col("created_at"))
    last = seen.groupBy("lead_id").agg(F.min(F.struct((-F.unix_micros("ts")).alias("_t"), "source", "medium")).alias("_last"))

    drawn = assignments(events).select("user_id", "assigned_at", F.concat_ws("=", "experiment_id", "variant").alias("_drawn"))
    since = F.col("mql_at") - F.make_dt_interval(F.lit(experiment_days))
    tests = mqls.select("lead_id", "user_id", "mql_at").join(drawn, "user_id").where(F.col("assigned_at").between(since, F.col("mql_at")))
    tests = tests.groupBy("lead_id").agg(F.sort_array(F.collect_list("_drawn")).alias("_tests"))  # at most one for each experiment
    return mqls.join(last, "lead_id", "left").join(tests, "lead_id", "left").select(
        "lead_id", "user_id", F.lit("mql_created").alias("event_name"), F.col("mql_at").alias("ts"), "product",
        "_last.source", "_last.medium", F.coalesce("_tests", F.array().cast("array<string>")).alias("experiments"),
    )
