"""B2B funnel: brand attribution, stage conversion, unit economics and the
CRM roll-ups.

A lead may name several brands of sales-accepted opportunities, and many
leads share a brand.  ``priority_attribution`` credits each lead with the
first of its brands that signed (else its first brand), so a signed deal is
never lost behind an unsigned brand listed before it.  The contract table is
aggregated to one row per brand before it meets the leads, so no lead row is
multiplied by a brand's contracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALUE_TYPE = "decimal(28,2)"
DIMS = ["channel", "product", "region"]
# Lead sources grouped as the CRM dashboard shows them.
SOURCE_CHANNELS = {
    "paid": ["Paid Search", "Cross-network", "Paid Social", "Display"],
    "organic": ["Organic Search", "Direct", "Referral"],
    "call": ["call"],
}
SOURCES = ["paid", "organic", "call", "other"]


def signed_brands(contracts: DataFrame) -> DataFrame:
    """One row per signed brand with its total deal value."""
    return contracts.groupBy("brand").agg(
        F.sum("deal_value").cast(VALUE_TYPE).alias("brand_value")
    ).withColumn("_signed", F.lit(True))


def priority_attribution(leads: DataFrame, contracts: DataFrame) -> DataFrame:
    """One row per lead: attributed brand, stage flags and the signed value it carries."""
    brands = signed_brands(contracts)
    lead_cols = ["created_at", "channel", "product", "region", "country", "mql_at", "sal_brands"]
    exploded = leads.select("lead_id", *lead_cols, F.posexplode_outer("sal_brands").alias("_pos", "_brand"))
    joined = exploded.join(brands, exploded["_brand"] == brands["brand"], "left")
    cand = F.struct(F.col("_pos"), F.col("_brand").alias("b"), F.col("brand_value").alias("v"))
    per_lead = joined.groupBy("lead_id").agg(
        *[F.any_value(c).alias(c) for c in lead_cols],
        F.min(F.when(F.col("_signed") & F.col("_brand").isNotNull(), cand)).alias("_s"),
        F.min(F.when(F.col("_brand").isNotNull(), cand)).alias("_f"),
    )
    chosen = F.coalesce(F.col("_s"), F.col("_f"))
    signed = F.col("_s").isNotNull()
    return per_lead.select(
        "lead_id", "created_at", "channel", "product", "region", "country",
        chosen["b"].alias("brand"),
        F.col("mql_at").isNotNull().alias("is_mql"),
        F.coalesce(F.size("sal_brands") > 0, F.lit(False)).alias("is_sal"),
        signed.alias("is_signed"),
        F.when(signed, F.col("_s")["v"]).cast(VALUE_TYPE).alias("signed_value"),
    )


def _dimension_rows(df: DataFrame, dims=DIMS) -> DataFrame:
    """Each row once per breakdown: ('all', null) and (dim, value) for each dim."""
    pairs = [F.struct(F.lit("all").alias("dim"), F.lit(None).cast("string").alias("dim_value"))]
    pairs += [F.struct(F.lit(d).alias("dim"), F.col(d).cast("string").alias("dim_value")) for d in dims]
    return df.withColumn("_d", F.explode(F.array(*pairs))).select("*", "_d.dim", "_d.dim_value").drop("_d")


def _rate(num, den):
    return F.when(den != 0, num / den)


def funnel_conversion(attributed: DataFrame, dims=DIMS) -> DataFrame:
    """Lead, MQL, SAL and signed counts with stage rates and deal value, overall
    and per value of each dimension."""
    rows = _dimension_rows(attributed, dims)
    agg = rows.groupBy("dim", "dim_value").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if("is_mql").alias("mqls"),
        F.count_if("is_sal").alias("sals"),
        F.count_if("is_signed").alias("signed"),
        F.coalesce(F.sum("signed_value"), F.lit(0).cast(VALUE_TYPE)).cast(VALUE_TYPE).alias("total_value"),
    )
    return agg.select(
        "dim", "dim_value", "leads", "mqls", "sals", "signed",
        _rate(F.col("mqls"), F.col("leads")).alias("mql_rate"),
        _rate(F.col("sals"), F.col("mqls")).alias("sal_rate"),
        _rate(F.col("signed"), F.col("sals")).alias("signed_rate"),
        "total_value",
        _rate(F.col("total_value").cast("double"), F.col("signed")).alias("mean_value"),
    )


def unit_economics(attributed: DataFrame, ad_stats: DataFrame, dims=DIMS) -> DataFrame:
    """ROAS, cost per lead and per signed deal, and shares of spend and value.

    Spend and leads are aggregated per breakdown on their own side first and
    joined afterwards (null-safe on the value), so nothing is counted twice.
    """
    spend = _dimension_rows(ad_stats.select("cost", *dims), dims).groupBy("dim", "dim_value").agg(
        F.sum("cost").alias("_spend")
    )
    leads = _dimension_rows(attributed, dims).groupBy("dim", "dim_value").agg(
        F.count(F.lit(1)).alias("_leads"),
        F.count_if("is_signed").alias("_signed"),
        F.sum(F.col("signed_value").cast("double")).alias("_value"),
    )
    cond = (spend["dim"] == leads["dim"]) & spend["dim_value"].eqNullSafe(leads["dim_value"])
    j = spend.join(leads, cond, "full_outer").select(
        F.coalesce(spend["dim"], leads["dim"]).alias("dim"),
        F.when(spend["dim"].isNotNull(), spend["dim_value"]).otherwise(leads["dim_value"]).alias("dim_value"),
        F.coalesce("_spend", F.lit(0.0)).alias("spend"),
        F.coalesce("_leads", F.lit(0)).cast("long").alias("leads"),
        F.coalesce("_signed", F.lit(0)).cast("long").alias("signed"),
        F.coalesce("_value", F.lit(0.0)).alias("value"),
    )
    total_spend = spend.where(F.col("dim") == "all").select(F.sum("_spend")).scalar()
    total_value = leads.where(F.col("dim") == "all").select(F.sum("_value")).scalar()
    s, v = F.col("spend"), F.col("value")
    return j.select(
        "dim", "dim_value", "spend", "leads", "signed", "value",
        _rate(v, s).alias("roas"),
        F.when(F.col("leads") != 0, s / F.col("leads")).alias("cost_per_lead"),
        F.when(F.col("signed") != 0, s / F.col("signed")).alias("cost_per_signed"),
        _rate(s, total_spend).alias("spend_share"),
        _rate(v, total_value).alias("value_share"),
    )


def seasonality(attributed: DataFrame) -> DataFrame:
    """Monthly funnel over a full calendar from the first to the last lead month."""
    monthly = attributed.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("_leads"),
        F.count_if("is_mql").alias("_mqls"),
        F.count_if("is_signed").alias("_signed"),
    )
    bounds = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    full = calendar.join(monthly, "month", "left").select(
        "month",
        F.coalesce("_leads", F.lit(0)).cast("long").alias("leads"),
        F.coalesce("_mqls", F.lit(0)).cast("long").alias("mqls"),
        F.coalesce("_signed", F.lit(0)).cast("long").alias("signed"),
    )
    years = full.groupBy(F.year("month").alias("_y")).agg(
        F.sum("leads").alias("_yl"), F.sum("signed").alias("_ys")
    )
    prev = full.select(F.add_months("month", 1).alias("month"), F.col("leads").alias("_pl"))
    j = full.join(years, F.year(full["month"]) == years["_y"], "left").join(prev, "month", "left")
    signed_rate = _rate(F.col("signed"), F.col("leads"))
    year_rate = _rate(F.col("_ys"), F.col("_yl"))
    return j.select(
        "month", "leads", "mqls", "signed",
        _rate(F.col("leads"), F.col("_yl")).alias("year_share"),
        F.when(F.col("_pl") != 0, F.col("leads") / F.col("_pl") - 1).alias("mom_chg"),
        signed_rate.alias("signed_rate"),
        F.when(year_rate != 0, signed_rate / year_rate).alias("rate_index"),
    )


def attribution_audit(leads: DataFrame, contracts: DataFrame, attributed: DataFrame) -> DataFrame:
    """One-row audit: multi-brand leads, signed brands, and signed count and
    value under first-brand against priority attribution."""
    brands = signed_brands(contracts)
    first = leads.select(F.get("sal_brands", 0).alias("brand"), "sal_brands")
    first = first.join(brands, "brand", "left")
    lead_side = first.agg(
        F.count_if(F.size(F.array_distinct("sal_brands")) >= 2).alias("multi_brand_leads"),
        F.count_if(F.col("_signed")).alias("signed_leads_first"),
        F.coalesce(F.sum("brand_value"), F.lit(0)).cast(VALUE_TYPE).alias("value_first"),
    )
    prio = attributed.agg(
        F.count_if("is_signed").alias("signed_leads_priority"),
        F.coalesce(F.sum("signed_value"), F.lit(0)).cast(VALUE_TYPE).alias("value_priority"),
    )
    contract_side = contracts.agg(
        F.countDistinct("brand").alias("signed_brands"),
        F.coalesce(F.sum("deal_value"), F.lit(0)).cast(VALUE_TYPE).alias("value_by_brand"),
    )
    return lead_side.select(
        "multi_brand_leads",
        contract_side.select("signed_brands").scalar().alias("signed_brands"),
        "signed_leads_first",
        prio.select("signed_leads_priority").scalar().alias("signed_leads_priority"),
        "value_first",
        prio.select("value_priority").scalar().alias("value_priority"),
        contract_side.select("value_by_brand").scalar().alias("value_by_brand"),
    )


def crm_funnel(leads: DataFrame) -> DataFrame:
    """Three-stage CRM funnel per site, each stage as a share of all leads."""
    status = F.lower(F.trim("status"))
    agg = leads.groupBy("site").agg(
        F.count(F.lit(1)).alias("_all"),
        F.count_if(status.isin("in_progress", "won")).alias("_active"),
        F.count_if(status == "won").alias("_won"),
    )
    stages = F.array(
        F.struct(F.lit(1).alias("stage"), F.lit("leads").alias("stage_name"), F.col("_all").alias("count")),
        F.struct(F.lit(2).alias("stage"), F.lit("in_progress_or_won").alias("stage_name"), F.col("_active").alias("count")),
        F.struct(F.lit(3).alias("stage"), F.lit("won").alias("stage_name"), F.col("_won").alias("count")),
    )
    return agg.select("site", "_all", F.explode(stages).alias("s")).select(
        "site", F.col("s.stage").alias("stage"), F.col("s.stage_name").alias("stage_name"),
        F.col("s.count").alias("count"), (F.col("s.count") / F.col("_all")).alias("share"),
    )


def lead_source(channel) -> F.Column:
    expr = None
    for source, channels in SOURCE_CHANNELS.items():
        cond = channel.isin(channels)
        expr = F.when(cond, F.lit(source)) if expr is None else expr.when(cond, F.lit(source))
    return expr.otherwise(F.lit("other"))


def source_mix(leads: DataFrame) -> DataFrame:
    """Share of leads and of won leads per site across the four sources."""
    src = lead_source(F.col("channel"))
    won = F.lower(F.trim("status")) == "won"
    aggs = []
    for s in SOURCES:
        aggs += [F.count_if(src == s).alias(f"_l_{s}"), F.count_if((src == s) & won).alias(f"_w_{s}")]
    agg = leads.groupBy("site").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(s).alias("source"), F.col(f"_l_{s}").alias("leads"), F.col(f"_w_{s}").alias("won")) for s in SOURCES])
    total_l = sum((F.col(f"_l_{s}") for s in SOURCES), F.lit(0))
    total_w = sum((F.col(f"_w_{s}") for s in SOURCES), F.lit(0))
    out = agg.select("site", total_l.alias("_tl"), total_w.alias("_tw"), F.explode(rows).alias("r"))
    return out.select(
        "site", F.col("r.source").alias("source"), F.col("r.leads").alias("leads"),
        _rate(F.col("r.leads"), F.col("_tl")).alias("lead_share"),
        F.col("r.won").alias("won"),
        _rate(F.col("r.won"), F.col("_tw")).alias("won_share"),
    )


def channel_rollup(ad_stats: DataFrame) -> DataFrame:
    """Clicks and conversions per account and channel, cross-network traffic
    merged into paid search, ranked by clicks within the account."""
    channel = F.when(F.col("channel") == "Cross-network", F.lit("Paid Search")).otherwise(F.col("channel"))
    agg = ad_stats.groupBy("account_id", channel.alias("channel")).agg(
        F.sum("clicks").cast("long").alias("sessions"), F.sum("conversions").alias("conversions")
    )
    w = Window.partitionBy("account_id").orderBy(F.col("sessions").desc(), F.col("channel").asc())
    return agg.withColumn("rank", F.row_number().over(w))
