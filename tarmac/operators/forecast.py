"""Monthly funnel forecast per segment under promotion scenarios.

The base year's monthly leads per segment (product, region, channel type,
German-speaking market or not) carry the seasonality; each segment's stage
rates over the base year are held.  A scenario multiplies leads by every
factor that matches the segment: the promoted product on paid channels,
the LatAm region on all channels, and the German market by channel type
(the site's German locale is removed).  Stage rates degrade for promoted
paid leads only, relative to their base rate.  Value is signed deals times
the base year's mean deal, changed by the scenario's product mix.

The base table is aggregated to segments and months before anything else,
so the scenario step works on a table bounded by the number of segments,
whatever the number of leads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Promotion scenarios: name; lead factors for the promoted product on paid
# channels and for LatAm; German-market lead factors for organic, direct and
# paid channels; relative degradation of lead-to-MQL, MQL-to-SAL and
# SAL-to-signed rates for promoted paid leads; change of the mean deal value.
SCENARIOS = [
    ("conservative", 1.15, 1.12, 0.50, 0.80, 0.95, 0.00, 0.00, 0.00, 0.000),
    ("base", 1.28, 1.15, 0.40, 0.70, 0.90, -0.05, -0.03, 0.00, 0.024),
    ("aggressive", 1.38, 1.20, 0.30, 0.60, 0.85, -0.10, -0.05, -0.02, 0.046),
]
_FIELDS = ["scenario", "promo", "latam", "de_organic", "de_direct", "de_paid", "deg_mql", "deg_sal", "deg_signed", "deal_chg"]

PAID_CHANNELS = ["paid search", "paid social", "display", "cross-network"]
SEGMENT = ["product", "region", "channel_type", "german"]
STAGES = ["leads", "mqls", "sals", "signed", "value"]


def channel_type(channel) -> F.Column:
    """paid, organic, direct (or no channel recorded) and other."""
    c = F.lower(F.trim(channel))
    return (
        F.when(c.isin(PAID_CHANNELS), F.lit("paid"))
        .when(c == "organic search", F.lit("organic"))
        .when(c.isNull() | (c == "direct"), F.lit("direct"))
        .otherwise(F.lit("other"))
    )


def monthly_segments(attributed: DataFrame, german_countries=("DE",)) -> DataFrame:
    """Stage counts and signed value per year, month and segment."""
    rows = attributed.select(
        F.year("created_at").alias("year"), F.month("created_at").alias("month"),
        "product", "region", channel_type(F.col("channel")).alias("channel_type"),
        F.coalesce(F.upper(F.trim("country")).isin(list(german_countries)), F.lit(False)).alias("german"),
        "is_mql", "is_sal", "is_signed", "signed_value",
    )
    return rows.groupBy("year", "month", *SEGMENT).agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if("is_mql").alias("mqls"),
        F.count_if("is_sal").alias("sals"),
        F.count_if("is_signed").alias("signed"),
        F.sum(F.col("signed_value").cast("double")).alias("value"),
    )


def scenario_forecast(attributed: DataFrame, forecast_year: int | None = None, promoted: str | None = None,
                      scenarios=SCENARIOS, latam: str = "LATAM", digits: int = 2) -> DataFrame:
    """Forecast per scenario, month and segment for ``forecast_year`` (by
    default the latest year with leads) from the year before, beside the
    actual counts of the forecast year where there are any."""
    monthly = monthly_segments(attributed)
    products = monthly.groupBy("year", "product").agg(*[F.sum(c).alias(c) for c in ("leads", "signed", "value")])
    years = {r["year"]: r for r in products.groupBy("year").agg(  # a row for each year
        F.min_by("product", F.struct(-F.col("leads"), "product")).alias("largest"), F.sum("signed").alias("signed"), F.sum("value").alias("value")
    ).collect() if r["year"] is not None}
    if forecast_year is None:
        forecast_year = max(years, default=None)
    base_year = None if forecast_year is None else forecast_year - 1
    base = monthly.where(F.col("year") == F.lit(base_year))
    totals = years.get(base_year)
    if promoted is None:
        promoted = totals["largest"] if totals else None
    mean_deal = totals["value"] / totals["signed"] if totals and totals["signed"] else None

    rates = base.groupBy(*SEGMENT).agg(
        F.try_divide(F.sum("mqls"), F.sum("leads")).alias("r_mql"),
        F.try_divide(F.sum("sals"), F.sum("mqls")).alias("r_sal"),
        F.try_divide(F.sum("signed"), F.sum("sals")).alias("r_signed"),
    )
    plan = base.select("month", *SEGMENT, F.col("leads").alias("base_leads")).join(rates, SEGMENT, "left")
    scen = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(_FIELDS, s)]) for s in scenarios])
    plan = plan.select("*", F.explode(scen).alias("s"))

    promo = (F.col("product") == F.lit(promoted)) & (F.col("channel_type") == "paid")
    factor = (
        F.when(promo, F.col("s.promo")).otherwise(F.lit(1.0))
        * F.when(F.upper(F.col("region")) == latam.upper(), F.col("s.latam")).otherwise(F.lit(1.0))
        * F.when(~F.col("german"), F.lit(1.0))
        .when(F.col("channel_type") == "organic", F.col("s.de_organic"))
        .when(F.col("channel_type") == "direct", F.col("s.de_direct"))
        .when(F.col("channel_type") == "paid", F.col("s.de_paid"))
        .otherwise(F.lit(1.0))
    )

    def degraded(rate, deg):
        return F.col(rate) * F.when(promo, 1 + F.col(deg)).otherwise(F.lit(1.0))

    leads = F.col("base_leads") * factor
    mqls = leads * degraded("r_mql", "s.deg_mql")
    sals = mqls * degraded("r_sal", "s.deg_sal")
    signed = sals * degraded("r_signed", "s.deg_signed")
    value = signed * F.lit(mean_deal).cast("double") * (1 + F.col("s.deal_chg"))
    forecast = plan.select(
        F.col("s.scenario").alias("scenario"), "month", *SEGMENT, "base_leads",
        leads.alias("leads"), mqls.alias("mqls"), sals.alias("sals"), signed.alias("signed"), value.alias("value"),
    )
    names = F.array(*[F.lit(s[0]) for s in scenarios])
    actual = monthly.where(F.col("year") == forecast_year).select(
        F.explode(names).alias("scenario"), "month", *SEGMENT, *[F.col(c).alias(f"actual_{c}") for c in STAGES]
    )
    out = forecast.join(actual, ["scenario", "month", *SEGMENT], "full")
    return out.select(
        "scenario", F.make_date(F.lit(forecast_year), F.col("month"), F.lit(1)).alias("month"), *SEGMENT,
        F.coalesce(F.col("base_leads"), F.lit(0)).alias("base_leads"),
        *[F.round(F.coalesce(F.col(c), F.lit(0.0)), digits).alias(f"{c}_forecast") for c in STAGES],
        *[F.coalesce(F.col(f"actual_{c}"), F.lit(0)).alias(f"actual_{c}") for c in STAGES],
        F.lit(promoted).alias("promoted_product"),
    )
