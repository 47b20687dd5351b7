"""Customs and production flows: the current flow table and the annual,
monthly and share reports built on it.

National statistics offices resubmit months with higher revision numbers;
``current_flows`` keeps the latest revision of each flow.  A flow's country
is its origin for production and exports and its destination for imports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FLOW_KEY = ["reporter", "direction", "month_key", "origin", "destination", "producer", "company", "kind", "hs_code"]
FLOW_COLUMNS = [
    "flow_id", "reporter", "direction", "month_key", "origin", "destination", "producer",
    "company", "kind", "hs_code", "volume_kt", "revision",
]


def product_group(kind) -> F.Column:
    """Plain bitumen grades are 'BN', polymer-modified binder 'PMB'; others null."""
    k = F.upper(F.trim(kind))
    return (
        F.when(k.startswith("BND") | k.startswith("BNS") | k.startswith("BNK"), F.lit("BN"))
        .when(k.startswith("PMB"), F.lit("PMB"))
    )


def latest_revision(flows: DataFrame, key=FLOW_KEY, keep=FLOW_COLUMNS) -> DataFrame:
    """One row per flow key (nulls equal): highest revision, then latest load,
    then largest flow id.  A grouped ``max`` over a struct, so it combines
    partially before the shuffle."""
    rest = [c for c in keep if c not in ("revision", "flow_id")]
    packed = F.struct("revision", "loaded_at", "flow_id", *rest)
    best = flows.groupBy(*[F.col(c).alias(f"_k_{c}") for c in key]).agg(F.max(packed).alias("_w"))
    return best.select(*[F.col("_w")[c].alias(c) for c in keep])


def conform_flows(flows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current flow table with normalised text, and rejects with a reason.

    hs_code keeps digits only; kind, origin, destination and reporter are
    trimmed and upper-cased; producer and company trimmed.  Rows without a
    volume or with a month outside 1..12 are rejected.  Mirrored flows
    reported by both countries are kept.
    """
    month = F.col("month_key") % 100
    reason = (
        F.when(F.col("volume_kt").isNull(), F.lit("missing volume_kt"))
        .when(~month.between(1, 12), F.lit("month outside 1..12"))
    )
    tagged = flows.withColumn("reject_reason", reason)
    rejects = tagged.where(F.col("reject_reason").isNotNull())
    conformed = tagged.where(F.col("reject_reason").isNull()).select(
        "flow_id",
        F.upper(F.trim("reporter")).alias("reporter"),
        "direction", "month_key",
        F.upper(F.trim("origin")).alias("origin"),
        F.upper(F.trim("destination")).alias("destination"),
        F.trim("producer").alias("producer"),
        F.trim("company").alias("company"),
        F.upper(F.trim("kind")).alias("kind"),
        F.regexp_replace("hs_code", "[^0-9]", "").alias("hs_code"),
        "volume_kt", "revision", "loaded_at",
    )
    return latest_revision(conformed), rejects


def scoped_flows(flows: DataFrame) -> DataFrame:
    """Latest revisions of bitumen flows with country, product group, year and month."""
    cur = latest_revision(flows)
    country = F.when(F.col("direction") == "import", F.col("destination")).otherwise(F.col("origin"))
    return cur.select(
        "direction", country.alias("country"), product_group("kind").alias("product_group"),
        (F.col("month_key") / 100).cast("int").alias("year"), (F.col("month_key") % 100).cast("int").alias("month"),
        "volume_kt", "origin", "destination", "producer",
    ).where(F.col("product_group").isNotNull())


def annual_volumes(scoped: DataFrame, year: int, month: int) -> DataFrame:
    """Per direction, country, group and year: full-year volume (months 1..M
    for the report year) and the report-period volume (months 1..M), with the
    year-on-year change of the period volume against exactly the year before.

    One conditional aggregation replaces two groupings and a join; the change
    is a range frame over the small annual result.
    """
    rows = scoped.where(F.col("year").between(year - 4, year))
    v, m, y = F.col("volume_kt"), F.col("month"), F.col("year")
    in_period = (m >= 1) & (m <= month)
    agg = rows.groupBy("direction", "country", "product_group", "year").agg(
        F.sum(F.when((y < year) | in_period, v)).alias("volume_year"),
        F.sum(F.when(in_period, v)).alias("volume_period"),
        F.count_if(in_period).alias("_period_rows"),
    )
    w = Window.partitionBy("direction", "country", "product_group").orderBy("year").rangeBetween(-1, -1)
    prev = F.first(F.struct(F.col("volume_period").alias("p"))).over(w)["p"]
    with_prev = agg.withColumn("_p", prev)
    yoy = F.when(
        F.col("_p").isNotNull() & (F.col("_p") != 0),
        (F.coalesce(F.col("volume_period"), F.lit(0.0)) - F.col("_p")) / F.col("_p"),
    )
    return with_prev.select(
        "direction", "country", "product_group", F.col("year").cast("int").alias("year"),
        "volume_year", "volume_period", yoy.alias("yoy_chg"),
    )


def monthly_pivot(scoped: DataFrame, years) -> DataFrame:
    """One row per month, one column per year."""
    years = list(years)
    rows = scoped.where(F.col("year").isin(years) & F.col("month").between(1, 12))
    wide = rows.groupBy("direction", "country", "product_group", "month").pivot("year", years).agg(F.sum("volume_kt"))
    return wide.select(
        "direction", "country", "product_group", F.col("month").cast("int").alias("month"),
        *[F.col(str(y)).cast("double").alias(f"y{y}") for y in years],
    )


def volume_shares(scoped: DataFrame, year: int, month: int) -> DataFrame:
    """Volume and share per member (producer, supplier origin or buyer
    destination) in the report period of this year and last, per product
    group and for both groups combined ('ALL')."""
    member = (
        F.when(F.col("direction") == "production", F.trim("producer"))
        .when(F.col("direction") == "import", F.col("origin"))
        .otherwise(F.col("destination"))
    )
    rows = scoped.where(F.col("year").isin(year - 1, year) & F.col("month").between(1, month)).select(
        "direction", "country", "product_group", member.alias("member"), "year", "volume_kt",
    )
    groups = F.explode(F.array(F.col("product_group"), F.lit("ALL"))).alias("product_group")
    rows = rows.select("direction", "country", groups, "member", "year", "volume_kt")
    v = F.col("volume_kt")
    agg = rows.groupBy("direction", "country", "product_group", "member").agg(
        F.coalesce(F.sum(F.when(F.col("year") == year - 1, v)), F.lit(0.0)).alias("vol_prev"),
        F.coalesce(F.sum(F.when(F.col("year") == year, v)), F.lit(0.0)).alias("vol_curr"),
        F.count(v).alias("_n"),
    ).where(F.col("_n") > 0)
    grp = Window.partitionBy("direction", "country", "product_group")
    tp, tc = F.sum("vol_prev").over(grp), F.sum("vol_curr").over(grp)
    out = agg.select(
        "direction", "country", "product_group", "member", "vol_prev", "vol_curr",
        F.when(tp != 0, F.col("vol_prev") / tp).alias("share_prev"),
        F.when(tc != 0, F.col("vol_curr") / tc).alias("share_curr"),
    )
    return out.withColumn("share_chg", F.col("share_curr") - F.col("share_prev"))


def supply_balance(annual: DataFrame) -> DataFrame:
    """Apparent consumption and self-sufficiency per country, group and year."""
    wide = annual.groupBy("country", "product_group", "year").agg(
        *[F.max(F.when(F.col("direction") == d, F.col("volume_year"))).alias(n)
          for d, n in (("production", "production"), ("import", "imports"), ("export", "exports"))],
        *[F.count_if(F.col("direction") == d).alias(f"_has_{n}")
          for d, n in (("production", "production"), ("import", "imports"), ("export", "exports"))],
    )
    consumption = (
        F.coalesce("production", F.lit(0.0)) + F.coalesce("imports", F.lit(0.0)) - F.coalesce("exports", F.lit(0.0))
    )
    return wide.select(
        "country", "product_group", "year", "production", "imports", "exports",
        consumption.alias("consumption"),
        F.when(F.col("production").isNotNull() & (consumption != 0), F.col("production") / consumption).alias("self_sufficiency"),
    )


def supplier_churn(scoped: DataFrame, year: int, month: int) -> DataFrame:
    """New, retained and lost import suppliers per country against last year,
    with the largest supplier of this year and its share."""
    rows = scoped.where(
        (F.col("direction") == "import") & F.col("year").isin(year - 1, year) & F.col("month").between(1, month)
    )
    per = rows.groupBy("country", "origin").agg(
        F.sum(F.when(F.col("year") == year - 1, F.col("volume_kt"))).alias("_prev"),
        F.sum(F.when(F.col("year") == year, F.col("volume_kt"))).alias("_curr"),
    )
    now, before = F.col("_curr") > 0, F.col("_prev") > 0
    top_key = F.when(now, F.struct((-F.col("_curr")).alias("neg"), F.col("origin").alias("origin"), F.col("_curr").alias("v")))
    agg = per.groupBy("country").agg(
        F.count_if(now & ~F.coalesce(before, F.lit(False))).alias("new_suppliers"),
        F.count_if(now & before).alias("retained_suppliers"),
        F.count_if(before & ~F.coalesce(now, F.lit(False))).alias("lost_suppliers"),
        F.min(top_key).alias("_top"),
        F.sum("_curr").alias("_total"),
        F.count_if(now | before).alias("_any"),
    ).where(F.col("_any") > 0)
    return agg.select(
        "country", "new_suppliers", "retained_suppliers", "lost_suppliers",
        F.col("_top")["origin"].alias("top_supplier"),
        F.when(F.col("_top").isNotNull() & (F.col("_total") != 0), F.col("_top")["v"] / F.col("_total")).alias("top_share"),
    )


MONTH_COLUMNS = [f"m{m:02d}" for m in range(1, 13)]


def unpivot_months(wide: DataFrame, ids, year_col: str = "year", month_cols=MONTH_COLUMNS,
                   value_name: str = "volume_kt") -> DataFrame:
    """A wide table with one column per calendar month (January first) as
    rows of (ids, year, month, value); blank months are dropped.

    Month columns may be stored as text with a decimal comma, as national
    workbooks often do; they are read as numbers first.
    """
    ids = [ids] if isinstance(ids, str) else list(ids)
    typed = wide.select(
        *ids, F.col(year_col).cast("int").alias("year"),
        *[_as_volume(F.col(c)).alias(f"{i + 1}") for i, c in enumerate(month_cols)],
    )
    long = typed.unpivot([*ids, "year"], [f"{i + 1}" for i in range(len(month_cols))], "month", value_name)
    return long.where(F.col(value_name).isNotNull()).select(
        *ids, "year", F.col("month").cast("int").alias("month"), value_name,
        (F.col("year") * 100 + F.col("month").cast("int")).alias("month_key"),
    )


def _as_volume(c) -> F.Column:
    text = F.replace(F.trim(c.cast("string")), F.lit(","), F.lit("."))
    return F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"), text.try_cast("double"))
