"""Report text as data: figures written in report sections, checks against
official figures, repeated phrasing, style rules and presentation columns.

Report sections are rows of (doc_id, series, as_of, section, body).  Text
jobs explode words or matches per document, so their work grows with the
text and is spread over documents; nothing is gathered per series.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import squish
from tarmac.functions.display import date_range_text, number_text, percent_text, scaled_text

REPORT = ["series", "as_of"]
# Figures in report text: price in tenge per tonne, rouble-dollar rate,
# volume in thousand tonnes and percent, in this order of preference.
CLAIM_PATTERN = (
    r"[0-9]+(?: [0-9]{3})* tenge/t"
    r"|[0-9]+(?:\.[0-9]+)? rub/usd"
    r"|[0-9]+(?: [0-9]{3})* thousand tonnes"
    r"|[+-]?[0-9]+(?:\.[0-9]+)?%"
)
WORD_PATTERN = r"[\p{L}\p{N}]+"
# Phrases the house style does not allow.
BANNED_PHRASES = ["unprecedented", "skyrocketed", "it should be noted"]
LEGAL_FORMS = ["LLP", "JSC", "OOO", "AO", "PAO", "OAO", "TOO", "JV", "LLC"]


def extract_claims(sections: DataFrame) -> DataFrame:
    """One row per price, rate, volume or percent figure in the text, in order."""
    matches = F.regexp_extract_all("body", F.lit(CLAIM_PATTERN), 0)
    rows = sections.select("doc_id", *REPORT, "section", F.posexplode(matches).alias("_p", "raw"))
    raw = F.col("raw")
    number = F.regexp_extract(raw, r"^[+-]?[0-9][0-9 .]*[0-9]|^[+-]?[0-9]", 0)
    digits = F.regexp_replace(number, " ", "").cast("double")
    unit = (
        F.when(raw.endswith(" tenge/t"), "tenge/t").when(raw.endswith(" rub/usd"), "rub/usd")
        .when(raw.endswith(" thousand tonnes"), "t").otherwise("%")
    )
    value = F.when(unit == "t", digits * 1000).otherwise(digits)
    return rows.select(
        "doc_id", (F.col("_p") + 1).cast("int").alias("pos"), *REPORT, "section", unit.alias("unit"),
        value.alias("value"), "raw",
    )


def verify_claims(claims: DataFrame, daily_fx: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Check rouble-dollar figures against the official rate on the report
    date; other units are left unchecked."""
    usd = daily_fx.where(F.col("char_code") == "USD").select(
        F.col("rate_day").alias("as_of"), F.col("rub_per_unit").alias("_usd"), F.lit("rub/usd").alias("unit")
    )
    j = claims.join(usd, ["as_of", "unit"], "left")
    checked = (F.col("unit") == "rub/usd") & F.col("_usd").isNotNull() & (F.col("_usd") != 0)
    rel = F.when(checked, F.abs(F.col("value") - F.col("_usd")) / F.col("_usd"))
    verdict = F.when(~checked, "unchecked").when(rel <= tolerance, "holds").otherwise("fails")
    return j.select("doc_id", "pos", "unit", "value", F.when(F.col("unit") == "rub/usd", F.col("_usd")).alias("fact"),
                    rel.alias("rel_error"), verdict.alias("verdict"))


def _words(body):
    return F.regexp_extract_all(F.lower(body), F.lit(WORD_PATTERN), 0)


def _ngrams(words, n: int):
    size = F.size(words)
    return F.when(size >= n, F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))).otherwise(
        F.array().cast("array<string>")
    )


def report_pairs(sections: DataFrame) -> DataFrame:
    """Each report with its series' previous report date."""
    reports = sections.select(*REPORT).distinct()
    return reports.withColumn("prev_as_of", F.lag("as_of").over(Window.partitionBy("series").orderBy("as_of")))


def repeated_phrases(sections: DataFrame, n: int = 5) -> DataFrame:
    """Word n-grams of a report that also occur in the same series' previous report.

    Each n-gram is put beside the last report before that used it, and stays
    where that is the previous one.  So only the list of reports may be
    broadcast, never the n-grams: Spark takes an exploded text for no larger
    than the text, and they would fill the driver."""
    words = sections.select(*REPORT, _words(F.col("body")).alias("words"))  # found once, not again for each n-gram
    found = words.select(*REPORT, F.explode(_ngrams(F.col("words"), n)).alias("gram"))
    # One shuffle serves both the count and the look back.
    grams = found.repartition("series", "gram").groupBy(*REPORT, "gram").agg(F.count(F.lit(1)).alias("uses"))
    last_use = F.lag("as_of").over(Window.partitionBy("series", "gram").orderBy("as_of"))
    used_before = grams.withColumn("prev_as_of", last_use)
    return used_before.join(report_pairs(sections), [*REPORT, "prev_as_of"], "left_semi").select(*REPORT, "gram", "uses")


def style_violations(sections: DataFrame, banned=BANNED_PHRASES, overuse: int = 2, min_sentences: int = 2,
                     max_sentences: int = 12) -> DataFrame:
    """Banned phrases, word bigrams used more than ``overuse`` times, and
    sentence counts out of bounds, per section document."""
    low = F.lower("body")
    banned_rows = sections.select("doc_id", F.explode(F.array(*[
        F.struct(F.lit(p).alias("detail"), ((F.length(low) - F.length(F.replace(low, F.lit(p), F.lit("")))) / len(p)).cast("long").alias("occurrences"))
        for p in banned
    ])).alias("b")).select("doc_id", F.lit("banned").alias("rule"), "b.detail", "b.occurrences").where(F.col("occurrences") > 0)
    bigrams = sections.select("doc_id", F.explode(_ngrams(_words(F.col("body")), 2)).alias("detail")).groupBy("doc_id", "detail").agg(
        F.count(F.lit(1)).alias("occurrences")
    ).where(F.col("occurrences") > overuse).select("doc_id", F.lit("overused").alias("rule"), "detail", "occurrences")
    pieces = F.filter(F.split(F.col("body"), r"[.!?](?:\s+|$)"), lambda s: F.trim(s) != "")
    count = F.size(pieces).cast("long")
    sentence_rows = sections.select("doc_id", count.alias("occurrences")).where(
        (F.col("occurrences") < min_sentences) | (F.col("occurrences") > max_sentences)
    ).select("doc_id", F.lit("sentences").alias("rule"), F.col("occurrences").cast("string").alias("detail"), "occurrences")
    return banned_rows.unionByName(bigrams).unionByName(sentence_rows)


def latest_documents(sections: DataFrame, n: int = 2) -> DataFrame:
    """The newest ``n`` reports of each series with their section counts."""
    reports = sections.groupBy(*REPORT).agg(F.count(F.lit(1)).alias("sections"))
    w = Window.partitionBy("series").orderBy(F.col("as_of").desc())
    return reports.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select("series", "rank", "as_of", "sections")


def clean_company(raw) -> F.Column:
    """Short display name: legal form prefix and quotes removed, spaces collapsed."""
    t = F.trim(raw)
    forms = "|".join(LEGAL_FORMS)
    stripped = F.regexp_replace(F.regexp_replace(t, rf"(?i)^({forms}) ", ""), '"', "")
    clean = squish(stripped)
    return F.when(clean == "", t).otherwise(clean)


def sentence_case(raw) -> F.Column:
    t = squish(raw)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def clean_names(companies: DataFrame, regions: DataFrame) -> DataFrame:
    """Display names for raw company and region values (one row per distinct raw)."""
    c = companies.select(F.col("raw")).where(F.col("raw").isNotNull()).distinct().select(
        F.lit("company").alias("kind"), "raw", clean_company(F.col("raw")).alias("clean")
    )
    r = regions.select(F.col("raw")).where(F.col("raw").isNotNull()).distinct().select(
        F.lit("region").alias("kind"), "raw", sentence_case(F.col("raw")).alias("clean")
    )
    return c.unionByName(r)


def display_table(changes: DataFrame) -> DataFrame:
    """Presentation columns for the weekly board: grouped price, volume with
    a unit prefix, signed week, year-to-date and year changes, and the
    week's date range.  ``changes`` is the board's period changes carrying
    the week's volume."""
    keys = ["week_friday", "producer", "transport", "grade", "currency"]
    return changes.select(
        *keys,
        number_text(F.col("price"), 0).alias("price_text"),
        scaled_text(F.col("volume"), "t").alias("volume_text"),
        percent_text(F.col("wow_chg"), 1).alias("wow_text"),
        percent_text(F.col("ytd_chg"), 1).alias("ytd_text"),
        percent_text(F.col("yoy_chg"), 0).alias("yoy_text"),
        date_range_text(F.date_sub("week_friday", 4), F.col("week_friday")).alias("week_text"),
    )


FACT_COLUMNS = ["as_of", "section", "entity", "metric", "value", "unit"]


def fact_table(facts: list[DataFrame]) -> DataFrame:
    """Stack long fact frames (as_of, section, entity, metric, value, unit)."""
    out = facts[0].select(*FACT_COLUMNS)
    for f in facts[1:]:
        out = out.unionByName(f.select(*FACT_COLUMNS))
    return out


def _facts(df: DataFrame, section: str, entity, metrics: dict[str, object]) -> DataFrame:
    """Long rows from ``df`` (which has ``as_of``): one per metric column and
    row, skipping null values.  ``metrics`` maps a column to its unit."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"),
                 (unit if isinstance(unit, F.Column) else F.lit(unit)).alias("unit"))
        for m, unit in metrics.items()
    ]))
    rows = df.select("as_of", F.lit(section).alias("section"), entity.alias("entity"), stacked.alias("f"))
    return rows.where(F.col("f.value").isNotNull()).select(
        "as_of", "section", "entity", "f.metric", "f.value", "f.unit"
    )


def report_fact_table(changes: DataFrame, daily_fx: DataFrame, rail_monthly: DataFrame,
                      delivered: DataFrame) -> DataFrame:
    """Every figure a weekly report quotes, for every report Friday at once.

    * FX: the official rouble rate of each currency on the report date
    * PRICES and TRENDS: each board series' price and its week-on-week and
      year-on-year change in the report week
    * RAIL: rail volume per destination country in the report month (the
      month of the report week's Monday)
    * DELIVERED: delivered dollar cost per plant and destination that week

    Report dates are the board's weeks.  Every part is joined on the report
    date, so each row of the long output comes from one row of one input and
    the work is a union of scans, not a per-report loop.
    """
    weeks = changes.select(F.col("week_friday").alias("as_of")).distinct()
    fx = daily_fx.join(weeks, daily_fx["rate_day"] == weeks["as_of"], "inner")
    fx_rows = _facts(fx, "FX", F.col("char_code"), {"rub_per_unit": "rub"})
    series = F.concat_ws(" | ", "producer", F.coalesce("transport", F.lit("-")), "grade", "currency")
    board = changes.withColumnRenamed("week_friday", "as_of")
    price_rows = _facts(board, "PRICES", series, {"price": F.concat(F.col("currency"), F.lit("/t"))})
    trend_rows = _facts(board, "TRENDS", series, {"wow_chg": "fraction", "yoy_chg": "fraction"})
    months = weeks.withColumn("month", F.trunc(F.date_sub("as_of", 4), "month"))
    rail = rail_monthly.join(months, "month", "inner")
    rail_rows = _facts(rail, "RAIL", F.col("country"), {"volume_t": "t"})
    cost = delivered.withColumnRenamed("week_friday", "as_of")
    cost_rows = _facts(cost, "DELIVERED", F.concat_ws(" -> ", "plant", "destination"), {"cost_usd": "usd/t"})
    return fact_table([fx_rows, price_rows, trend_rows, rail_rows, cost_rows])


# A tag line holds nothing but a label in brackets; labels have no small letters, spaces or signs.
TAG_PATTERN = r"^\[((?:\p{Lu}|\p{Nd}|_)+)\]$"


def _strip(c):
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


# Words in the headings of a report's blocks, in the order they are tried, and
# the sections they stand for: market overview, Russian refineries, countries.
SECTION_WORDS = {
    "обзор": "ОБЗОР_РЫНКА", "россия": "РФ_НПЗ", "нпз": "РФ_НПЗ", "казахстан": "КАЗАХСТАН", "узбекистан": "УЗБЕКИСТАН",
    "кыргызстан": "КЫРГЫЗСТАН", "таджикистан": "ТАДЖИКИСТАН",
}


def split_sections(reports: DataFrame, tag_pattern: str = TAG_PATTERN, words: dict[str, str] = SECTION_WORDS) -> DataFrame:
    """Split report texts (report_id, text) into labelled sections: on tag
    lines where a text has any, else on blocks under headings."""
    has_tags = F.exists(F.split("text", "\n"), lambda line: _strip(line).rlike(tag_pattern))
    return tagged_sections(reports.where(has_tags), tag_pattern).unionByName(headed_sections(reports.where(~has_tags), words))


def headed_sections(reports: DataFrame, words: dict[str, str] = SECTION_WORDS) -> DataFrame:
    """Sections of report texts made of blocks with a line ``---`` between them.

    A block begins with its heading, which may be underlined; the first of
    ``words`` in it gives the label.  What stands above a line of equals signs
    is the title.  Blocks without a known heading or a body are dropped, and a
    repeated label keeps its last body."""
    text = F.regexp_replace("text", r"(?s)^.*?={5,}[^\S\n]*\n", "")
    blocks = reports.select("report_id", F.posexplode(F.split(text, r"\n[^\S\n]*\n---[^\S\n]*\n[^\S\n]*\n")).alias("block_no", "block"))
    block = _strip(F.col("block"))
    heading = F.lower(F.substring_index(block, "\n", 1))
    label = F.coalesce(*(F.when(heading.contains(word), section) for word, section in words.items()))
    body = _strip(F.regexp_replace(F.regexp_replace(block, r"^[^\n]*(\n|$)", ""), r"^[^\S\n]*-+[^\S\n]*(\n|$)", ""))
    found = blocks.select("report_id", "block_no", label.alias("section"), body.alias("body")).where("section is not null and body != ''")
    return found.groupBy("report_id", "section").agg(F.max_by("body", "block_no").alias("body"))


def tagged_sections(reports: DataFrame, tag_pattern: str = TAG_PATTERN) -> DataFrame:
    """Sections of report texts on tag lines such as ``[SUMMARY]``.

    Text before the first tag is dropped, a body is stripped of surrounding
    white space, and a repeated label keeps its last body.  Lines are numbered
    per report, so each report's lines meet in one task however the reports
    are spread."""
    lines = reports.select("report_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    tag = F.regexp_extract(_strip(F.col("line")), tag_pattern, 1)
    tagged = lines.withColumn("_tag", F.when(tag != "", tag))
    w = Window.partitionBy("report_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    labelled = tagged.withColumn("section", F.last("_tag", ignorenulls=True).over(w)).withColumn(
        "_block", F.count("_tag").over(w)
    ).where(F.col("section").isNotNull())
    blocks = labelled.groupBy("report_id", "section", "_block").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line", "_tag"))).alias("_lines")
    )
    body = _strip(F.array_join(F.transform(F.filter("_lines", lambda x: x["_tag"].isNull()), lambda x: x["line"]), "\n"))
    return blocks.groupBy("report_id", "section").agg(F.max_by(body, F.col("_block")).alias("body"))


def missing_sections(sections: DataFrame, reports: DataFrame, required) -> DataFrame:
    """(report_id, section) for every required label a report lacks."""
    labels = F.array(*[F.lit(s) for s in required])
    need = reports.select("report_id").distinct().select("report_id", F.explode(labels).alias("section"))
    return need.join(sections.select("report_id", "section"), ["report_id", "section"], "left_anti")


def event_log(sections: DataFrame) -> DataFrame:
    """Rows from 'date | topic | description' lines of weekly event sections
    (report_id, as_of, body), with the quarter each event falls in.  Dates
    may be ISO or dd.mm.yyyy; lines without a readable date are skipped."""
    lines = sections.select("report_id", "as_of", F.posexplode(F.split("body", "\n")).alias("line_no", "line"))
    parts = F.split(F.col("line"), r"\s*\|\s*")
    day = _strip(parts[0])
    date = F.coalesce(F.try_to_date(day, "yyyy-MM-dd"), F.try_to_date(day, "dd.MM.yyyy"))
    rows = lines.where(F.size(parts) >= 3).select(
        "report_id", "as_of", "line_no", date.alias("event_date"),
        _strip(parts[1]).alias("topic"),
        _strip(F.array_join(F.slice(parts, 3, 1 << 20), " | ")).alias("description"),
    ).where(F.col("event_date").isNotNull())
    return rows.withColumn("quarter", F.trunc("event_date", "quarter"))


def quarter_events(log: DataFrame, day=None) -> DataFrame:
    """The events of the quarter that ``day`` falls in, for the quarterly
    review; by default the latest quarter that has events."""
    if day is None:
        return log.where(F.col("quarter") == log.select(F.max("quarter")).scalar())
    return log.where(F.col("quarter") == F.trunc(F.lit(day).cast("date"), "quarter"))


# Checker verdict lines mark an error with ERROR_MARK and high severity with
# HIGH_MARK ("error" and "high"); a confirmed figure starts with OK_MARK ("correct").
ERROR_MARK = "ОШИБКА"
HIGH_MARK = "ВЫСОКАЯ"
LOW_MARK = "НИЗКАЯ"
OK_MARK = "ВЕРНО"


def checker_verdicts(sections: DataFrame, verified: DataFrame, violations: DataFrame) -> DataFrame:
    """Verdict text per (report_id, checker), one line per finding, in the
    checkers' line convention: a figure off its official value is a
    high-severity error, a style breach a low-severity one."""
    docs = sections.select("doc_id", "report_id")
    claims = verified.where(F.col("verdict") != "unchecked").join(docs, "doc_id").select(
        "report_id", F.lit("figures").alias("checker"), "doc_id", "pos",
        F.when(F.col("verdict") == "fails", F.format_string(
            f"{ERROR_MARK} | {HIGH_MARK} | %s %s: official %s (%.1f%%)",
            F.col("unit"), F.col("value").cast("string"), F.col("fact").cast("string"), F.col("rel_error") * 100,
        )).otherwise(F.format_string(f"{OK_MARK} | %s %s", F.col("unit"), F.col("value").cast("string"))).alias("line"),
    )
    style = violations.join(docs, "doc_id").select(
        "report_id", F.lit("style").alias("checker"), "doc_id", F.lit(0).alias("pos"),
        F.format_string(f"{ERROR_MARK} | {LOW_MARK} | %s: %s", F.col("rule"), F.col("detail")).alias("line"),
    )
    lines = claims.unionByName(style)
    return lines.groupBy("report_id", "checker").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("doc_id", "pos", "line"))), lambda x: x["line"]), "\n").alias("text")
    )


def verdict_rollup(verdicts: DataFrame, error_mark: str = ERROR_MARK, high_mark: str = HIGH_MARK) -> DataFrame:
    """A report fails if any checker line starts with the error mark and
    carries the high-severity mark."""
    lines = verdicts.select("report_id", "checker", F.explode(F.split("text", "\n")).alias("line"))
    bad = F.col("line").startswith(error_mark) & F.col("line").contains(high_mark)
    return lines.groupBy("report_id").agg(
        F.countDistinct("checker").alias("checkers"), F.count_if(bad).alias("high_errors")
    ).select("report_id", "checkers", "high_errors", (F.col("high_errors") > 0).alias("failed"))


def report_figures(daily_fx: DataFrame, changes: DataFrame, rail: DataFrame) -> DataFrame:
    """The figures a report may quote: ``unit, as_of, facts``, the last one a sorted array.

    ``changes`` are the weekly board's prices and changes, ``rail`` the volumes
    and changes per country for each report date.  Both are summaries, so the
    array of a date grows with the price series and countries, not with trades.
    """
    def figures(rows, unit, as_of, columns, scale=1):
        return rows.select(F.lit(unit).alias("unit"), F.col(as_of).alias("as_of"), F.explode(F.array(*[F.col(c) * scale for c in columns])).alias("fact"))

    parts = [
        figures(daily_fx.where(F.col("char_code") == "USD"), "rub/usd", "rate_day", ["rub_per_unit"]),
        figures(changes.where(F.col("currency") == "KZT"), "tenge/t", "week_friday", ["price"]),
        figures(changes, "%", "week_friday", ["wow_chg", "ytd_chg", "yoy_chg"], 100),
        figures(rail, "t", "as_of", ["vol_month", "vol_prev_month", "vol_prev_year", "vol_ytd", "vol_prev_ytd"]),
        figures(rail, "%", "as_of", ["month_chg", "yoy_chg"], 100),
    ]
    known = reduce(DataFrame.unionByName, parts).where(F.col("fact") != 0)
    return known.groupBy("unit", "as_of").agg(F.array_sort(F.collect_set("fact")).alias("facts"))


def check_claims(claims: DataFrame, figures: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Each figure written in a report beside the nearest known one of its unit and report date.

    It holds if it is within ``tolerance`` of that one, relative to it, and is
    unchecked if nothing of its unit is known for the date.
    """
    value = F.col("value")
    nearest = F.array_min(F.transform("facts", lambda f: F.struct((F.abs(value - f) / F.abs(f)).alias("rel_error"), f.alias("fact"))))
    rows = claims.join(figures, ["unit", "as_of"], "left").withColumn("_n", nearest)
    verdict = F.when(F.col("_n").isNull(), "unchecked").when(F.col("_n.rel_error") <= tolerance, "holds").otherwise("fails")
    return rows.select("doc_id", "pos", *REPORT, "unit", "value", "_n.fact", "_n.rel_error", verdict.alias("verdict"))
