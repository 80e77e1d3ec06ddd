"""External weekly metrics: the metric log and landed feed payloads.

Landed responses are parsed with ``from_json`` against declared payload
schemas; a landing is "good" only when the payload is a JSON object of the
expected shape whose every element carries the needed numeric fields.  Per
week and source the earliest good landing is chosen, and its metrics are
reshaped into long (week_start_date, source, metric_name, value) rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanpulse.functions.columns import iso_monday

DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
NUMBER_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def scan_metric_log(log_text: DataFrame) -> DataFrame:
    """Typed rows of the text metric log; unreadable rows are dropped, repeats kept."""
    date_ok = F.col("week_start_date").rlike(DATE_TEXT)
    parsed_date = F.when(date_ok, F.try_to_date(F.col("week_start_date"), "yyyy-MM-dd"))
    value_ok = F.col("value").rlike(NUMBER_TEXT)
    stripped = F.regexp_replace(F.col("value"), r"^\s+|\s+$", "")
    parsed_value = F.when(value_ok, stripped.try_cast("double"))
    typed = log_text.select(parsed_date.alias("week_start_date"), "source", "metric_name",
                            parsed_value.alias("value"))
    finite = ~F.isnan(F.col("value")) & (F.abs(F.col("value")) != F.lit(float("inf")))
    return typed.where(
        F.col("week_start_date").isNotNull()
        & F.col("source").isNotNull() & (F.length("source") > 0)
        & F.col("metric_name").isNotNull() & (F.length("metric_name") > 0)
        & F.col("value").isNotNull() & finite)


def logged_sources(metric_log: DataFrame) -> DataFrame:
    """Distinct (week_start_date, source) of the typed log with their row counts."""
    return metric_log.groupBy("week_start_date", "source").agg(
        F.count(F.lit(1)).alias("n_metrics"))


def with_landing_week(landing: DataFrame) -> DataFrame:
    return landing.withColumn("week_start_date", iso_monday(F.col("week_start_date")))


def pending_sources(landing: DataFrame, metric_log: DataFrame) -> DataFrame:
    """Landed (week, source) pairs the log does not hold yet, with landing counts."""
    keys = (with_landing_week(landing).groupBy("week_start_date", "source").agg(
        F.count(F.lit(1)).alias("n_landings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at")))
    logged = logged_sources(metric_log).select("week_start_date", "source")
    return keys.join(logged, on=["week_start_date", "source"], how="left_anti")


NUMERIC_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
INTEGRAL_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"

# Per source: the payload's list field and the element fields each metric needs.
PAYLOAD_SHAPES = {
    "seatgeek": ("events", ("score", "popularity"), True),
    "google_trends": ("points", ("interest",), False),
    "wikipedia_pageviews": ("items", ("views",), True),
}


def _field_values(elements: Column, field: str, integral: bool) -> Column:
    """Each element's field as a number; NULL where missing, JSON null or not numeric."""
    kind = INTEGRAL_KIND if integral else NUMERIC_KIND
    cast_to = "bigint" if integral else "double"
    return F.transform(elements, lambda e: F.when(
        F.schema_of_variant(F.try_variant_get(e, f"$.{field}", "variant")).rlike(kind),
        F.try_variant_get(e, f"$.{field}", cast_to)))


def _parse_source(rows: DataFrame, source: str) -> DataFrame:
    """Landings of one source, each payload parsed once into its element values."""
    field, needed, absent_is_empty = PAYLOAD_SHAPES[source]
    v = F.col("_v")
    is_object = F.try_variant_get(v, "$", "map<string,variant>").isNotNull()
    present = F.try_variant_get(v, f"$.{field}", "variant").isNotNull()
    elements = F.try_variant_get(v, f"$.{field}", "array<variant>")
    list_ok = elements.isNotNull() | (F.lit(absent_is_empty) & ~present)
    parsed = (rows.where(F.col("source") == source)
              .withColumn("_v", F.try_parse_json(F.col("payload")))
              .select("week_start_date", "source", "landed_at", "fetch_status", "payload",
                      ((F.col("fetch_status") == "ok") & is_object & list_ok).alias("_shape_ok"),
                      F.coalesce(elements, F.array().cast("array<variant>")).alias("_elements")))
    values = {f: _field_values(F.col("_elements"), f, source == "wikipedia_pageviews")
              for f in needed}
    parsed = parsed.select("*", *[c.alias(f"_{f}") for f, c in values.items()])
    fields_ok = None
    for f in needed:
        ok = F.forall(F.col(f"_{f}"), lambda x: x.isNotNull())
        fields_ok = ok if fields_ok is None else fields_ok & ok
    n = F.size("_elements")
    good = F.col("_shape_ok") & fields_ok & (F.lit(source != "google_trends") | (n > 0))
    first = F.col(f"_{needed[0]}")
    return parsed.select(
        "week_start_date", "source", "landed_at", "fetch_status", "payload",
        F.coalesce(good, F.lit(False)).alias("good"), n.alias("n_elements"),
        (first.cast("array<double>") if source != "wikipedia_pageviews"
         else F.lit(None).cast("array<double>")).alias("values_a"),
        (F.col("_popularity") if source == "seatgeek"
         else F.lit(None).cast("array<double>")).alias("values_b"),
        (first if source == "wikipedia_pageviews"
         else F.lit(None).cast("array<bigint>")).alias("views"))


def parse_landings(landing: DataFrame) -> DataFrame:
    """All landings of the three feeds, week-aligned, parsed once, with a good flag.

    A landing is good when its status is ok, its payload is a JSON object whose
    list field is a list (or, for events and page views, absent, meaning empty),
    and every element carries a non-NULL number in each needed field (an
    integer for page views); trends also need at least one point.
    """
    rows = with_landing_week(landing)
    out = None
    for source in PAYLOAD_SHAPES:
        part = _parse_source(rows, source)
        out = part if out is None else out.unionByName(part)
    # Landings of sources without a known payload are never good, but still reported.
    other = rows.where(~F.col("source").isin(*PAYLOAD_SHAPES)).withColumn("good", F.lit(False))
    return out.unionByName(other.select(
        *[F.col(f.name) if f.name in other.columns else F.lit(None).cast(f.dataType).alias(f.name)
          for f in out.schema]))


def choose_landing(parsed: DataFrame, source: str, need_elements: bool = False) -> DataFrame:
    """Earliest good landing per week of one source (ties: smaller payload text)."""
    cond = (F.col("source") == source) & F.col("good")
    if need_elements:
        cond = cond & (F.col("n_elements") > 0)
    ranked = parsed.where(cond).withColumn("_pick", F.row_number().over(
        Window.partitionBy("week_start_date").orderBy("landed_at", "payload")))
    return ranked.where(F.col("_pick") == 1).drop("_pick")


def _mean(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    return total / F.size(values)


def _parsed(landing_or_parsed: DataFrame) -> DataFrame:
    if "good" in landing_or_parsed.columns:
        return landing_or_parsed
    return parse_landings(landing_or_parsed)


def event_demand_weekly(landing: DataFrame) -> DataFrame:
    """Mean event score and popularity of the chosen ticketing landing per week."""
    chosen = choose_landing(_parsed(landing), "seatgeek", need_elements=True)
    return chosen.select("week_start_date", _mean(F.col("values_a")).alias("avg_event_score"),
                         _mean(F.col("values_b")).alias("avg_event_popularity"))


def search_interest_weekly(landing: DataFrame) -> DataFrame:
    """Mean hourly interest of the chosen trends landing, truncated toward zero."""
    chosen = choose_landing(_parsed(landing), "google_trends")
    mean = _mean(F.col("values_a"))
    truncated = F.when(mean >= 0, F.floor(mean)).otherwise(F.ceil(mean)).cast("double")
    return chosen.select("week_start_date", truncated.alias("search_interest_score"))


def pageviews_weekly(landing: DataFrame) -> DataFrame:
    """Total daily views of the chosen page-view landing; 0 without items."""
    chosen = choose_landing(_parsed(landing), "wikipedia_pageviews")
    total = F.aggregate(F.col("views"), F.lit(0).cast("long"), lambda acc, v: acc + v)
    return chosen.select("week_start_date", total.alias("pageview_count"))


def landed_metrics(landing: DataFrame) -> DataFrame:
    """Long metric rows of every week's chosen landing of each source."""
    parsed = _parsed(landing)
    demand = event_demand_weekly(parsed)
    demand = demand.select(
        "week_start_date", F.lit("seatgeek").alias("source"),
        F.explode(F.array(
            F.struct(F.lit("avg_event_popularity").alias("metric_name"),
                     F.col("avg_event_popularity").alias("value")),
            F.struct(F.lit("avg_event_score").alias("metric_name"),
                     F.col("avg_event_score").alias("value")))).alias("m"))
    demand = demand.select("week_start_date", "source", "m.metric_name", "m.value")
    interest = search_interest_weekly(parsed).select(
        "week_start_date", F.lit("google_trends").alias("source"),
        F.lit("search_interest_score").alias("metric_name"),
        F.col("search_interest_score").alias("value"))
    views = pageviews_weekly(parsed).select(
        "week_start_date", F.lit("wikipedia_pageviews").alias("source"),
        F.lit("pageview_count").alias("metric_name"),
        F.col("pageview_count").cast("double").alias("value"))
    return demand.unionByName(interest).unionByName(views)


def source_status(landing: DataFrame, metric_log: DataFrame) -> DataFrame:
    """Per landed (week, source): pulled, skipped or failed, and rows it writes."""
    parsed = _parsed(landing)
    keys = parsed.groupBy("week_start_date", "source").agg(
        F.bool_and(F.col("fetch_status") == "no_credentials").alias("_no_credentials"),
        F.bool_or(F.col("good")).alias("_has_good"))
    logged = logged_sources(metric_log).select("week_start_date", "source",
                                               F.lit(True).alias("_logged"))
    metrics = landed_metrics(parsed).groupBy("week_start_date", "source").agg(
        F.count(F.lit(1)).alias("_rows"))
    joined = (keys.join(logged, ["week_start_date", "source"], "left")
              .join(metrics, ["week_start_date", "source"], "left"))
    status = (F.when(F.col("_logged"), F.lit("skipped"))
              .when(F.col("_has_good"), F.lit("pulled"))
              .when(F.col("_no_credentials"), F.lit("skipped"))
              .otherwise(F.lit("failed")))
    return joined.select(
        "week_start_date", "source", status.alias("status"),
        F.when(status == "pulled", F.coalesce(F.col("_rows"), F.lit(0))).otherwise(F.lit(0))
        .cast("long").alias("rows_written"))


def new_metric_rows(landing: DataFrame, metric_log: DataFrame) -> DataFrame:
    """Metric rows of keys not yet logged: what an ingest run appends."""
    logged = logged_sources(metric_log).select("week_start_date", "source")
    return landed_metrics(landing).join(logged, ["week_start_date", "source"], "left_anti")


def external_metrics_wide(metric_log: DataFrame) -> DataFrame:
    """One row per logged week with the four metrics side by side.

    A metric with conflicting values in a week is NULL.
    """
    names = ["avg_event_score", "avg_event_popularity", "search_interest_score", "pageview_count"]
    per_metric = (metric_log.where(F.col("metric_name").isin(names))
                  .groupBy("week_start_date", "metric_name")
                  .agg(F.when(F.min("value") == F.max("value"), F.min("value")).alias("v")))
    wide = per_metric.groupBy("week_start_date").pivot("metric_name", names).agg(F.first("v"))
    weeks = metric_log.select("week_start_date").distinct()
    return weeks.join(wide, on="week_start_date", how="left").select("week_start_date", *names)


def iso_week_start(landing: DataFrame) -> DataFrame:
    """Each landing's labelled date with the Monday of its ISO week."""
    return landing.select("source", "landed_at", F.col("week_start_date").alias("labelled_date"),
                          iso_monday(F.col("week_start_date")).alias("week_start_date"))


def completed_week_range(landing: DataFrame) -> DataFrame:
    """Per landing: the last completed week before it landed, Monday and Sunday as yyyyMMdd."""
    landed_day = F.to_date(F.col("landed_at"))
    monday = F.date_sub(iso_monday(landed_day), 7)
    return landing.select(
        "source", "landed_at", monday.alias("week_start_date"),
        F.date_format(monday, "yyyyMMdd").alias("start_yyyymmdd"),
        F.date_format(F.date_add(monday, 6), "yyyyMMdd").alias("end_yyyymmdd"))


def normalize_metrics(wide: DataFrame, source: str, metric_columns: list[str]) -> DataFrame:
    """Named metric columns of (week_start_date, ...) rows as long rows with double values."""
    return wide.unpivot("week_start_date", metric_columns, "metric_name", "value").select(
        "week_start_date", F.lit(source).alias("source"), "metric_name",
        F.col("value").cast("double").alias("value"))
