"""Models learned from members' signal history: a churn classifier and a purchase forecast."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanpulse.functions.columns import f1_of, ratio_or
from fanpulse.operators.history import SIGNALS, member_history
from fanpulse.operators.quality import member_keys
from fanpulse.plans.season import score_season
from fanpulse.session import materialize

# One member in so many is held out of learning.
HELD_OUT_FOLDS = 5
# The classifier learns from this share of the season's weeks, the first ones.
LEARNED_WEEKS = 0.6
SCORE_STEPS = 200
FORECAST_WEEKS = 4


def _trend(name: str, span: str, usual: str = "level") -> Column:
    """Recent behaviour as a share of the member's usual one."""
    return F.col(f"{name}_{span}") / (F.col(f"{name}_{usual}") + 0.05)


def _with_features(rows: DataFrame, features: dict[str, Column]) -> DataFrame:
    """Add ``features`` as one vector; missing values count as 0."""
    columns = [F.coalesce(value, F.lit(0.0)).alias(f"_f_{name}") for name, value in features.items()]
    named = rows.select("*", *columns)
    names = [f"_f_{name}" for name in features]
    return VectorAssembler(inputCols=names, outputCol="features").transform(named).drop(*names)


def held_out(member: Column) -> Column:
    """True for one member in five, the same ones in every run."""
    return F.pmod(F.xxhash64(member), F.lit(HELD_OUT_FOLDS)) == 0


def churn_classifier(signals: DataFrame, members: DataFrame) -> DataFrame:
    """Probability that each member is churning in each week, by a model learned from the labelled cohort.

    A member is churning from the start week of the decline on.  Logistic regression
    looks at each signal's recent and highest level and at how far the last weeks and
    the trailing window are below the highest one.  A score uses signals up to its week only.  The
    model learns from the first weeks of the season and from four members in five; so held-out
    members in later weeks show how it does on what it has not seen.  Members predicted to
    churn are those from the score on that separates learned members best (F1).

    Returns one row per member and week with signals in the trailing window: fan_id,
    week, churn_probability, is_predicted, is_churning (NULL for members missing from the
    member table), is_held_out (the member) and is_later (the week).  Without any
    labelled churn to learn from, probabilities are NULL and nobody is predicted.
    """
    last = signals.where("week >= 1").agg(F.max("week")).first()[0] or 0
    labels = member_keys(members).select("fan_id", F.coalesce(
        F.when(F.col("is_planted_churn"), F.col("decline_start_week")), F.lit(1 << 30)).alias("_start"))
    trends = {f"{name}_{span}": _trend(name, span, "peak") for name in SIGNALS for span in ("recent", "window")}
    levels = {f"{name}_{span}_level": F.col(f"{name}_{span}") for name in SIGNALS for span in ("peak", "recent")}
    used = [f"{name}_{span}" for name in SIGNALS for span in ("peak", "recent", "window")]
    rows = materialize(member_history(signals).join(labels, "fan_id", "left").select(
        "fan_id", "week", *used, (F.col("week") >= F.col("_start")).alias("is_churning"), held_out(F.col("fan_id")).alias("is_held_out"),
        (F.col("week") > int(last * LEARNED_WEEKS)).alias("is_later")))
    rows = _with_features(rows, trends | levels)
    learned = rows.where("NOT is_held_out AND NOT is_later AND is_churning IS NOT NULL").select(
        "features", F.col("is_churning").cast("double").alias("label"))
    kept = ("fan_id", "week", "churn_probability", "is_predicted", "is_churning", "is_held_out", "is_later")
    if learned.select("label").distinct().count() < 2:
        return rows.select("*", F.lit(None).cast("double").alias("churn_probability"),
                           F.lit(False).alias("is_predicted")).select(*kept)
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(learned)
    score = vector_to_array("probability")[1]
    # Counts per step of the score are all that the best cut needs.
    steps = (model.transform(learned).groupBy(F.floor(score * SCORE_STEPS).alias("step"))
             .agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("all")).orderBy(F.desc("step")).collect())
    churning, right, flagged, best = sum(s["right"] for s in steps), 0, 0, (0.0, 1.0)
    for s in steps:
        right, flagged = right + s["right"], flagged + s["all"]
        best = max(best, (2 * right / (flagged + churning), s["step"] / SCORE_STEPS))
    return (model.transform(rows).withColumn("churn_probability", score)
            .withColumn("is_predicted", F.col("churn_probability") >= best[1]).select(*kept))


def churn_model_comparison(signals: DataFrame, members: DataFrame) -> DataFrame:
    """Precision, recall and F1 of the churn classifier beside the churn rule, per week, on held-out members.

    Both judge the same members and weeks.  ``is_later`` marks the weeks that the
    classifier did not learn from.  A measure without any case to judge is 0.
    """
    scored = churn_classifier(signals, members).where("is_held_out AND is_churning IS NOT NULL")
    # Ranks need all members, streaks only those that are compared.
    rule = score_season(signals).where(held_out(F.col("fan_id"))).select("fan_id", "week", "at_risk")
    rows = scored.join(rule, ["fan_id", "week"])
    counts = [F.count(F.lit(1)).alias("n_members"), F.count_if("is_churning").alias("n_churning")]
    for name, flagged in (("model", "is_predicted"), ("rule", "at_risk")):
        counts += [F.count_if(F.col(flagged)).alias(f"{name}_flagged"),
                   F.count_if(F.col(flagged) & F.col("is_churning")).alias(f"{name}_right")]
    out = rows.groupBy("week", "is_later").agg(*counts)
    for name in ("model", "rule"):
        right = F.col(f"{name}_right")
        precision, recall = ratio_or(right, F.col(f"{name}_flagged"), 0.0), ratio_or(right, F.col("n_churning"), 0.0)
        out = (out.withColumn(f"{name}_precision", precision).withColumn(f"{name}_recall", recall)
               .withColumn(f"{name}_f1", f1_of(precision, recall, 0.0)).drop(f"{name}_right"))
    return out


def purchase_forecast(signals: DataFrame, ahead: int = FORECAST_WEEKS, first_forecast: int = 10) -> DataFrame:
    """Forecast every member's mean purchase signal over the next weeks, and backtest it on the last ones.

    Linear regression on the member's purchase levels, on how far recent behaviour is
    below the usual one in each signal, and on both together.  The forecast is made from the last
    week and, as the backtest, from ``ahead`` weeks before it.  Each learns only from
    weeks whose following weeks were over when it is made.

    Returns fan_id, origin_week, expected_purchase and actual_purchase, the mean of what
    followed, NULL where nothing did.  A season of under ``first_forecast`` weeks gives no rows.
    Without purchase values to learn from, the member's usual level is expected.
    """
    last = signals.where("week >= 1").agg(F.max("week")).first()[0] or 0
    rows = materialize(member_history(signals, ahead=ahead))
    level = F.col("purchase_level")
    spans = {f"purchase_{span}": F.col(f"purchase_{span}") for span in ("level", "window", "recent")}
    trends = {f"{name}_{span}_trend": _trend(name, span) for name in SIGNALS for span in ("window", "recent")}
    rows = _with_features(rows, spans | trends | {f"{name}_times": level * value for name, value in trends.items()})
    out = None
    for origin in (last - ahead, last):
        now = rows.where((F.col("week") == origin) & F.lit(last >= first_forecast))
        past = rows.where((F.col("week") <= origin - ahead) & F.col("purchase_ahead").isNotNull())
        if last >= first_forecast and not past.isEmpty():
            model = LinearRegression(labelCol="purchase_ahead", regParam=1e-6, solver="normal")
            now = model.fit(past).transform(now)
        else:
            now = now.withColumn("prediction", level)
        # Purchases can't be negative; before any member has a value there is nothing to expect.
        made = now.select("fan_id", F.col("week").alias("origin_week"),
                          F.when(level.isNotNull(), F.greatest("prediction", F.lit(0.0))).alias("expected_purchase"),
                          F.col("purchase_ahead").alias("actual_purchase"))
        out = made if out is None else out.unionByName(made)
    return out
