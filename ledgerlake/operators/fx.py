"""USD to CAD rate selection from landed provider quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import RATE
from ledgerlake.sources.rules import Rules

# A quote outside these bounds (exclusive) is taken as a feed error.
RATE_LOWER = 0.5
RATE_UPPER = 3.0
FALLBACK_PROVIDER = "stored"


def provider_candidates(quotes: DataFrame) -> DataFrame:
    """Each provider's latest quote (ties: higher ``quote_id``)."""
    best = quotes.groupBy("provider").agg(
        F.max_by(F.struct("rate", "priority", "observed_at", "quote_id"),
                 F.struct("observed_at", "quote_id")).alias("q"))
    return best.select("provider", "q.rate", "q.priority", "q.observed_at", "q.quote_id")


def choose_rate(candidates: DataFrame, rules: Rules) -> DataFrame:
    """The best-priority candidate inside the sanity bounds, else the stored rate.

    Always one row: ``rate``, ``provider``, ``observed_at``.
    """
    ok = candidates.where((F.col("rate") > RATE_LOWER) & (F.col("rate") < RATE_UPPER))
    best = ok.agg(F.min_by(F.struct("rate", "provider", "observed_at"),
                           F.struct("priority", "provider")).alias("b"))
    stored_time = F.to_timestamp(F.lit(rules.stored_rate_time)) if rules.stored_rate_time \
        else F.lit(None).cast("timestamp")
    return best.select(
        F.coalesce(F.col("b.rate"), F.lit(float(rules.stored_rate))).alias("rate"),
        F.when(F.col("b").isNull(), F.lit(FALLBACK_PROVIDER)).otherwise(F.col("b.provider")).alias("provider"),
        F.when(F.col("b").isNull(), stored_time).otherwise(F.col("b.observed_at")).alias("observed_at"))


def fx_rate_select(quotes: DataFrame, rules: Rules) -> DataFrame:
    return choose_rate(provider_candidates(quotes), rules)


def fx_rate_history(quotes: DataFrame, rules: Rules) -> DataFrame:
    """Rate and provider chosen for every UTC day from the first quote to the last.

    Each provider's latest quote up to the end of a day is its candidate; the best priority
    inside the bounds wins.  A day without one keeps the rate of the day before, or the stored
    rate.  Quotes are first reduced to one per provider and day, so the windows hold days only.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("observed_at") / 86400).cast("int"))
    daily = (quotes.where(F.col("pair") == "USDCAD").groupBy("provider", day.alias("day"))
             .agg(F.max_by(F.struct("rate", "priority", "quote_id"), F.struct("observed_at", "quote_id")).alias("q")))
    span = daily.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    following = F.lead("day").over(Window.partitionBy("provider").orderBy("day"))
    valid = (daily.withColumn("until", F.date_sub(following, 1)).join(F.broadcast(span))
             .select("provider", "q.*", F.explode(F.sequence("day", F.coalesce("until", "last_day"))).alias("day"))
             .where((F.col("rate") > RATE_LOWER) & (F.col("rate") < RATE_UPPER)))
    best = valid.groupBy("day").agg(
        F.min_by(F.struct("rate", "provider"), F.struct("priority", -F.col("quote_id"))).alias("b"))
    days = span.where("first_day IS NOT NULL").select(F.explode(F.sequence("first_day", "last_day")).alias("day"))
    kept = F.last("b", ignorenulls=True).over(Window.orderBy("day"))
    return days.join(best, "day", "left").withColumn("b", kept).select(
        "day", F.coalesce(F.col("b.rate").cast(RATE), F.lit(rules.stored_rate).cast(RATE)).alias("rate"),
        F.coalesce("b.provider", F.lit(FALLBACK_PROVIDER)).alias("provider"))
