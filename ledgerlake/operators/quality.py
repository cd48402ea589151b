"""Data-quality and audit tables: landed-row counts and reporting-window tags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_audit(spark: SparkSession, corps: list[str], sources: list[tuple[DataFrame, str]]) -> DataFrame:
    """Landed rows per expected corp and source; ``missing`` marks sources a corp lacks.

    ``sources`` pairs a landed table with the column naming its source (entity or
    report).  Counts aggregate partially per task; the expected grid is generated by
    exploding the corp list over the distinct sources, so no cross join is formed.
    """
    counts = None
    for df, col in sources:
        c = df.groupBy("Corp", F.col(col).alias("source")).agg(F.count(F.lit(1)).alias("rows"))
        counts = c if counts is None else counts.unionByName(c)
    counts = counts.groupBy("Corp", "source").agg(F.sum("rows").alias("rows"))
    grid = (counts.select("source").distinct()
            .select("source", F.explode(F.array(*[F.lit(c) for c in dict.fromkeys(corps)])).alias("Corp")))
    return (grid.join(counts, ["Corp", "source"], "left")
            .select("Corp", "source", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
            .withColumn("missing", F.col("rows") == 0))


def latest_sunday(as_of: dt.date) -> dt.date:
    return as_of - dt.timedelta(days=(as_of.weekday() + 1) % 7)


def reporting_windows(dates: DataFrame, as_of: dt.date, date_col: str = "TransactionDate",
                      time_window_days: int = 21) -> DataFrame:
    """Each distinct date tagged with its quarter and the refresh and lookback windows."""
    sunday = latest_sunday(as_of)
    window_start = sunday - dt.timedelta(days=time_window_days - 1)
    bank_start = dt.date(as_of.year - 1, as_of.month, 1)
    d = F.col(date_col)
    return (dates.select(date_col).where(d.isNotNull()).distinct()
            .select(d.alias("TransactionDate"),
                    F.trunc(d, "quarter").alias("quarter_start"),
                    d.between(F.lit(window_start), F.lit(sunday)).alias("in_time_window"),
                    d.between(F.lit(bank_start), F.lit(as_of)).alias("in_bank_year")))
