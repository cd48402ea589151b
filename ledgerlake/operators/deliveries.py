"""Grain load exports typed from their text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Month/day/year and a 12-hour time.
LOAD_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4})\s+(0?[1-9]|1[0-2]):(\d{2})\s*([AaPp])[Mm]\s*$"


def _text(name: str) -> Column:
    return F.nullif(F.ltrim(F.col(name)), F.lit(""))


def _number(name: str, pattern: str, kind: str) -> Column:
    return F.when(_text(name).rlike(pattern), F.regexp_replace(name, r"\s+", "")).try_cast(kind)


def _load_time(name: str) -> Column:
    """Wall-clock time, read without any time zone; NULL if it is not a valid one."""
    month, day, year, hour, minute, half = (F.regexp_extract(_text(name), LOAD_TIME, i) for i in range(1, 7))
    hour = hour.try_cast("int") % 12 + F.when(F.lower(half) == "p", 12).otherwise(0)
    return F.concat(year, F.lit("-"), F.lpad(month, 2, "0"), F.lit("-"), F.lpad(day, 2, "0"), F.lit(" "),
                    F.lpad(hour.cast("string"), 2, "0"), F.lit(":"), minute, F.lit(":00")).try_cast("timestamp_ntz")


def delivery_loads(exports: DataFrame) -> DataFrame:
    """One typed row per exported load; a value that cannot be read is NULL and its row stays."""
    whole, decimal = r"^\d+\s*$", r"^[+-]?(\d+\.?\d*|\.\d+)\s*$"
    return exports.select(
        "load_no", "location", _load_time("date").alias("date"),
        _number("harvest_profit_id", whole, "bigint").alias("harvest_profit_id"),
        _number("crop_year", whole, "bigint").alias("crop_year"),
        _text("entity_share").alias("entity_share"), _text("crop").alias("crop"),
        _number("lbs", decimal, "double").alias("lbs"))
