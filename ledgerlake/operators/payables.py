"""Bills that were probably entered twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import prefixed, strip_blanks_sql


def bills(documents: DataFrame, vendors: DataFrame) -> DataFrame:
    """One row per bill with its vendor's name; identical repeated documents count once."""
    named = vendors.select("VendorID", F.col("DisplayName").alias("Vendor"))
    return (documents.where(F.col("entity") == "Bill").distinct()
            .select("Corp", prefixed("Corp", "Id").alias("TransactionID_partial"), prefixed("Corp", "VendorRef.value").alias("VendorID"),
                    "TxnDate", "TotalAmt", F.col("CurrencyRef.value").alias("Currency"))
            .join(named, "VendorID", "left").drop("VendorID"))


def duplicate_bills(bills: DataFrame, days: int = 14) -> DataFrame:
    """Bills that another one resembles: same vendor, amount and currency, at most ``days`` apart.

    ``Matches`` counts the others, ``FirstDate`` is the earliest date among all.  Bills of one
    vendor, amount and day are counted before days are compared, so the work follows the number
    of bills even where very many are alike; no pairs are made.
    """
    alike = ["vendor_key", "TotalAmt", "Currency"]
    counted = (bills.withColumn("vendor_key", F.lower(F.expr(strip_blanks_sql("Vendor"))))
               .where("vendor_key IS NOT NULL AND Currency IS NOT NULL AND TotalAmt != 0 AND TxnDate IS NOT NULL")
               .groupBy(*alike, "TxnDate", F.col("TransactionID_partial").alias("id"), "Corp", "Vendor").agg(F.count(F.lit(1)).alias("n")))

    def around(*keys: str) -> Window:
        return Window.partitionBy(*alike, *keys).orderBy(F.unix_date("TxnDate")).rangeBetween(-days, days)

    each_day = counted.groupBy(*alike, "TxnDate").agg(F.sum("n").alias("n"), F.min("id").alias("low"), F.max("id").alias("high"))
    near = (each_day.withColumn("near", F.collect_list(F.struct(F.col("TxnDate").alias("day"), "n", "low", "high")).over(around()))
            .where(F.array_min("near.low") != F.array_max("near.high")).select(*alike, "TxnDate", "near"))
    by_id = counted.groupBy(*alike, "TxnDate", "id").agg(F.sum("n").alias("same"), F.collect_list(F.struct("Corp", "Vendor", "n")).alias("bills"))
    own = by_id.withColumn("same", F.sum("same").over(around("id")))
    others = F.filter("near", lambda d: (d["low"] != F.col("id")) | (d["high"] != F.col("id")))
    total = F.aggregate("near", F.lit(0).cast("long"), lambda sum_, d: sum_ + d["n"])
    return (own.join(near, [*alike, "TxnDate"]).withColumn("Matches", total - F.col("same")).where("Matches > 0")
            .withColumn("FirstDate", F.least("TxnDate", F.array_min(F.transform(others, lambda d: d["day"]))))
            .select("*", F.inline("bills")).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "n")))
            .select("Corp", F.col("id").alias("TransactionID_partial"), "Vendor", "TxnDate", "TotalAmt", "Currency", "Matches", "FirstDate"))
