"""Accounting ingest jobs: chart classification, silver dimensions and facts, reports.

Silver jobs read the landed tables; the ``write_*`` jobs keep current tables and dated
snapshots the way a production run does.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import entities, ledger, quality, reports
from ledgerlake.plans.common import RUN_DATE, Lake
from ledgerlake.sources import sinks
from ledgerlake.sources.tables import SCHEMAS

#: Folder name that Spark gives the partition of a missing value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def account_classification(spark: SparkSession, root: str) -> DataFrame:
    """Accounting type, profit type, category and subcategory per account number."""
    return Lake(spark, root).account_classification


def silver_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Account dimension of all corps with its chart classification."""
    return Lake(spark, root).accounts


def silver_items(spark: SparkSession, root: str) -> DataFrame:
    """Item dimension with prefixed ids and income and expense accounts."""
    return entities.silver_items(Lake(spark, root).table("entity_records"))


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension with flattened address and contact fields."""
    return entities.silver_customers(Lake(spark, root).table("entity_records"))


def silver_vendors(spark: SparkSession, root: str) -> DataFrame:
    """Vendor dimension with flattened address and contact fields."""
    return entities.silver_vendors(Lake(spark, root).table("entity_records"))


def silver_classes_farms(spark: SparkSession, root: str) -> DataFrame:
    """Class and farm (department) dimensions in one table tagged by kind."""
    return entities.silver_classes_farms(Lake(spark, root).table("entity_records"))


def silver_terms(spark: SparkSession, root: str) -> DataFrame:
    """Payment term dimension."""
    return entities.silver_terms(Lake(spark, root).table("entity_records"))


def silver_fact_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line-grain facts of all eight document types."""
    lk = Lake(spark, root)
    return entities.fact_lines(lk.table("txn_documents"), lk.table("entity_records"))


def silver_linked_txn(spark: SparkSession, root: str) -> DataFrame:
    """Invoice, sales receipt and bill lines bridged to linked transactions."""
    lk = Lake(spark, root)
    return entities.linked_txn(lk.table("txn_documents"), lk.table("entity_records"))


def report_slice_selection(spark: SparkSession, root: str, as_of: dt.date = RUN_DATE,
                           light: bool = True) -> DataFrame:
    """The fetches a load uses: one current fetch per corp, report and quarter."""
    return reports.select_slices(Lake(spark, root).table("report_slices"), as_of, light)


def report_leaves(spark: SparkSession, root: str, as_of: dt.date = RUN_DATE, light: bool = False) -> DataFrame:
    """Ledger detail flattened from the current P&L and general-ledger fetches."""
    return current_leaves(Lake(spark, root), as_of, light)


def current_leaves(lk: Lake, as_of: dt.date, light: bool) -> DataFrame:
    """Ledger detail of the current fetches; other reports and quarters are not read."""
    slices = lk.table("report_slices").where(F.col("report").isin(*reports.REPORT_CODES))
    if light:
        slices = reports.of_light_load(slices, as_of)
    return reports.report_leaves(reports.current_bodies(slices, reports.select_slices(slices)), lk.rules)


def ledger_merge_by_cutoff(spark: SparkSession, root: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Stored ledger merged with a light-load batch, per report, from its earliest date on."""
    lk = Lake(spark, root)
    batch = report_leaves(spark, root, as_of, light=True)
    return ledger.merge_by_cutoff(lk.table("ledger_detail"), batch)


def aging_detail(spark: SparkSession, root: str, report_date: dt.date = RUN_DATE) -> DataFrame:
    """Open payables by aging bucket from the current aging fetches."""
    return current_aging(Lake(spark, root), report_date)


def current_aging(lk: Lake, report_date: dt.date) -> DataFrame:
    slices = lk.table("report_slices").where(F.col("report") == reports.AGING_REPORT)
    return reports.aging_detail(reports.current_bodies(slices, reports.select_slices(slices)), lk.rules, report_date)


def backdated_changes(spark: SparkSession, root: str) -> DataFrame:
    """Transactions that changed in a quarter between its last two report fetches."""
    lk = Lake(spark, root)
    return reports.changes_between_fetches(lk.table("report_slices"), lk.rules)


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows per expected corp and source, with sources a corp has no data for."""
    lk = Lake(spark, root)
    return quality.load_audit(spark, lk.rules.corps, [
        (lk.table("txn_documents"), "entity"),
        (lk.table("entity_records"), "entity"),
        (lk.table("report_slices"), "report"),
    ])


def write_silver(spark: SparkSession, root: str, out: str, as_of: dt.date = RUN_DATE) -> None:
    """Production run of the accounting silver layer over the landed tables."""
    write_silver_tables(Lake(spark, root), out, as_of)


def write_silver_tables(lk: Lake, out: str, as_of: dt.date) -> None:
    """Write the accounting silver layer.

    Dimensions are written as current tables plus a monthly snapshot; facts and link
    tables are written one folder per document type in a single pass each.
    """
    er = lk.table("entity_records")
    snap = sinks.monthly_snapshot_date(as_of)
    sinks.write_table(lk.account_classification, f"{out}/account_classification")
    dims = {
        "accounts": lk.accounts,
        "items": entities.silver_items(er),
        "customers": entities.silver_customers(er),
        "vendors": entities.silver_vendors(er),
        "classes_farms": entities.silver_classes_farms(er),
    }
    for name, df in dims.items():
        sinks.write_table(df, f"{out}/{name}")
        sinks.write_snapshot(df, f"{out}/snapshots/{name}", snap)
    sinks.write_table(entities.silver_terms(er), f"{out}/terms")
    facts = entities.fact_lines(lk.table("txn_documents"), er)
    sinks.write_fanout(facts, f"{out}/facts", column="TransactionType")
    links = entities.linked_txn(lk.table("txn_documents"), er, keep_position=True)
    sinks.write_fanout(links.drop("line_pos").distinct().withColumnRenamed("entity", "TransactionType"),
                       f"{out}/linked_txn", column="TransactionType")


def ledger_source_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Quarters of the stored ledger beside the landed reports, to find those to load again."""
    return ledger.reconcile(Lake(spark, root).ledger_detail, report_leaves(spark, root))


def write_ledger_store(rows: DataFrame, store_path: str) -> None:
    """Start a stored ledger: one partition for each report and quarter."""
    placed = rows.withColumn("Quarter", ledger.quarter())
    sinks.replace_partitions(placed.hint("rebalance", "Report", "Quarter"), store_path, ["Report", "Quarter"])


def read_ledger_store(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(f"{SCHEMAS['ledger_detail']}, Quarter date").parquet(store_path)


@dataclass(frozen=True)
class StagedMerge:
    """A merged light load, worked out and stored but not yet part of the stored ledger."""

    store_path: str
    kept: DataFrame
    rows: DataFrame
    emptied: list[Row]

    @classmethod
    def of(cls, spark: SparkSession, root: str, store_path: str, as_of: dt.date) -> StagedMerge:
        return cls.of_batch(report_leaves(spark, root, as_of, light=True), store_path)

    @classmethod
    def of_batch(cls, batch: DataFrame, store_path: str) -> StagedMerge:
        kept, old, new = ledger.changed_quarters(read_ledger_store(batch.sparkSession, store_path), batch)
        rows, place = sinks.stored(new), ["Report", "Quarter"]
        gone = old.select(*place).distinct().exceptAll(rows.select(*place).distinct())
        return cls(store_path, kept, rows, gone.collect())  # some partitions of two reports

    def merged(self) -> DataFrame:
        """The whole ledger as it will be once published."""
        return self.kept.unionByName(self.rows)

    def publish(self) -> None:
        """Swap in the changed partitions; files of all others stay as they are.

        If a run ends half-way, publishing again completes it, as all rows are staged.
        """
        sinks.replace_partitions(self.rows.hint("rebalance", "Report", "Quarter"), self.store_path, ["Report", "Quarter"])
        none = self.rows.drop("Report", "Quarter").where("false")
        for place in self.emptied:
            sinks.write_table(none, f"{self.store_path}/Report={place.Report}/Quarter={place.Quarter or NO_VALUE}")


def write_ledger_merge(spark: SparkSession, root: str, store_path: str, as_of: dt.date = RUN_DATE) -> None:
    """Merge a light load into the stored ledger, rewriting only the quarters it changes."""
    StagedMerge.of(spark, root, store_path, as_of).publish()


def write_aging(spark: SparkSession, root: str, out: str, report_date: dt.date = RUN_DATE) -> None:
    """Write the daily aging snapshot; a rerun on the same date replaces its own date."""
    sinks.write_snapshot(aging_detail(spark, root, report_date), f"{out}/aging", report_date)

