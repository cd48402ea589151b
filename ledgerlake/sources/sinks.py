"""Writers for silver and gold tables.

* :func:`write_table` replaces a whole table.
* :func:`write_snapshot` keeps dated snapshots in ``snapshot=<date>`` partitions; a
  rerun replaces only its own date (dynamic partition overwrite).
* :func:`write_fanout` writes one folder per extract value in a single pass.
* :func:`replace_partitions` rewrites only the partitions present in a batch.
* :func:`stored` keeps an intermediate result under the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back: computed once, and
    safe when executors are lost."""
    path = f"{checkpoint_root(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", rebalance: bool = False) -> None:
    """Replace the table at ``path``.

    ``rebalance`` evens out skewed partitions before the write (adaptive execution
    splits oversized ones), for outputs whose rows arrive unevenly, such as the leaves
    of one very large report fetch.
    """
    out = df.hint("rebalance") if rebalance else df
    out.write.mode("overwrite").format(fmt).save(path)


def write_snapshot(df: DataFrame, path: str, snapshot: dt.date | str, fmt: str = "parquet") -> None:
    """Write ``df`` as the snapshot of ``snapshot``; other dates stay untouched."""
    (df.withColumn("snapshot", F.lit(str(snapshot)).cast("date"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot").format(fmt).save(path))


def monthly_snapshot_date(as_of: dt.date) -> dt.date:
    """Dimensions keep one snapshot per month, dated on the month's first day."""
    return as_of.replace(day=1)


def write_fanout(df: DataFrame, path: str, column: str = "dashboard", fmt: str = "parquet") -> None:
    """One folder per value of ``column`` (``<path>/<column>=<value>``), one pass.

    The whole table is replaced: a value that no longer occurs loses its folder.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(column).format(fmt).save(path)


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Overwrite only the partitions that occur in ``df``; the rest of the table stays."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).format(fmt).save(path))

