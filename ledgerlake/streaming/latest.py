"""Keep the latest version of each keyed record from a stream of landed files.

Landed files (FX quotes, report fetches, timesheet pages) arrive in any order, and an
older version of a record must never overwrite a newer one.  The stream keeps, per
key, the version with the greatest ordering value in Structured Streaming state (a
``max_by`` aggregation), so late or repeated arrivals change nothing.  Each
micro-batch writes the keys it changed to ``<out>/changes/epoch=<id>``; rewriting the
same epoch after a failure replaces its own folder, so output is exactly-once.  The
checkpoint holds the file log and the state: a restarted stream neither loses nor
doubles records.  The current table is the newest epoch's version of each key;
:func:`compact` folds the history into a base so reads stay proportional to it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_root

EPOCH = "epoch"
BASE = "base"
UPTO = "upto"


def latest_by_key(stream: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Streaming aggregation: the version with the greatest ``order`` per key."""
    cols = [F.col(f"`{c}`") for c in dict.fromkeys(values + order)]
    return (stream.groupBy(*keys)
            .agg(F.max_by(F.struct(*cols), F.struct(*[F.col(f"`{c}`") for c in order])).alias("_v"))
            .select(*keys, "_v.*"))


def run_latest_stream(spark: SparkSession, source: DataFrame, keys: list[str], order: list[str],
                      values: list[str], out: str, checkpoint: str,
                      transform: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Run the keep-latest stream over ``source`` until the landed files are done.

    The stream processes what has landed and stops (``availableNow``); a later call
    with the same checkpoint continues with the files that landed since.
    ``transform`` shapes each batch of changed keys before it is written.
    """
    latest = latest_by_key(source, keys, order, values)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        rows = transform(batch) if transform is not None else batch
        rows.write.mode("overwrite").parquet(f"{out}/changes/{EPOCH}={epoch_id}")

    query = (latest.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(write_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _newest_base(spark: SparkSession, out: str) -> tuple[DataFrame | None, int]:
    """The newest compacted base and the last epoch it covers (-1 when there is none).

    Only a missing folder, or one without files that a first compaction left when it ended
    early, means that there is none. After any other error the rows would be lost.
    """
    try:
        bases = spark.read.parquet(f"{out}/{BASE}")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None, -1
    upto = bases.agg(F.max(UPTO)).first()[0]
    if upto is None:
        return None, -1
    return bases.where(F.col(UPTO) == upto).drop(UPTO), int(upto)


def current_state(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The current table: each key's version from the newest epoch that changed it.

    Reads the newest compacted base (if any) and only the change folders written after
    it, so the read stays proportional to the live table once the stream is compacted.
    """
    base, upto = _newest_base(spark, out)
    changes = spark.read.parquet(f"{out}/changes").where(F.col(EPOCH) > upto)
    rows = changes if base is None else base.unionByName(changes.select(*base.columns))
    values = [c for c in rows.columns if c not in keys and c != EPOCH]
    best = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(f"`{c}`") for c in values]), F.col(EPOCH)).alias("_v"))
    return best.select(*keys, "_v.*")


def compact(spark: SparkSession, out: str, keys: list[str]) -> int:
    """Fold everything the stream has written so far into a new base version.

    The current table is written once to ``<out>/base/upto=<epoch>``; later reads take
    that base plus only the change folders after it.  Older folders stay for whatever
    retention the storage applies.  Returns the last epoch the base covers.
    """
    upto = spark.read.parquet(f"{out}/changes").agg(F.max(EPOCH)).first()[0]
    if upto is None:
        return -1
    current = current_state(spark, out, keys).withColumn(EPOCH, F.lit(int(upto)).cast("int"))
    current.write.mode("overwrite").parquet(f"{out}/{BASE}/{UPTO}={int(upto)}")
    return int(upto)


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one stream's output and checkpoint under the shared checkpoint
    root of the cluster."""
    return f"{checkpoint_root(spark)}/ledgerlake-streams/{name}-{uuid.uuid4().hex}"

