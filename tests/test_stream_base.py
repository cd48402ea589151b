"""The current table of a stream when its compacted base is missing, unfinished or damaged."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from ledgerlake.streaming.latest import BASE, EPOCH, UPTO, compact, current_state


def test_only_a_missing_base_counts_as_none(spark, tmp_path):
    out = str(tmp_path)
    for epoch, rows in enumerate([[(1, "old"), (2, "kept")], [(1, "new")]]):
        spark.createDataFrame(rows, "id long, value string").write.parquet(f"{out}/changes/{EPOCH}={epoch}")

    def current() -> list[tuple]:
        return sorted((row.id, row.value) for row in current_state(spark, out, ["id"]).collect())

    assert current() == [(1, "new"), (2, "kept")]
    os.makedirs(f"{out}/{BASE}/{UPTO}=0/_temporary")  # a first compaction that ended early
    assert current() == [(1, "new"), (2, "kept")]
    assert compact(spark, out, ["id"]) == 1 and current() == [(1, "new"), (2, "kept")]

    # Made up: a base whose columns Spark can't tell apart. Its rows must not just vanish.
    os.makedirs(f"{out}/damaged/{BASE}/{UPTO}=5")
    pq.write_table(pa.table({"id": [1], "ID": [2]}), f"{out}/damaged/{BASE}/{UPTO}=5/part.parquet")
    spark.createDataFrame([(3, "late")], "id long, value string").write.parquet(f"{out}/damaged/changes/{EPOCH}=6")
    with pytest.raises(AnalysisException):
        current_state(spark, f"{out}/damaged", ["id"])
