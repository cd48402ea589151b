"""Steps shared by the text jobs: table reading, folds, labelled samples, stored intermediates."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, root: str, table: str, *columns: str) -> DataFrame:
    """The named columns of a landed table; other columns are never read."""
    return spark.read.parquet(f"{root}/{table}.parquet").select(*columns)


def fold(key: str, folds: int) -> Column:
    """CRC-32 of the key as text, modulo `folds`: a stable split that ignores row order."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def shared_folder(spark: SparkSession) -> str:
    """A new folder under the cluster's checkpoint folder.

    Only a session without one, as in tests, gets a temporary checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="checkpoint-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return f"{root}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """`df` written to the shared folder and read back: computed once, safe if executors go."""
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int,
                    folds: int, held_out: int) -> DataFrame:
    """Up to `limit` labelled documents outside the held-out fold: text, label, doc_id.

    The documents with the lowest key hash are taken, so the sample does not depend on
    the order of the rows. Rows without a label are left out; of contradicting labels for
    one document the larger counts. `limit` bounds what is broadcast and trained on.
    """
    chosen = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)
                      & (fold("doc_id", folds) != held_out))
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def whole_vectors(vectors: DataFrame, name: str, scale: int, bound: int = 1 << 28) -> DataFrame:
    """The rows of `vectors` with `embedding`, as `name`: floor(scale * x) of each component x.

    Vectors that are null or hold null or non-finite components are left out. Whole numbers are
    held within +-`bound`, so that sums of products fit into a long. Vectors shorter than the
    longest one are filled up with zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col("embedding").isNotNull() & finite)
    width = rows.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()[0]
    held = F.transform("embedding", lambda x: F.greatest(F.lit(-bound), F.least(
        F.lit(bound), F.floor(F.greatest(F.lit(-2.0 * bound), F.least(F.lit(2.0 * bound), x.cast("double") * scale))))))
    filled = F.concat(held, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("embedding")))
    return rows.withColumn(name, filled)


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Arrow lists of one length, none of them null, as the rows of a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), len(flat) // max(len(vectors), 1))
