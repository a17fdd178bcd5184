"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.runtime import ensure_checkpoint_dir, shared_root, ship_library

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = "[ \\x09-\\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's checkpoint folder, so a lost executor costs no recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def with_row_key(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a long column ``name`` that is different in every row and the same in every reading.

    It is made of the file and the place in it.  A table that isn't read straight
    from files is written to the shared folder first.
    """
    spark = df.sparkSession
    if df._jdf.queryExecution().analyzed().getClass().getSimpleName() != "LogicalRelation":
        folder = f"{shared_root(spark)}/corpus/{uuid.uuid4().hex}"
        df.write.parquet(folder)
        df = spark.read.schema(df.schema).parquet(folder)
    file = F.col("_metadata.file_path").alias("_file")
    paths = sorted(r["_file"] for r in df.select(file).distinct().collect())
    numbers = spark.createDataFrame(list(zip(paths, range(len(paths)), strict=True)), "_file string, _number long")
    return (df.select("*", file, F.col("_metadata.row_index").alias("_at")).join(F.broadcast(numbers), "_file")
            .select(*df.columns, (F.shiftleft("_number", 40) + F.col("_at")).alias(name)))


def with_python(df: DataFrame) -> SparkSession:
    """The session of ``df``, with this package on the path of its Python workers."""
    ship_library(df.sparkSession)
    return df.sparkSession


def text_batches(df: DataFrame, size: str = "8m") -> DataFrame:
    """``df``, made ready for functions that turn whole texts into arrays or texts of the same length.

    Several copies of a batch exist at a time, in Spark and in the Python
    workers, so its size is set to ``size`` bytes unless the session has its own
    ``spark.sql.execution.arrow.maxBytesPerBatch``.
    """
    spark, setting = with_python(df), "spark.sql.execution.arrow.maxBytesPerBatch"
    if setting not in spark.conf.getAll:
        spark.conf.set(setting, size)
    return df


def word_count(text: Column) -> Column:
    """Number of maximal runs of anything but ASCII white space; 0 for null."""
    return F.size(F.filter(F.split(F.coalesce(text, F.lit("")), BLANKS), lambda w: w != "")).cast("long")


def keep_keys(df: DataFrame, keys: DataFrame, key: str, small: int = 500_000) -> DataFrame:
    """Rows of ``df`` whose ``key`` (a long) is among ``keys``.

    Up to ``small`` keys are broadcast, at most about 30 MB; more are joined by
    a shuffle.  Both ways return the same rows.
    """
    if keys.limit(small + 1).count() <= small:
        keys = F.broadcast(keys)
    return df.join(keys, key, "left_semi")


def training_side(doc_id: Column, parts: int) -> Column:
    """A document's fold, 0 to ``parts`` - 1, from the CRC-32 of its id written as text (null id: 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts, F.lit(0))
