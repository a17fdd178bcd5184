"""CSV input and output with the quoting rules of common spreadsheet exports.

Fields are read as strings and cast by column name (an explicit schema would
bind by position).  Double quotes inside quoted values are doubled, on read
and on write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_csv(spark: SparkSession, path: str, columns: dict[str, str], required: tuple[str, ...] = (),
             ordered: bool = False, row_limit: int | None = None) -> DataFrame:
    """Read a headed CSV file by column name, casting with ``try_cast``.

    ``row_limit`` keeps only the first rows in file order, the quick-look cap of
    interactive tools.  Tables of numbers alone have no quoted line breaks, so
    Spark may split their files.  Only empty fields are null; words like "NA" stay text.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", "string" in columns.values())
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("inferSchema", False).csv(path))
    present = set(raw.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{path} lacks required columns {missing}")
    cols = [
        (F.expr(f"try_cast(`{c}` as {t})") if c in present else F.lit(None).cast(t)).alias(c)
        for c, t in columns.items()
    ]
    df = with_file_positions(raw.select(*cols, F.monotonically_increasing_id().alias("_id"),
                                        F.col("_metadata.file_path").alias("_file"),
                                        F.col("_metadata.file_block_start").alias("_block"))) \
        if ordered or row_limit is not None else raw.select(*cols)
    if row_limit is not None:
        df = df.orderBy("_file", "_row").limit(row_limit)
    return df if ordered else df.drop("_file", "_row")


def with_file_positions(df: DataFrame) -> DataFrame:
    """Replace ``_id`` and ``_block`` by ``_row``, the position from 0 of each row in its ``_file``.

    Ids rise by one within a block of a file, so a row's position is its distance
    from the block's first id plus the rows of earlier blocks.  Only one row per
    block is aggregated and joined.
    """
    blocks = df.groupBy("_file", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("_file", "_block", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
                                              - F.col("_first")).alias("_shift"))
    return (df.join(starts, ["_file", "_block"]).withColumn("_row", F.col("_id") + F.col("_shift"))
            .drop("_id", "_block", "_shift"))


def export_csv(df: DataFrame, path: str) -> int:
    """Write a report as a folder with one UTF-8 CSV file and one header row; skip it if empty.

    Reports have at most a row per product, so one task can write them; it reads
    rows that are computed by then.
    Returns the number of rows written (0 means nothing was written).
    """
    df = df.persist()
    try:
        n = df.count()
        if n == 0:
            return 0
        (df.coalesce(1).write.mode("overwrite").option("header", True).option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("encoding", "UTF-8").csv(path))
        return n
    finally:
        df.unpersist()
