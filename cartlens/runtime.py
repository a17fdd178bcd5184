"""Session-level helpers: the shared working folder and versioned tables.

Tables written by jobs live under one root folder.  The root comes from the
session setting ``cartlens.output.dir`` or, failing that, from the cluster's
``spark.checkpoint.dir`` (a folder every executor can reach).  Only in local
mode, when neither is set, a fresh temporary folder is taken.

A table is a folder of numbered versions (``v00000001`` ...).  A version is
visible once Spark's committer has written its ``_SUCCESS`` marker, so a
reader always sees one whole version and never a half-written one.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_OUTPUT_KEY = "cartlens.output.dir"


def shared_root(spark: SparkSession) -> str:
    """Root folder for tables and stream checkpoints."""
    root = spark.conf.get(_OUTPUT_KEY, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not ckpt:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or cartlens.output.dir) to a folder shared by the cluster"
            )
        ckpt = tempfile.mkdtemp(prefix="cartlens-")
        spark.sparkContext.setCheckpointDir(ckpt)
    root = ckpt.rstrip("/") + "/cartlens"
    spark.conf.set(_OUTPUT_KEY, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    if spark.sparkContext.getCheckpointDir():
        return
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")


def input_tag(path: str) -> str:
    """Short stable tag of an input folder, used to keep outputs of different inputs apart."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:10]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (overwriting it)."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(str(line))
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def committed_versions(spark: SparkSession, table_path: str) -> list[str]:
    """Version folders of a table whose write finished, oldest first."""
    out = []
    for name in list_children(spark, table_path):
        if name.startswith("v") and path_exists(spark, f"{table_path}/{name}/_SUCCESS"):
            out.append(name)
    return out


def latest_version(spark: SparkSession, table_path: str) -> str | None:
    versions = committed_versions(spark, table_path)
    return f"{table_path}/{versions[-1]}" if versions else None


def write_version(df: DataFrame, table_path: str, version: int | None = None,
                  fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of the table at ``table_path`` and return its folder.

    Older versions stay readable until the new one is committed, so readers
    never see a mix.  With ``version`` given the write is idempotent: an
    already committed version with that number is left as it is.
    """
    spark = df.sparkSession
    if version is None:
        existing = [int(v[1:]) for v in list_children(spark, table_path) if v.startswith("v") and v[1:].isdigit()]
        version = (max(existing) + 1) if existing else 1
    target = f"{table_path}/v{version:08d}"
    if path_exists(spark, f"{target}/_SUCCESS"):
        return target
    df.write.mode("overwrite").format(fmt).save(target)
    return target


def read_latest(spark: SparkSession, table_path: str, schema=None) -> DataFrame | None:
    path = latest_version(spark, table_path)
    if path is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder by columns, which takes much less room than a checkpoint."""
    folder = f"{shared_root(df.sparkSession)}/stored/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def sent_if_few(df: DataFrame, most: int) -> DataFrame:
    """``df``, sent to every task of a join if it has at most ``most`` rows, else joined as Spark sees fit."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers (like ``spark-submit --py-files``).

    Stages that run Python on executors (grouped pandas functions) need the
    package there; it is zipped once per application and added to the context.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zip_path = os.path.join(tempfile.mkdtemp(prefix="cartlens-lib-"), "cartlens.zip")
    with zipfile.ZipFile(zip_path, "w") as zf:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zip_path)
    _SHIPPED.add(app)
