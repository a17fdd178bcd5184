"""Stored intermediate tables shared by many jobs: the fact and the product table.

Both are written once per input state into the shared output folder and read
back by every job that needs them, which cuts the lineage (no job recomputes
the fact's joins and dedupe) and survives executor loss.  The input state is
a fingerprint of the input files' sizes and modification times, so changed
inputs give a fresh build and unchanged inputs are never rebuilt.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cartlens import runtime
from cartlens.config import Economics
from cartlens.operators import fact as fact_ops
from cartlens.operators import products as product_ops
from cartlens.sources.tables import Tables

#: Part of every stored table's path; raise it when the layout or the logic of a stored table changes.
LAYOUT = 4
#: Names stay in a dictionary however large the catalogue is; by default one above 1 MB is given up for plain text.
STORED = {"compression": "zstd", "parquet.dictionary.page.size": str(32 << 20)}
FACT_INPUTS = ("train_lines", "prior_lines", "products", "aisles", "departments", "basket_orders")


def input_fingerprint(spark: SparkSession, tables: Tables, names=FACT_INPUTS) -> str:
    """Hash of the size and modification time of every file of the named inputs."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha1(tables.data_dir.encode())
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(tables.path(name))
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            h.update(f"{name}:absent".encode())
            continue
        files = fs.listFiles(path, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath()}:{st.getLen()}:{st.getModificationTime()}")
        h.update(f"{name}:{sorted(entries)}".encode())
    return h.hexdigest()[:16]


def _cached(spark: SparkSession, tables: Tables, name: str, build) -> DataFrame:
    runtime.ensure_checkpoint_dir(spark)
    base = f"{runtime.shared_root(spark)}/cache-{LAYOUT}/{runtime.input_tag(tables.data_dir)}/{name}"
    path = f"{base}/{input_fingerprint(spark, tables)}"
    if not runtime.path_exists(spark, f"{path}/_SUCCESS"):
        build().write.mode("overwrite").options(**STORED).parquet(path)
    return spark.read.parquet(path)


def stored_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact of ``data_dir``, built once per input state."""
    tables = Tables(spark, data_dir)
    return _cached(spark, tables, "fact", lambda: fact_ops.build_fact(tables))


def stored_dated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact with the time and kind of each order, built once per input state."""
    tables = Tables(spark, data_dir)
    return _cached(spark, tables, "dated-lines", lambda: fact_ops.build_dated_fact(tables))


def stored_strategy(spark: SparkSession, data_dir: str, econ: Economics = Economics()) -> DataFrame:
    """The product strategy table of ``data_dir`` with the given economics, built once per input state."""
    tables = Tables(spark, data_dir)
    key = f"strategy-{econ.price}-{econ.margin}-{econ.uplift}-{econ.discount}"
    return _cached(spark, tables, key,
                   lambda: product_ops.product_strategy(stored_fact(spark, data_dir), econ))


def stored_baskets(spark: SparkSession, data_dir: str, top_n: int = 100) -> DataFrame:
    """Baskets of the ``top_n`` best sellers, built once per input state."""
    from cartlens.operators import mining
    tables = Tables(spark, data_dir)
    return _cached(spark, tables, f"baskets-{top_n}", lambda: mining.build_baskets(
        stored_fact(spark, data_dir), mining.top_names(stored_strategy(spark, data_dir), top_n)))


def stored_itemsets(spark: SparkSession, data_dir: str, params) -> DataFrame:
    """Frequent itemsets for the mining parameters, built once per input state."""
    from cartlens.operators import mining
    tables = Tables(spark, data_dir)
    key = f"itemsets-{params.algorithm}-{params.top_n}-{params.min_support}-{params.max_len}"
    return _cached(spark, tables, key, lambda: mining.mine_itemsets(
        stored_baskets(spark, data_dir, params.top_n), params))


def stored_rules(spark: SparkSession, data_dir: str, params) -> DataFrame:
    """Scored association rules for the mining parameters, built once per input state."""
    from cartlens.operators import mining
    tables = Tables(spark, data_dir)
    key = f"rules-{params.algorithm}-{params.top_n}-{params.min_support}-{params.max_len}-{params.min_confidence}-{params.min_lift}"
    return _cached(spark, tables, key, lambda: mining.association_rules(
        stored_itemsets(spark, data_dir, params), params.min_confidence, params.min_lift))


def stored_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed reorder model rows, built once per input state."""
    from cartlens.operators import reorder
    tables = Tables(spark, data_dir)
    return _cached(spark, tables, "training-rows",
                   lambda: reorder.training_rows(reorder.reorder_features(stored_fact(spark, data_dir))))


def stored_split(spark: SparkSession, data_dir: str, params) -> DataFrame:
    """Model rows with their train/test side, built once per input state and seed."""
    from cartlens.operators import reorder
    tables = Tables(spark, data_dir)
    return _cached(spark, tables, f"split-{params.seed}-{params.test_fraction}",
                   lambda: reorder.stratified_split(stored_training_rows(spark, data_dir),
                                                    params.test_fraction, params.seed))


def stored_predictions(spark: SparkSession, data_dir: str, params) -> tuple[DataFrame, DataFrame]:
    """Test-side predictions of the four models and the forest's importances, fitted once per input state."""
    from cartlens.operators import models
    tables = Tables(spark, data_dir)
    key = f"models-{params.seed}-{params.test_fraction}-{params.knn_k}"
    imp_path = f"{runtime.shared_root(spark)}/cache-{LAYOUT}/{runtime.input_tag(data_dir)}/{key}-importances/" \
               f"{input_fingerprint(spark, tables)}"
    holder = {}

    def build():
        preds, imps = models.fit_and_predict(stored_split(spark, data_dir, params), params)
        imps.write.mode("overwrite").parquet(imp_path)
        holder["imp"] = True
        return preds

    preds = _cached(spark, tables, key, build)
    if not runtime.path_exists(spark, f"{imp_path}/_SUCCESS"):
        models.fit_and_predict(stored_split(spark, data_dir, params), params)[1].write.mode(
            "overwrite").parquet(imp_path)
    return preds, spark.read.parquet(imp_path)
