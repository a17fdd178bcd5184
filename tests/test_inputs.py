"""Folders that lack tables or columns, several files per table, merging and report files."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cartlens.operators.fact import first_lines
from cartlens.operators.mining import sampled_frequent_pairs
from cartlens.plans import jobs
from cartlens.sources.csv import export_csv
from cartlens.sources.tables import Tables
from tests.fixtures import write_tiny_tables


def tiny(prefix: str) -> str:
    return write_tiny_tables(tempfile.mkdtemp(prefix=f"cartlens-{prefix}-"))


def without_column(folder: str, column: str) -> str:
    """Drop a column from both line tables of a folder that this test made."""
    for name in ("train_lines", "prior_lines"):
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            pq.write_table(pq.read_table(path).drop_columns([column]), path)
    return folder


def test_first_rows_of_several_csv_files(spark):
    folder = tempfile.mkdtemp(prefix="cartlens-csv-")
    os.makedirs(os.path.join(folder, "train_lines.csv"))
    for part, rows in enumerate((range(5), range(5, 15))):  # the later file is the larger one
        with open(os.path.join(folder, "train_lines.csv", f"part-{part}.csv"), "w", encoding="utf-8") as f:
            f.write("order_id,product_id,add_to_cart_order,reordered\n" + "".join(f"{i},1,1,0\n" for i in rows))
    found = first_lines(Tables(spark, folder, fmt="csv").train_lines(), 8).collect()
    assert sorted((r["line_no"], r["order_id"]) for r in found) == [(i + 1, i) for i in range(8)]


def test_report_has_one_header_row(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="cartlens-report-"), "report")
    rows = spark.range(200).repartition(8).select("id", F.lit('a "b", c\nd').alias("name"))
    assert export_csv(rows, folder) == 200
    text = "".join(open(os.path.join(folder, f), encoding="utf-8", newline="").read()
                   for f in os.listdir(folder) if f.endswith(".csv"))
    assert text.count("id,name") == 1 and text.count('"a ""b"", c\nd"') == 200


def test_fact_without_earlier_orders(spark):
    folder, whole = tiny("train"), tiny("all")  # the earlier orders of these tables have no lines
    os.rename(os.path.join(folder, "prior_lines.parquet"), os.path.join(folder, "unused.parquet"))
    alone, both = jobs.build_fact(spark, folder), jobs.build_fact(spark, whole)
    assert sorted(map(tuple, alone.collect())) == sorted(map(tuple, both.collect())) != []


def test_products_without_cart_positions_have_no_bundle_potential(spark):
    found = jobs.product_strategy(spark, without_column(tiny("positions"), "add_to_cart_order"))
    assert found.count() > 0 and found.where("bundle_potential is not null or promotion_priority is null").isEmpty()


def test_strategy_from_ids_and_names_alone(spark):
    folder = tiny("minimal")  # its earlier orders have no lines
    columns = ["product_name", "orders", "units", "product_rank", "product_class"]
    found, whole = jobs.strategy_from_minimal_extract(spark, folder), jobs.product_strategy(spark, folder)
    assert sorted(map(tuple, found.select(*columns).collect())) == sorted(map(tuple, whole.select(*columns).collect()))
    row = found.where("product_name = 'Banana'").first()
    assert (row["reorder_rate"], row["avg_cart_position"], row["aisle"], row["department_id"]) == (0, None, None, None)
    assert found.where("bundle_potential is null").isEmpty()


def test_classifiers_without_reorder_flags_return_no_rows(spark):
    assert jobs.reorder_predictions(spark, without_column(tiny("flags"), "reordered")).isEmpty()


def test_merging_twice_adds_nothing_and_keeps_old_parts(spark):
    folder = tiny("merge")
    first = jobs.merge_lines_into_fact(spark, folder)
    files, pairs = set(first.inputFiles()), sorted(tuple(r) for r in first.select("order_id", "product_id").collect())
    again = jobs.merge_lines_into_fact(spark, folder)
    assert sorted(tuple(r) for r in again.select("order_id", "product_id").collect()) == pairs
    assert files <= set(again.inputFiles())
    expected = jobs.build_fact(spark, folder).select("order_id", "product_id").collect()
    assert pairs == sorted(tuple(r) for r in expected)


def test_merging_follows_changed_earlier_lines(spark):
    folder = tiny("merge-changed")
    pairs = lambda df: sorted(tuple(r) for r in df.select("order_id", "product_id").collect())
    lines = pq.read_table(os.path.join(folder, "train_lines.parquet"))
    pq.write_table(lines.slice(0, 7), os.path.join(folder, "train_lines.parquet"))
    half = pairs(jobs.merge_lines_into_fact(spark, folder))
    pq.write_table(lines.slice(7), os.path.join(folder, "prior_lines.parquet"))
    merged = pairs(jobs.merge_lines_into_fact(spark, folder))
    assert len(merged) > len(half) and merged == pairs(jobs.build_fact(spark, folder))


def test_streamed_sales_do_not_depend_on_the_order_of_files(spark):
    folder = tiny("stream")
    for name in ("train_lines", "prior_lines"):
        path = os.path.join(folder, f"{name}.parquet")
        rows = pq.read_table(path)
        os.rename(path, os.path.join(folder, f"{name}-whole"))
        os.makedirs(path)
        half = rows.num_rows // 2
        # the second half arrives first
        for at, (part, piece) in enumerate(((1, rows.slice(half)), (0, rows.slice(0, half)))):
            pq.write_table(piece, os.path.join(path, f"part-{part}.parquet"))
            os.utime(os.path.join(path, f"part-{part}.parquet"), (1_700_000_000 + at, 1_700_000_000 + at))
    columns = ["product_name", "orders", "units", "avg_cart_position", "reorder_rate"]
    streamed = sorted(tuple(r) for r in jobs.stream_product_sales(spark, folder).select(*columns).collect())
    assert streamed == sorted(tuple(r) for r in jobs.product_sales(spark, folder).select(*columns).collect())


def test_sampled_pairs_are_close_to_the_exact_ones(spark):
    baskets = spark.range(20_000).select(F.col("id").alias("order_id"), F.when(
        F.col("id") % 4 == 0, F.array(F.lit("bread"), F.lit("milk"))).otherwise(F.array(F.lit("tea"))).alias("items"))
    (pair,) = sampled_frequent_pairs(baskets, sample_size=5_000).collect()
    assert pair["items"] == ["bread", "milk"] and abs(pair["support"] - 0.25) < 0.03 and pair["support"] != 0.25
