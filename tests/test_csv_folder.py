"""Jobs on folders of CSV files, with a shop's own settings, and jobs that list or export rows."""

from __future__ import annotations

import os
import tempfile
from dataclasses import replace

import pandas as pd
import pytest

from cartlens.config import Economics, Mining
from cartlens.plans import jobs
from cartlens.sources.tables import MissingInputError
from tests.fixtures import write_tiny_tables


@pytest.fixture(scope="module")
def folders():
    """The same small tables as Parquet and, with columns in another order, as CSV."""
    parquet, csv = write_tiny_tables(tempfile.mkdtemp(prefix="cartlens-tables-")), tempfile.mkdtemp(prefix="cartlens-csv-")
    for name in ("train_lines", "prior_lines", "products", "aisles", "departments", "basket_orders"):
        table = pd.read_parquet(f"{parquet}/{name}.parquet", dtype_backend="numpy_nullable")
        table[table.columns[::-1]].assign(note="x").to_csv(f"{csv}/{name}.csv", index=False)
    return parquet, csv


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_csv_gives_the_same_products(spark, folders):
    parquet, csv = folders
    assert rows(jobs.product_strategy(spark, csv)) == rows(jobs.product_strategy(spark, parquet)) != []


def test_settings_change_money_but_not_ranks(spark, folders):
    usual = jobs.product_strategy(spark, folders[1]).toPandas()
    own = jobs.product_strategy(spark, folders[1], Economics(price=8.0, margin=0.25, discount=0.2, uplift=0.4)).toPandas()
    same = ["product_name", "orders", "units", "product_class", "restock_priority", "markdown_risk"]
    pd.testing.assert_frame_equal(usual[same], own[same])
    assert own.estimated_revenue.tolist() == (own.units * 8.0).tolist()
    gain = own.units * 8.0 * 0.4
    assert own.promo_profit_gain.tolist() == pytest.approx((gain * 0.25 - gain * 0.2).tolist())


def test_both_algorithms_give_equal_rules(spark, folders):
    params = Mining(top_n=4, min_support=0.1, min_confidence=0.2, min_lift=0.5)
    found = [rows(jobs.mine_basket_rules(spark, folders[1], replace(params, algorithm=a)).drop("rule_rank"))
             for a in ("apriori", "fpgrowth")]
    assert found[0] == found[1] != []


def test_optional_files_may_be_missing(spark, folders):
    alone = tempfile.mkdtemp(prefix="cartlens-alone-")
    for name in ("train_lines", "products"):
        pd.read_csv(f"{folders[1]}/{name}.csv", dtype=str, keep_default_na=False).to_csv(f"{alone}/{name}.csv", index=False)
    found = jobs.product_strategy(spark, alone)
    assert found.count() > 0 and found.where("aisle is not null or department is not null").isEmpty()
    with pytest.raises(MissingInputError, match="products"):
        lines_only = tempfile.mkdtemp(prefix="cartlens-lines-")
        pd.read_csv(f"{alone}/train_lines.csv").to_csv(f"{lines_only}/train_lines.csv", index=False)
        jobs.product_strategy(spark, lines_only)


def test_headers_of_orders_with_lines(spark, folders):
    found = {r.order_id for r in jobs.order_attributes(spark, folders[0]).collect()}
    assert found == {1, 2, 3, 4, 5, 6, 8}


def test_blend_takes_the_first_lines_of_both_tables(spark, sf001):
    found = jobs.blend_lines(spark, sf001).count()
    latest, earlier = (spark.read.parquet(f"{sf001}/{n}_lines.parquet").count() for n in ("train", "prior"))
    assert found == min(27_000, latest) + min(33_000, earlier)


def test_top_actions_name_the_heads_of_the_lists(spark, sf001):
    found = jobs.top_actions(spark, sf001).collect()
    text = " ".join(str(v) for r in found for v in r)
    assert jobs.stock_up_list(spark, sf001).first().product_name in text
    assert jobs.sale_candidates(spark, sf001).first().product_name in text
    assert jobs.mine_basket_rules(spark, sf001).where("rule_rank = 1").first().rule in text
