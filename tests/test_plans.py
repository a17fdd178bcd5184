"""Physical plan shape of the fact build and invariance of results to partitioning."""

from __future__ import annotations

import contextlib
import io

from cartlens.operators import fact as fact_ops
from cartlens.operators import products, reports
from cartlens.sources.tables import Tables
from tests.oracle import assert_same


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    tables = Tables(spark, sf001)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = products.product_strategy(fact_ops.build_fact(tables)).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        b = products.product_strategy(fact_ops.build_fact(tables))
        assert_same(b, a, ["product_name"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_dated_fact_deals_lines_once(spark, sf001):
    tables = Tables(spark, sf001)
    dated = fact_ops.build_dated_fact(tables)
    # one exchange for the lines and one for the order headers, as for the fact itself
    assert _plan(dated).count("Exchange hashpartitioning(order_id") == 2
    assert dated.select(*fact_ops.FACT_COLUMNS).exceptAll(fact_ops.build_fact(tables)).isEmpty()
    assert dated.where("placed_at is not null").count() > 0


def test_reports_do_not_repeat_lines_to_count_them(spark, sf001):
    fact = fact_ops.build_fact(Tables(spark, sf001))
    rules = spark.createDataFrame([], "rule string")
    for report in (reports.demand_rollup(fact, "department"),
                   reports.headline_kpis(fact, reports.basket_sizes(fact), rules)):
        assert "Expand" not in _plan(report)
