"""Column binding, CSV round trips, white space stripping and digit parsing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cartlens.functions import digits_to_long, round1, strip_text
from cartlens.sources.csv import export_csv, read_csv


def test_strip_matches_python(spark):
    samples = [" a ", "\t\nb ", "　c ", "\x1cd\x1f", "inner  space ", "", "   ", "​e"]
    got = [r[0] for r in spark.createDataFrame([(s,) for s in samples], "s string")
           .select(strip_text("s")).collect()]
    assert got == [s.strip() for s in samples]


def test_round_half_even_on_binary_values(spark):
    vals = [0.25, 0.35, 1.45, 2.675, -0.05, 95.05]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "v double").select(round1("v")).collect()]
    import numpy as np
    assert got == [float(np.rint(v * 10) / 10) for v in vals]


def test_digits_in_any_script(spark):
    codes = ["123", "007", "１２３", "١٢", "12a", "", " 1", None, "99999999999999999999"]
    got = [r[0] for r in spark.createDataFrame([(c,) for c in codes], "c string")
           .select(digits_to_long("c")).collect()]
    assert got == [123, 7, 123, 12, None, None, None, None, None]


def test_csv_round_trip_with_quotes_and_reordered_columns(spark):
    folder = tempfile.mkdtemp(prefix="cartlens-csv-")
    path = os.path.join(folder, "products.csv")
    # Made-up catalogue rows with quotes, commas and tab padding.
    with open(path, "w", encoding="utf-8") as f:
        f.write('aisle_id,product_name,product_id,department_id\n')
        f.write('1,"Milk, ""whole""",10,2\n')
        f.write('2,"\tTea ",11,\n')
        f.write('3,NA,12,4\n')
    df = read_csv(spark, path, {"product_id": "bigint", "product_name": "string", "aisle_id": "int",
                                "department_id": "int"})
    rows = sorted(df.collect())
    assert rows[0].product_name == 'Milk, "whole"' and rows[0].product_id == 10
    assert rows[1].product_name == "\tTea " and rows[1].department_id is None
    assert rows[2].product_name == "NA"
    out = os.path.join(folder, "out")
    assert export_csv(df, out) == 3
    back = read_csv(spark, out, {"product_name": "string"})
    assert sorted(r.product_name for r in back.collect()) == sorted(r.product_name for r in rows)
    assert export_csv(df.where(F.lit(False)), os.path.join(folder, "empty")) == 0
    assert not os.path.exists(os.path.join(folder, "empty"))
