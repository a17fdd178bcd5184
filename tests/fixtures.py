"""Small hand-made basket tables written as Parquet for tests.

Every row here is made up for the tests: it exercises duplicates, padded and
blank names, two ids sharing a name, an unknown product, an order without a
header, an unknown department and ties in units.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

PRODUCTS = [(1, "Banana", 1, 1), (2, " Milk ", 2, 2), (3, "Bread", 3, 3), (4, "Eggs", 4, 2), (5, "Milk", 2, 2),
            (6, "  ", 1, 1), (7, "Banana Chips", 5, 4), (8, "Tea", 99, 99), (9, "Unsold", 1, 1)]
AISLES = [(1, "fruit"), (2, "milk"), (3, "bread"), (4, "eggs"), (5, "chips")]
DEPARTMENTS = [(1, "produce"), (2, "dairy"), (3, "bakery"), (4, "snacks")]
LINES = [(1, 1, 1, 1), (1, 2, 2, 1), (1, 3, 3, 0), (2, 1, 1, 1), (2, 2, 2, 0), (2, 3, 3, 1), (2, 1, 4, 0),
         (3, 1, 1, 1), (3, 2, 2, 1), (3, 5, 3, 0), (4, 1, 1, 0), (4, 4, 2, 1), (5, 3, 1, 0), (5, 4, 2, 0),
         (6, 1, 1, 1), (6, 7, 2, 0), (7, 8, 1, 0), (8, 6, 1, 0), (8, 42, 2, 0)]
ORDERS = [(1, 10, 0, 9, None), (2, 10, 0, 9, 7.0), (3, 11, 1, 14, None), (4, 11, 1, 9, 14.0),
          (5, 12, 6, 18, None), (6, 12, 0, 9, 1.0), (8, 13, 2, 8, None)]
CARTS = [(1, ["Milk"]), (2, ["Milk", "Eggs"]), (3, ["Milk", "Tea"]), (4, ["Tea"]), (5, []),
         (6, ["Milk", "Bread", "Eggs"]), (7, None), (8, ["Milk", None, "Milk"])]


def _write(folder: str, name: str, schema: pa.Schema, rows: list[tuple]) -> None:
    cols = list(zip(*rows)) if rows else [[] for _ in schema]
    table = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(schema, cols)})
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def write_tiny_tables(folder: str) -> str:
    i64, i32, s, f64 = pa.int64(), pa.int32(), pa.string(), pa.float64()
    line = pa.schema([("order_id", i64), ("product_id", i64), ("add_to_cart_order", i32), ("reordered", i32)])
    _write(folder, "products", pa.schema([("product_id", i64), ("product_name", s), ("aisle_id", i32),
                                          ("department_id", i32)]), PRODUCTS)
    _write(folder, "aisles", pa.schema([("aisle_id", i32), ("aisle", s)]), AISLES)
    _write(folder, "departments", pa.schema([("department_id", i32), ("department", s)]), DEPARTMENTS)
    _write(folder, "train_lines", line, LINES)
    _write(folder, "prior_lines", line, [])
    _write(folder, "basket_orders", pa.schema([("order_id", i64), ("user_id", i64), ("order_dow", i32),
                                               ("order_hour_of_day", i32), ("days_since_prior_order", f64)]),
           ORDERS)
    _write(folder, "carts", pa.schema([("cart_id", i64), ("items", pa.list_(s))]), CARTS)
    return folder
