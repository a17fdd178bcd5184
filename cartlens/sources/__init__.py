"""Readers and writers for the basket tables (Parquet or CSV), bound by column name."""

from cartlens.sources.tables import (
    AISLES, CARTS, DEPARTMENTS, LINES, LOOKUPS, ORDERS, PRODUCTS, Tables, read_table,
)
