"""cartlens: grocery basket analytics as Spark DataFrame operators.

From order lines and a product catalogue the library builds a cleaned fact
table, scores products for restocking, markdown and promotion, summarises
demand, mines association rules, recommends products for tables of carts,
clusters products and benchmarks reorder classifiers.  Every operator is a
function from DataFrames to DataFrames; ``cartlens.plans.jobs`` wires them to
the Parquet tables of a data folder.
"""

__version__ = "0.1.0"
