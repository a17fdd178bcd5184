"""Jobs that bind the operators to the tables of a data folder, and multi-table pipelines."""
