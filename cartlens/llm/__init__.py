"""Operators for preparing text corpora: cleaning, de-duplicating, mixing, encoding and searching."""
