"""shopstar: a retail sales warehouse built on Spark DataFrames.

Staged order, customer and product rows (CSV loads and JSON product feeds) are
deduplicated by key, merged into a star schema of customer, product, order and
date dimensions around a sales fact, checked for key and column limits, and
reported on with DataFrames and Spark SQL.
"""

__all__ = ["session", "schema"]
