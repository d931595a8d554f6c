"""Train-delay analytics on Spark: load live feed snapshots into a warehouse and build reports."""

__version__ = "0.1.0"
