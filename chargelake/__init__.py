"""A Spark lakehouse for electric-vehicle charging, on-site solar and grid prices."""

__version__ = "0.1.0"
