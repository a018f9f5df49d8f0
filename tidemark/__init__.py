"""Clickstream warehouse jobs on Spark: cleansing, loads, retention, PV/UV reports and streams."""

__version__ = "0.1.0"
