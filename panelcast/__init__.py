"""panelcast: time-series panel analytics on Spark.

Operators are plain functions from DataFrame to DataFrame that compose with
``DataFrame.transform``.  Jobs in :mod:`panelcast.plans` read the raw tables
of a data folder and return result DataFrames; nothing is collected to the
driver except fitted models and small per-feature summaries.
"""

__version__ = "0.1.0"
