"""tucano: a Spark-native warehouse for visitor statistics.

Feeds (statistical series JSON, dataset catalogs, arrival CSV files and a
visitation event log) are landed in a raw layer, typed into staging tables,
loaded incrementally into two star schemas, and served as KPI time series and
per-series forecasts.  Every job is a DataFrame plan; writes go through
:class:`tucano.plans.warehouse.Warehouse`.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
