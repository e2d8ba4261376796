"""weekcast: weekly retail demand seasonality on Spark.

The library reads weekly sales feeds, cleans product categories, builds
regular weekly series, decomposes them into trend and season, groups
categories that move together, forecasts each group with Holt-Winters
smoothing and writes the results to tables.  Every operator is a
``DataFrame -> DataFrame`` function over long tables keyed by series, so one
plan handles one series or millions of them.
"""

__all__ = ["sources", "functions", "operators", "plans", "sinks", "streaming"]
