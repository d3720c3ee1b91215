"""pacekit: intraday pacing of agreement volume on Spark.

The library turns raw agreement, agent and load tables into a dense hourly panel per
source, labels each day by the time since the last bulk intake of new clients, and
forecasts hourly counts and day totals with median lookups and exact nearest-neighbour
models.  Models are compared through walk-forward back-tests and promotion gates, and a
live view publishes expected, actual and delta figures in batch or as a stream.

Every operator is a DataFrame -> DataFrame function; fitted models are DataFrames.
"""

__all__ = ["config"]
