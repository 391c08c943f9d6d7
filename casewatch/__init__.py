"""casewatch: disease-surveillance analytics on Spark.

Monthly case counts reported by health facilities are cleaned into a fact
table and turned into the tables a surveillance dashboard shows: trends,
rankings, anomaly flags, district risk tiers, stationarity tests, forecasts
and model scorecards. Every operator takes and returns Spark DataFrames, so
the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
