"""farelens: airfare analytics on Apache Spark.

The package profiles tables of flight offers, summarises fares by carrier, route,
cabin and time of day, finds outliers, correlations and target leakage, builds
features, trains and compares fare models, and prices whole tables of itinerary
requests. Every operator is a DataFrame-to-DataFrame function or a Spark ML stage,
so the work is planned by Catalyst and runs across a cluster.

Layout:

- ``functions``: column expressions (clock hours, day periods, labels, prices).
- ``sources``: readers for offer tables, raw CSV feed lines and stored artifacts.
- ``operators``: profiling, market aggregates, statistics, joins and lookups.
- ``ml``: the train/test split, fitted encoders, fare models and metrics.
- ``streaming``: continuous feed upserts and continuous quoting.
- ``plans``: the named jobs, each a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
