"""stockyard: a Spark-native warehouse for daily equity prices.

Raw price bars and company profiles are cleaned, loaded into a star schema on
Parquet with type-2 company history, and turned into reports, stored
summaries, dashboard datasets, data-quality checks and maintenance jobs. Every
step is a DataFrame transformation, so the work is planned by Catalyst and
spread over the cluster.
"""

__version__ = "0.1.0"
