"""freightledger: parcel-carrier invoice ingestion and analytics on Spark.

Weekly workbook exports are loaded into an append-only raw layer with a load
ledger, curated into typed charge lines and published as spend marts,
anomaly reports and data-quality checks. See ``plans`` for the jobs and
``operators`` for the DataFrame steps they are built from.
"""

__version__ = "0.1.0"
