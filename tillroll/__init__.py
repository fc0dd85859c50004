"""tillroll: retail ETL and sales analytics on Spark.

Raw retail sources (an operational users table, card-detail documents, a store API, a product
sheet, sale-time records and the orders table) are landed, cleaned with native column
expressions, conformed into a star schema with key checks and backfill, and queried by business
reports, streaming jobs and analytics.
"""

__version__ = "0.1.0"
