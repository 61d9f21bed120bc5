"""shelfline: a retail sales, stock and dynamic-pricing lakehouse on Apache Spark.

Raw Parquet files of sales, products, customers, suppliers and daily stock
snapshots are loaded into bronze tables, cleaned and priced from same-day stock
into silver tables, and summarised into gold reports. New sales files can be
folded in one at a time, in catch-up runs, or as a Structured Streaming query.

Layout:

* ``shelfline.sources``   - raw table schemas and reads, the table store
* ``shelfline.functions`` - column expressions (date rules, prices, labels)
* ``shelfline.operators`` - ``DataFrame -> DataFrame`` transforms and reports
* ``shelfline.plans``     - runnable jobs ``(spark, raw_root) -> DataFrame``
* ``shelfline.streaming`` - file-arrival ingestion with Structured Streaming
"""

__version__ = "0.1.0"
