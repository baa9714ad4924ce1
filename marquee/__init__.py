"""marquee: film-catalog ingestion and analytics on Apache Spark.

Raw movie observations land in a bronze table; the library cleans them into a silver table
(one best observation per movie), keeps the raw table compact, and derives saved reports,
dashboard measures, workbook summaries, scenario scores and published extracts, all as
DataFrame plans that Spark distributes.
"""

__version__ = "0.1.0"
