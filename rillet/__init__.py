"""rillet: validate, number, count and archive message streams on Spark.

The library turns topic records (partition, offset, timestamp, bytes) into
checked order rows, running numbers and per-key counts, and writes them to
rolled text archives and keyed tables. Every operator is a DataFrame to
DataFrame function, so one definition serves batch tables and Structured
Streaming queries alike.
"""

__version__ = "0.1.0"
