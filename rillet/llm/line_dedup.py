"""Drop boilerplate lines by how common they are on their own site.

A line is boilerplate where the share of its site's other pages that contain it
is over a ratio, so a menu is dropped from the site that repeats it and a quote of
it elsewhere stays. The share is smoothed: one more page with the line says little,
as it may be a copy of the whole page. Everything is counted over all pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def drop_site_boilerplate(pages: DataFrame, max_ratio: float = 0.01, unseen: float = 100) -> DataFrame:
    """`pages` (id, host, text) without the lines that more than `max_ratio` of
    their host's other pages contain: `id, host, text, n_lines, n_dropped`.
    Every host counts as having `unseen` more pages, without the line. At the
    defaults, three pages are enough on a host of up to 100, and two never are.

    Lines are compared without white space at their ends. Blank lines are
    never dropped, and a line counts once per page. A null host is a host of
    its own; a null text stays null and has no lines. Rows with the same id
    are one page as far as dropping goes: a line dropped from one is dropped
    from all of the same host.
    """
    host = F.coalesce("host", F.lit(""))
    lines = F.split("text", "\n")
    key = lambda line: F.xxhash64(F.trim(line, F.lit(" \t\r\f\x0b")))
    blank = F.xxhash64(F.lit(""))
    keys = F.array_distinct(F.filter(F.transform(lines, key), lambda k: k != blank))
    seen = pages.select("id", host.alias("site"), F.explode(keys).alias("line"))
    totals = pages.groupBy(host.alias("site")).agg(F.count(F.lit(1)).alias("pages"))
    common = (
        seen.groupBy("site", "line")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") - 1 > max_ratio * unseen)
        .join(totals, "site")
        .where(F.col("n") - 1 > max_ratio * (F.col("pages") - 1 + unseen))
        .select("site", "line")
    )
    drops = seen.join(common, ["site", "line"], "left_semi").groupBy("id", "site").agg(F.collect_set("line").alias("drops"))
    own = (host == F.col("site")) & F.col("id").eqNullSafe(F.col("drop_id"))
    joined = pages.select("id", "host", "text").join(drops.withColumnRenamed("id", "drop_id"), own, "left")
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("drops", key(line)), F.lit(False)))
    n = lambda a: F.greatest(F.size(a), F.lit(0))
    return joined.select(
        "id",
        "host",
        F.when(F.col("drops").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        n(lines).alias("n_lines"),
        F.when(F.col("drops").isNull(), 0).otherwise(n(lines) - n(kept)).alias("n_dropped"),
    )


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the boilerplate lines of their source."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    cleaned = drop_site_boilerplate(docs.select(F.col("doc_id").alias("id"), F.col("source").alias("host"), "text"))
    return cleaned.withColumnsRenamed({"id": "doc_id", "host": "source"})
