"""Judge URLs by fixed rules and, where none fits, by path templates.

The URLs of each host form a tree of path segments. A segment that few of the
host's URLs share at its place is variable and becomes a wildcard, so that
`/en/825` and `/en/31` are one template `/en/*`. URLs that a rule decides are
the labelled examples. Sibling templates whose shares of blocked examples do not
differ significantly are pooled, and a template is rejected when its share,
smoothed towards that of its host, is high enough.
"""

from __future__ import annotations

import itertools
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.components import saved

HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A fixed segment is shared by this share of the URLs at its place, and by at
#: least FIXED_URLS.
FIXED_SHARE, FIXED_URLS = 0.02, 3
#: Differences of shares below so many standard errors are chance.
SIGNIFICANT = 2.0
#: Weight of the host's share, in examples, and the share to reject from.
PRIOR_EXAMPLES = 5.0
REJECT_FROM = 0.8


class Rule(NamedTuple):
    """Decides the URLs of a host and its subdomains whose path starts with
    `path`."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """Between the first `://` and `/`, `?`, `#` or the end, with A-Z in lower
    case; empty without one or for null."""
    return F.translate(F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """From the end of the host up to `?`, `#` or the end; empty like it."""
    return F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 2), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as (rule, verdict); null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def with_templates(paths: DataFrame) -> DataFrame:
    """Add `parent` and `template` to `paths` (host, path, n: URLs)."""
    segments = F.split(F.regexp_replace("path", "^/+|/+$", ""), "/+")
    level = saved(paths.withColumns({"segments": segments, "parent": F.lit(""), "template": F.lit("")}), "url-paths")
    left = lambda depth: F.greatest(F.size("segments") - depth, F.lit(0))
    for depth in itertools.count():
        branches = level.where(left(depth) > 0).groupBy("host", "template").agg(F.sum("n").alias("n"))
        if (branches.agg(F.max("n")).first()[0] or 0) < FIXED_URLS:
            break  # no segment from here on can be a fixed one
        segment = F.get("segments", F.lit(depth))
        level = level.withColumn("segment", segment)
        reached = level.where(segment.isNotNull())
        here = reached.groupBy("host", "template").agg(F.sum("n").alias("all"))
        fixed = (
            reached.groupBy("host", "template", "segment")
            .agg(F.sum("n").alias("own"))
            .join(here, ["host", "template"])
            .where((F.col("own") >= FIXED_URLS) & (F.col("own") >= FIXED_SHARE * F.col("all")))
            .select("host", "template", "segment", F.lit(True).alias("fixed"))
        )
        name = F.when(F.col("fixed"), F.col("segment")).otherwise("*")
        level = level.join(fixed, ["host", "template", "segment"], "left").withColumns(
            {
                "parent": F.when(F.col("segment").isNull(), F.col("parent")).otherwise(F.col("template")),
                "template": F.when(F.col("segment").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), name)),
            }
        )
        level = saved(level.drop("fixed", "segment"), "url-paths")
    wildcards = lambda n: F.concat("template", F.repeat(F.lit("/*"), n))
    parent = F.when(left(depth) > 0, wildcards(left(depth + 1))).otherwise(F.col("parent"))
    return level.withColumns({"parent": parent, "template": wildcards(left(depth))}).drop("segments")


def template_verdicts(templates: DataFrame) -> DataFrame:
    """`host, template, verdict` from `templates` (host, parent, template,
    allowed, blocked: labelled URLs, with repeats)."""
    stats = templates.groupBy("host", "parent", "template").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
    labelled = F.col("allowed") + F.col("blocked")
    share = (F.col("blocked") + 0.5) / (labelled + 1)
    siblings = Window.partitionBy("host", "parent").orderBy("share", "template")
    stats = stats.withColumns({"share": share, "variance": share * (1 - share) / (labelled + 1)})
    gap = F.col("share") - F.lag("share").over(siblings)
    apart = gap > SIGNIFICANT * F.sqrt(F.col("variance") + F.lag("variance").over(siblings))
    stats = stats.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0)))
    stats = stats.withColumn("branch", F.sum("apart").over(siblings))
    total = lambda c, *keys: F.sum(c).over(Window.partitionBy(*keys))
    own = lambda c: total(c, "host", "parent", "branch")
    of_host = total("blocked", "host") / F.greatest(total(labelled, "host"), F.lit(1))
    purity = (own("blocked") + PRIOR_EXAMPLES * of_host) / (own(labelled) + PRIOR_EXAMPLES)
    return stats.select("host", "template", F.when(purity >= REJECT_FROM, "block").otherwise("allow").alias("verdict"))


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """`page_id, host, path, rule, verdict` for every row of `pages` (page_id,
    url). `rule` is null where the template decided; a host without labelled
    URLs is allowed. Null URLs have an empty host and path."""
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
    verdict = lambda v: F.sum(F.when(F.col("found.verdict") == v, 1).otherwise(0))
    paths = urls.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), verdict("allow").alias("allowed"), verdict("block").alias("blocked"))
    templates = with_templates(paths)
    judged = templates.join(template_verdicts(templates), ["host", "template"]).select("host", "path", "template", "verdict")
    return urls.join(judged, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "verdict").alias("verdict"),
        "template",
    )


#: Sites and sections decided by hand.
SITE_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), SITE_RULES)
