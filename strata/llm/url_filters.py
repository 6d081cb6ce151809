"""URL filters: block and allow lists of hosts and path prefixes.

A URL is expanded into every combination of a host suffix (the host and its
parent domains) and a path prefix. Each expression is digested, joined to the
rules by a short prefix of the digest, and confirmed by the full digest. Of
the rules that fit, the longest wins, then the one with the longer host, then
a block. The lookup runs once per distinct (host, path), so repeated URLs
cost one expansion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import scan_table

# Rules as (host and path prefix, verdict).
EXAMPLE_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    ASCII letters lower-cased; empty for a URL without ``://`` or NULL."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Rules given in code as a table (``rule``, ``verdict``)."""
    return spark.createDataFrame(list(rules), "rule string, verdict string")


def _expressions(host: Column, path: Column, lengths: Column) -> Column:
    labels = F.split(host, r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    prefixes = F.transform(F.filter(lengths, lambda n: n <= F.length(path)), lambda n: F.substring(path, F.lit(1), n))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def judge_urls(pages: DataFrame, url: str, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the winning rule or NULL) and
    ``verdict`` (its verdict, or ``default``) to every row; input columns of
    these names are replaced. ``rules`` has columns ``rule`` (host, then path
    from the first ``/``) and ``verdict``. A rule fits its host and all
    subdomains if the URL's path starts with the rule's path. An empty rule
    table leaves every row at the default; repeated rows are all kept."""
    digest = F.sha2(F.col("__e"), 256)
    known = rules.where(F.col("rule").isNotNull()).select(
        F.translate(F.regexp_extract("rule", r"(?s)^[^/]*", 0), UPPER, LOWER).alias("__h"),
        F.regexp_extract("rule", r"(?s)^[^/]*(.*)$", 1).alias("__p"),
        F.col("verdict").alias("__v"),
    ).withColumn("__e", F.concat("__h", "__p"))
    # Distinct path lengths among the rules: at most the longest URL's length.
    lengths = [r[0] for r in known.select(F.length("__p")).distinct().collect()]
    coded = known.select(
        F.substring(digest, 1, 8).alias("__short"), digest.alias("__full"),
        F.struct(F.length("__e").alias("size"), F.length("__h").alias("host_size"),
                 (F.col("__v") == "block").alias("blocks"), F.col("__e").alias("rule"),
                 F.col("__v").alias("verdict")).alias("__rule"),
    )
    located = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    lookups = (
        located.select("host", "path").distinct()
        .withColumn("__e", F.explode(_expressions(F.col("host"), F.col("path"), F.array(*map(F.lit, lengths)).cast("array<int>"))))
        .select("host", "path", F.substring(digest, 1, 8).alias("__short"), digest.alias("__mine"))
    )
    winners = (
        lookups.join(coded, "__short").where(F.col("__mine") == F.col("__full"))
        .groupBy(F.col("host").alias("__host"), F.col("path").alias("__path"))
        .agg(F.max("__rule").alias("__rule"))
    )
    found = located.join(winners, (F.col("host") == F.col("__host")) & (F.col("path") == F.col("__path")), "left")
    return found.withColumns({
        "rule": F.col("__rule.rule"), "verdict": F.coalesce(F.col("__rule.verdict"), F.lit(default)),
    }).drop("__host", "__path", "__rule")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page by the example rules."""
    pages = scan_table(spark, tables_dir, "pages", ["page_id", "url"])
    return judge_urls(pages, "url", rule_table(spark, EXAMPLE_RULES)).select(
        "page_id", "host", "path", "rule", "verdict"
    )
