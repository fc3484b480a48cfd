"""Verdicts on URLs by host and path rules, as a sorted range join.

A rule names a host and the start of a path.  It fits that host and all its
subdomains where the URL's path starts with the rule's; the longest rule wins.

Under one host, the URLs a path rule fits form an interval of the sorted paths,
and such intervals are nested or apart.  Each URL is filed under its host and
every parent domain that has rules, with host labels reversed so that related
hosts sort together.  One sweep over rules and URLs in that order then suffices: the last
rule passed carries the stack of rules that enclose it, and the innermost of
them that the path still starts with is the answer.

A host with very many URLs is dealt over ``SPREAD`` sweeps by a hash of the URL,
each with its own copy of that host's rules.  Only Spark SQL expressions are
used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.sources.tables import read_table

#: Sweeps that share the URLs of one host.
SPREAD = 32
#: Verdict on URLs that no rule fits.
DEFAULT_VERDICT = "allow"

#: Host, start of the path, verdict.
SITE_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in ASCII lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _domain_keys(host: Column) -> Column:
    """Keys of the host and its parent domains: labels reversed, as in ``org.example.www``."""
    labels = F.reverse(F.split(host, r"\."))
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, 1, n), "."))


def _stacked(rules: DataFrame) -> DataFrame:
    """Each distinct rule with the stack of rules around it, outermost first, itself last."""
    keyed = rules.where("host IS NOT NULL AND path IS NOT NULL").select(
        F.element_at(_domain_keys(F.translate("host", _UPPER, _LOWER)), -1).alias("domain"),
        "path", F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"), F.concat("host", "path").alias("rule"), "verdict").alias("found"),
    ).groupBy("domain", "path").agg(F.max("found").alias("found"))
    starts = F.transform(F.sequence(F.lit(0), F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    inner = keyed.select("domain", F.col("path").alias("inner"), F.explode(starts).alias("path"))
    around = inner.join(keyed, ["domain", "path"])
    return around.groupBy("domain", F.col("inner").alias("path")).agg(F.array_sort(F.collect_list(F.struct("path", "found"))).alias("stack"))


def judged_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, host, path, rule, verdict`` per distinct URL of ``pages``.

    ``rules`` has ``host, path, verdict``; rules with a null host or path are
    ignored, and of equal rules the greatest verdict holds.  Of rules of equal
    length the one with the longer host wins.  URLs that no rule fits have a null
    ``rule`` and :data:`DEFAULT_VERDICT`.
    """
    urls = pages.select("url").distinct().select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    stacks = _stacked(rules)
    sweep = F.pmod(F.xxhash64("url"), F.lit(SPREAD)).cast("int")
    sites = stacks.select("domain").distinct()
    filed = urls.select(F.explode(_domain_keys(F.col("host"))).alias("domain"), sweep.alias("sweep"), "path", "url").join(sites, "domain", "left_semi")
    copies = stacks.select("domain", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("sweep"), "path", "stack")
    both = filed.withColumn("is_url", F.lit(1)).unionByName(copies.withColumn("is_url", F.lit(0)), allowMissingColumns=True)
    in_order = Window.partitionBy("domain", "sweep").orderBy("path", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    passed = both.withColumn("stack", F.last("stack", ignorenulls=True).over(in_order)).where("is_url = 1 AND stack IS NOT NULL")
    active = F.filter("stack", lambda s: F.col("path").startswith(s["path"]))
    best = (
        passed.select("url", F.try_element_at(active, F.lit(-1))["found"].alias("found")).where("found IS NOT NULL")
        .groupBy("url").agg(F.max("found").alias("found"))
    )
    return urls.join(best, "url", "left").select(
        "url", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict")
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of :data:`SITE_RULES` on the URL of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    judged = judged_urls(pages, spark.createDataFrame(list(SITE_RULES), "host string, path string, verdict string"))
    # A null URL meets nothing in the join and is judged like one without a host.
    return pages.join(judged, "url", "left").select(
        "page_id", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"),
        "rule", F.coalesce("verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"),
    )
