"""Judging URLs by nested host and path rules, with Spark SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.columns import ASCII_CAPITALS, ASCII_SMALL
from tillroll.sources.tables import read_table

# Host, path and verdict of each rule of the crawl.
CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash,
    with small ASCII letters; empty where there is none."""
    host = F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 1), F.lit(""))
    return F.translate(host, ASCII_CAPITALS, ASCII_SMALL)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\.", -1))


def _key(labels: Column) -> Column:
    """Labels from the top-level domain down, each closed by a dot. The keys of
    a host's subdomains are then exactly those that start with its own key: an
    interval of the sorted keys."""
    return F.concat(F.array_join(labels, "."), F.lit("."))


def _open_rules(rules: DataFrame) -> DataFrame:
    """For each host that has rules, its key and all rules that are open where
    its interval starts: its own and those of the hosts above it."""
    own = (rules.select(_labels(F.col("host")).alias("labels"),
                        F.struct(F.char_length(F.concat("host", "path")).alias("length"),
                                 F.char_length("host").alias("host_length"),
                                 _key(_labels(F.col("host"))).alias("key"),
                                 "path", F.concat("host", "path").alias("rule"), "verdict").alias("rule"))
           .groupBy("labels").agg(F.collect_set("rule").alias("own")))
    above = own.select("labels", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("labels")), lambda n: F.slice("labels", 1, n))).alias("above"))
    return (above.join(own.select(F.col("labels").alias("above"), "own"), "above")
            .groupBy("labels").agg(F.flatten(F.collect_list("own")).alias("open"))
            .select(F.col("labels")[0].alias("top"), _key(F.col("labels")).alias("key"), "open"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Give every page the verdict of the longest rule that fits its ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains where the path starts with the rule's; the longest text of
    host and path wins, then the longer host. Pages without a fitting rule, and
    those with a null or scheme-less url, get a null ``rule`` and the ``default``
    verdict. Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``,
    one row per row of ``pages``, repeated ones included.

    Rules and pages are merged in the order of their keys. As the intervals of
    hosts are nested or apart, the rule host that started last before a page
    knows every rule still open there. The sweep runs per top-level domain and
    slice of pages: the few rules go to every slice, so a domain with most of
    the pages is shared among many tasks.
    """
    slices = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    stops = urls.select(
        _labels(F.col("host"))[0].alias("top"),
        F.pmod(F.xxhash64("page_id", "host", "path"), F.lit(slices)).cast("int").alias("slice"),
        _key(_labels(F.col("host"))).alias("key"), F.lit(1).alias("is_page"),
        "page_id", "host", "path")
    starts = (_open_rules(rules)
              .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
              .withColumn("is_page", F.lit(0)))
    sweep = (Window.partitionBy("top", "slice").orderBy("key", "is_page")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = (stops.unionByName(starts, allowMissingColumns=True)
              .withColumn("open", F.last("open", ignorenulls=True).over(sweep))
              .where("is_page = 1"))
    fits = F.filter("open", lambda r: F.col("key").startswith(r["key"])
                    & F.col("path").startswith(r["path"]))
    best = F.array_max(fits)
    return (merged.withColumn("best", best)
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's verdict under the rules of the crawl."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)
