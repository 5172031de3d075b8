"""URL filters: rules on hosts and paths, found through a blocked Bloom filter.

A rule is a canonical URL, that is a host and a path (``example.com/en/``).  It
fits its host and all subdomains, for URLs whose path starts with the rule's;
the longest fitting rule decides.  A URL fits few possible rules: one for each
parent domain and each rule length.  A Bloom filter of all rules, small enough
to sit in every task, drops nearly all of these; the rest meet the rules in an
exact join, so a false hit of the filter never decides anything.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.bloom import build_bloom
from starloom.session import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host_path(url: str | Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of a URL; both empty without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url",
                default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has the columns host, path and verdict; of repeated rules the
    smallest verdict in sort order holds, and null fields void a rule.  A URL
    that no rule fits has a null rule and the ``default`` verdict; null URLs
    have an empty host and path.  Input columns of the added names are replaced.
    """
    spark = pages.sparkSession
    rules = (rules.filter(F.col("host").isNotNull() & F.col("path").isNotNull())
             .groupBy(F.concat("host", "path").alias("rule"), F.length("path").alias("at"),
                      F.size(F.split("host", "[.]")).alias("labels"))
             .agg(F.min("verdict").alias("rule_verdict")))
    n, lengths, most_labels = rules.agg(F.count(F.lit(1)), F.collect_set("at"),
                                        F.coalesce(F.max("labels"), F.lit(0))).first()
    hashed = rules.select(F.xxhash64("rule").alias("key"))
    bloom = spark.sparkContext.broadcast(build_bloom(hashed, "key", n))
    lengths = sorted(lengths, reverse=True)

    @F.pandas_udf("array<string>")
    def possible_rules(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        keys, ends = [], []
        for host, path in zip(hosts, paths):
            labels = host.split(".")
            # No rule has more labels than the longest.
            keys += [".".join(labels[i:]) + path[:k] for i in range(max(0, len(labels) - most_labels), len(labels))
                     for k in lengths if k <= len(path)]
            ends.append(len(keys))
        # Spark's xxhash64 is XXH64 of the UTF-8 bytes with seed 42.
        hashes = np.fromiter((xxhash.xxh64_intdigest(k, 42) for k in keys), np.uint64, len(keys))
        hit = bloom.value.test(hashes)
        return pd.Series([[k for k, h in zip(keys[a:b], hit[a:b]) if h]
                          for a, b in zip([0, *ends], ends)], dtype=object)

    rest = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    host, path = url_host_path(F.col(f"`{url}`"))
    judged = pages.select(F.struct(*rest).alias("page"), host.alias("host"), path.alias("path"))
    decided = (judged.select("host", "path").distinct()
               .select("host", "path", F.explode(possible_rules("host", "path")).alias("rule"))
               .join(rules, "rule")
               .groupBy("host", "path")
               .agg(F.max_by(F.struct("rule", "rule_verdict"),
                             F.struct(F.length("rule"), "rule")).alias("best")))
    return (judged.join(written(decided, "url-verdicts"), ["host", "path"], "left")
            .select("page.*", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict")))


#: Host, path and verdict of the site rules for the crawl.
SITE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"),
              ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
              ("net", "/fr/", "block")]


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the url of every page by the site rules."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
