"""Allow and block rules for URLs.

Every rule is a regular expression with the literal words that any matching
URL must contain. A rule is filed under the rarest of its words, counted over
the URLs at hand; the words of a URL then fetch the few rules filed under
them, and only those run their expression. All of it is joins, aggregates and
built-in functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RULES = T.StructType([
    T.StructField("rule", T.StringType()), T.StructField("pattern", T.StringType()),
    T.StructField("words", T.ArrayType(T.StringType())), T.StructField("rank", T.IntegerType()),
    T.StructField("verdict", T.StringType())])

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = str.maketrans(_UPPER, _UPPER.lower())

#: Host or path words, in any case, of sites that carry no prose worth learning from.
JUNK_WORDS = (
    "bet", "bets", "betting", "casino", "casinos", "cialis", "escort", "escorts", "gambling", "jackpot", "payday", "pills", "poker",
    "porn", "porno", "roulette", "slots", "spam", "torrent", "torrents", "viagra", "warez", "xxx",
)


def site_rule(rule: str, verdict: str) -> tuple:
    """A rule ``host/path``: the host and its subdomains, paths that start so."""
    host, _, path = rule.partition("/")
    # the last word of a path may go on in the URL, so it is no whole word there
    sure = re.split("[^0-9A-Za-z]+", host) + re.split("[^0-9A-Za-z]+", path)[:-1]
    return rule, rf"^(?:[^/]*\.)?{re.escape(host)}/{re.escape(path)}", sorted({w.translate(_LOWER) for w in sure if w} or {""}), len(rule), verdict


def word_rule(word: str, verdict: str = "block") -> tuple:
    """A rule without a name that fits any URL with the word, in any case, in host or path."""
    return None, rf"(?i)(?:^|[^0-9a-z]){re.escape(word)}(?:[^0-9a-z]|$)", re.split("[^0-9a-z]+", word.translate(_LOWER)), 0, verdict


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL, both empty if it has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), _UPPER, _UPPER.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Adds host, path, rule and verdict to every row that has a ``url``.

    Of the rules that fit, the one with the highest rank wins (ties: the name,
    then the verdict that sorts last). No fitting rule gives a null rule and
    the default verdict; so does a null URL. Columns of these names in
    ``pages`` are replaced. Equal host and path are judged once.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict")
    sites = (pages.select("host", "path").distinct()
             .withColumn("site", F.concat("host", "path"))
             .select("host", "path", "site", F.explode(F.array_distinct(F.concat(
                 F.split(F.translate("site", _UPPER, _UPPER.lower()), "[^0-9a-z]+"), F.array(F.lit(""))))).alias("word")))
    wanted = rules.select("*", F.explode("words").alias("word")).drop("words")
    seen = sites.join(wanted.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count("*").alias("seen"))
    rare = (wanted.join(seen, "word", "left").groupBy("rule", "pattern", "rank", "verdict")
            .agg(F.min_by("word", F.struct(F.coalesce("seen", F.lit(0)), "word")).alias("word")))
    best = (sites.join(rare, "word").where(F.expr("site rlike pattern")).groupBy("host", "path")
            .agg(F.max(F.struct("rank", "rule", "verdict")).alias("best")))
    return (pages.join(best, ["host", "path"], "left")
            .select(*[pages[c] for c in pages.columns], F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to crawl into the corpus: sites under ``net`` are blocked
    but for the English part of example.net, as is the German part of
    example.com; French paths under ``org`` are allowed. Elsewhere junk words
    in host or path block a page."""
    rules = [site_rule("net/", "block"), site_rule("example.net/en/", "allow"),
             site_rule("example.com/de/", "block"), site_rule("org/fr/", "allow"), *map(word_rule, JUNK_WORDS)]
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge(pages, spark.createDataFrame(rules, RULES)).select("page_id", "host", "path", "rule", "verdict")
