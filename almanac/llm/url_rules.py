"""URL filter: listed host and path rules, then rules mined from labelled pages.

A listed rule decides for its host and all subdomains. For all other URLs, FP-growth
finds combinations of URL tokens that are frequent among pages labelled bad; without
other labels, the verdicts of the listed rules are the labels. Only combinations with
enough support and confidence become rules, and a URL is blocked when it holds all
tokens of one. Rules are found through an inverted index on their rarest token, so no
URL is compared with every rule.

The number of combinations stays small: tokens that always occur together count as
one, and a rule is left out when a part of it is as sure. FP-growth lists all
combinations of a URL's tokens. Where URLs have more than LISTED_TOKENS telling ones,
combinations are grown token by token instead, and only while they can still give a
rule. Both ways find the same rules.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.storage import materialize

# (host, path prefix, verdict)
LISTED_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
LEAST_CONFIDENCE = 0.9
LEAST_PAGES = 25
LISTED_TOKENS = 8
BAD = "=bad"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without '://'."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def listed_rule(host: Column, path: Column, rules=LISTED_RULES) -> tuple[Column, Column]:
    """The longest fitting rule as text and its verdict, null where none fits."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, rule_path, rule_verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = F.when(fits, rule_host + rule_path).otherwise(name)
        verdict = F.when(fits, rule_verdict).otherwise(verdict)
    return name, verdict


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: host:x for parts of the host, path:x for words of the path."""
    parts = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    names = F.transform(F.split(path, r"[/._-]+"), lambda x: F.concat(F.lit("path:"), x))
    return F.array_distinct(F.filter(F.concat(parts, names), lambda x: F.length(x) > 5))


def telling_tokens(labelled: DataFrame, least_pages: int) -> DataFrame:
    """Tokens of at least that many bad pages, one of those with equal evidence."""
    # Tokens with the same pages have the same number and the same sum of page hashes.
    evidence = (labelled.select(F.explode("tokens").alias("token"), "bad", "page")
                .groupBy("token").agg(F.count("*").alias("pages"), F.count_if("bad").alias("bad_pages"),
                                      F.sum(F.col("page").cast("decimal(20,0)")).alias("which")))
    return (evidence.where(F.col("bad_pages") >= least_pages)
            .groupBy("pages", "bad_pages", "which")
            .agg(F.min(F.struct(F.length("token"), "token"))["token"].alias("token"))
            .select("token"))


def shortest_rules(rules: DataFrame) -> DataFrame:
    """The rules of which no part is a rule with at least the same confidence."""
    parts = rules.where(F.size("tokens") > 1).select(
        F.col("tokens").alias("whole"), F.col("confidence").alias("sure"), F.explode("tokens").alias("token"))
    parts = parts.select("whole", "sure", F.array_remove("whole", F.col("token")).alias("tokens"))
    needless = parts.join(rules, "tokens").where(F.col("confidence") >= F.col("sure")).select(F.col("whole").alias("tokens"))
    return rules.join(needless, "tokens", "left_anti")


def listed_combinations(items: DataFrame, least_pages: int) -> DataFrame:
    """All combinations (tokens, pages, freq) of at least that many bad pages, by FP-growth.

    items has sets of tokens (items) with their numbers of pages (freq) and of bad ones (pages).
    pages and freq of a combination are those of the pages with all its tokens.
    """
    good = F.array_repeat("items", (F.col("freq") - F.col("pages")).cast("int"))
    bad = F.array_repeat(F.array_append("items", F.lit(BAD)), F.col("pages").cast("int"))
    rows = materialize(items.select(F.explode(F.concat(good, bad)).alias("items")))
    # Half a page less, as the share times the number of rows is rounded up.
    found = FPGrowth(itemsCol="items", minSupport=(least_pages - 0.5) / rows.count()).fit(rows).freqItemsets
    found = materialize(found.select(F.array_sort("items").alias("items"), "freq"))
    with_bad = found.where(F.array_contains("items", BAD) & (F.size("items") > 1)).select(
        F.array_remove("items", BAD).alias("tokens"), F.col("freq").alias("pages"))
    return with_bad.join(found.withColumnRenamed("items", "tokens"), "tokens")


def grown_combinations(items: DataFrame, least_pages: int) -> DataFrame:
    """Those of the listed combinations of which no part is needlessly long or on bad pages only.

    The others can't be among the shortest rules: one of their parts is as sure. A combination
    is needlessly long when a part of it has the same pages.
    """
    alike = items.groupBy("items").agg(F.sum("freq").alias("freq"), F.sum("pages").alias("pages"))
    grown = materialize(alike.withColumn("token", F.explode("items")).withColumn("tokens", F.array("token")))
    found, open_ones = [], None
    while True:
        counted = (grown.groupBy("tokens").agg(F.sum("pages").alias("pages"), F.sum("freq").alias("freq"))
                   .where(F.col("pages") >= least_pages))
        if open_ones is not None:
            parts = open_ones.select(F.col("tokens").alias("part"), F.col("freq").alias("part_freq"))
            counted = (counted.withColumn("token", F.explode("tokens"))
                       .withColumn("part", F.array_remove("tokens", F.col("token"))).join(parts, "part")
                       .where(F.col("part_freq") > F.col("freq")).groupBy("tokens", "pages", "freq").count()
                       .where(F.col("count") == F.size("tokens")).drop("count"))
        found.append(materialize(counted))
        open_ones = found[-1].where(F.col("pages") < F.col("freq"))
        if open_ones.isEmpty():
            return reduce(DataFrame.unionByName, found)
        grown = materialize(
            grown.join(open_ones.select("tokens"), "tokens")
            .withColumn("token", F.explode(F.filter("items", lambda x: x > F.col("token"))))
            .withColumn("tokens", F.array_append("tokens", F.col("token"))))


def mine_rules(labelled: DataFrame, least_confidence: float = LEAST_CONFIDENCE,
               least_pages: int = LEAST_PAGES) -> DataFrame:
    """Token combinations (tokens, pages, confidence) that mark bad pages.

    labelled has tokens (array) and bad (boolean). pages counts the bad pages with
    all the tokens, confidence is their share among all pages with them. Repeated
    rows count each time; an empty table gives no rules.
    """
    spark = labelled.sparkSession
    labelled = labelled.select("tokens", "bad", F.xxhash64("tokens").alias("page"))
    telling = materialize(telling_tokens(labelled, least_pages))
    if telling.isEmpty():
        return spark.createDataFrame([], "tokens array<string>, pages long, confidence double")
    items = materialize(
        labelled.groupBy("page", "tokens").agg(F.count("*").alias("freq"), F.count_if("bad").alias("pages"))
        .withColumn("token", F.explode("tokens")).join(telling, "token")
        .groupBy("page", "freq", "pages").agg(F.array_sort(F.collect_set("token")).alias("items")))
    longest = items.agg(F.max(F.size("items"))).first()[0]
    combinations = (listed_combinations if longest <= LISTED_TOKENS else grown_combinations)(items, least_pages)
    return shortest_rules(
        combinations.select("tokens", "pages", (F.col("pages") / F.col("freq")).alias("confidence"))
        .where(F.col("confidence") >= least_confidence))


def fitting_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct urls of pages (url, tokens) that hold all tokens of a rule, with its best confidence."""
    used = rules.select(F.explode("tokens").alias("token")).distinct()
    urls = pages.select("url", "tokens").distinct()
    counts = (urls.select(F.explode("tokens").alias("token")).join(used, "token")
              .groupBy("token").count())
    pivots = (rules.withColumn("token", F.explode("tokens")).join(counts, "token")
              .groupBy("tokens", "confidence")
              .agg(F.min(F.struct("count", "token"))["token"].alias("token"))
              .withColumnRenamed("tokens", "needed"))
    return (urls.withColumn("token", F.explode("tokens")).join(pivots, "token")
            .where(F.size(F.array_except("needed", "tokens")) == 0)
            .groupBy("url").agg(F.max("confidence").alias("confidence")))


def judge_urls(pages: DataFrame, labels: DataFrame | None = None, rules=LISTED_RULES) -> DataFrame:
    """pages with host, path, rule and verdict ('allow' or 'block').

    labels has page_id and bad; without it, rules are learned from the pages that a
    listed rule decides. Repeated URLs are learned once, as bad if any label says so,
    and judged each time. A null url, or one without '://', has an empty host and path
    and is allowed, as is every URL that no rule fits. Columns of pages named host, path,
    rule or verdict are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    host, path = split_url(F.col("url"))
    rule, verdict = listed_rule(F.col("host"), F.col("path"), rules)
    urls = (pages.select("url").distinct().withColumns({"host": host, "path": path})
            .withColumns({"rule": rule, "listed": verdict, "tokens": url_tokens(F.col("host"), F.col("path"))}))
    if labels is None:
        labelled = urls.where("listed is not null").select("tokens", (F.col("listed") == "block").alias("bad"))
    else:
        marks = pages.select("page_id", "url").join(labels.select("page_id", "bad"), "page_id")
        labelled = (marks.where("url is not null and bad is not null").groupBy("url")
                    .agg(F.max("bad").alias("bad")).join(urls, "url").select("tokens", "bad"))
    mined = materialize(mine_rules(labelled))
    decided = fitting_urls(urls.where("listed is null"), mined).select(F.col("url").alias("blocked_url"))
    return (pages.withColumns({"host": host, "path": path}).withColumn("rule", rule)
            .join(decided, pages["url"] == decided["blocked_url"], "left")
            .withColumn("verdict", F.coalesce(verdict, F.when(decided["blocked_url"].isNotNull(), "block"), F.lit("allow")))
            .drop(decided["blocked_url"]))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for the url of every page; what the listed rules decide teaches the mined ones."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
