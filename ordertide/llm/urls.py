"""Judge web addresses by given host and path rules, and by association rules mined from labels.

Frequent combinations of URL tokens are mined with FP-growth from addresses whose pages are labelled.
Rules that conclude a verdict stay if enough labelled pages bear them out, their confidence is high enough and no shorter rule says
the same.  Each rule is indexed under its rarest token, so an address meets only rules that it may fulfil.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tokens of a mined rule at most, its verdict not counted.
RULE_TOKENS = 3


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both are empty without ``://``."""
    rest = F.regexp_extract(url, r"^(?s).*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: the host's labels from the top with their depth, and the path's words without numbers."""
    labels = F.transform(F.reverse(F.split(host, r"\.")), lambda x, i: F.concat(F.lit("host"), i.cast("string"), F.lit(":"), x))
    words = F.transform(F.regexp_extract_all(F.lower(path), F.lit(r"[a-z][a-z0-9_-]*"), F.lit(0)), lambda x: F.concat(F.lit("path:"), x))
    return F.array_distinct(F.concat(F.when(host != "", labels).otherwise(F.array().cast("array<string>")), words))


def given_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule of (verdict, host, path prefix) as struct<rule, verdict>, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(domain + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def mine_rules(labelled: DataFrame, min_pages: int = 20, min_confidence: float = 0.8) -> DataFrame:
    """Rules from ``labelled`` (tokens, verdict): (tokens, verdict, confidence, support).

    Each rule holds for at least ``min_pages`` of the addresses, however many there are, so that a single site's pages
    are as good evidence in a large table as in a small one.  A rule goes if one with fewer of its tokens has the same verdict and at
    least its confidence.  Rows without tokens or verdict are ignored; with fewer rows than ``min_pages`` there are no rules.
    """
    baskets = labelled.where("verdict IS NOT NULL AND size(tokens) > 0").select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    schema = "tokens array<string>, verdict string, confidence double, support double"
    n = baskets.count()
    if n < max(min_pages, 1):
        return labelled.sparkSession.createDataFrame([], schema)
    # The share is rounded up to whole addresses; half of one less keeps rounding errors out.
    found = FPGrowth(minSupport=(min_pages - 0.5) / n, minConfidence=min_confidence).fit(baskets).associationRules
    rules = (
        found.where(F.col("consequent")[0].startswith("verdict:") & (F.size("antecedent") <= RULE_TOKENS))
        .select(F.array_sort("antecedent").alias("tokens"), F.substring_index(F.col("consequent")[0], ":", -1).alias("verdict"), "confidence", "support")
    )
    # Every smaller antecedent is frequent as well, so it is enough to look at those one token shorter.
    shorter = rules.select(
        "tokens", "verdict", "confidence", F.explode(F.transform("tokens", lambda x: F.array_except("tokens", F.array(x)))).alias("part")
    ).join(rules.select(F.col("tokens").alias("part"), "verdict", F.col("confidence").alias("c")), ["part", "verdict"])
    return rules.join(shorter.where("c >= confidence").select("tokens", "verdict").distinct(), ["tokens", "verdict"], "left_anti")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], mined: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every row of ``pages`` (page_id, url): (page_id, host, path, rule, verdict, mined_rule).

    ``rules`` lists (verdict, host, path prefix); the longest that fits decides.  Else the mined rule with the
    highest confidence decides (ties: more support, then "block" before "allow", then its tokens), else
    ``default``.  A null address has empty parts and no tokens.  Null and repeated ids are kept, other columns ignored.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    # One row per distinct set of tokens has to be matched, however many addresses share it.
    parts = parts.select("*", given_rule(F.col("host"), F.col("path"), rules).alias("given"), F.array_sort(url_tokens(F.col("host"), F.col("path"))).alias("tokens"))
    sets = parts.where("given IS NULL").select("tokens").distinct()
    rare = sets.select(F.explode("tokens").alias("token")).groupBy("token").count()
    keyed = mined.select("*", F.explode("tokens").alias("token")).join(rare, "token")
    keyed = keyed.groupBy("tokens", "verdict", "confidence", "support").agg(F.min(F.struct("count", "token"))["token"].alias("token"))
    best = F.min(F.struct((-F.col("confidence")).alias("a"), (-F.col("support")).alias("b"), (F.col("verdict") != "block").alias("c"), F.col("wanted"), F.col("verdict")))
    matched = (
        sets.select("tokens", F.explode("tokens").alias("token"))
        .join(keyed.withColumnRenamed("tokens", "wanted"), "token")
        .where(F.size(F.array_except("wanted", "tokens")) == 0)
        .groupBy("tokens")
        .agg(best.alias("best"))
    )
    return parts.join(matched, "tokens", "left").select(
        "page_id", "host", "path", F.col("given.rule").alias("rule"),
        F.coalesce("given.verdict", "best.verdict", F.lit(default)).alias("verdict"),
        F.when(F.col("given").isNull(), F.array_join("best.wanted", " ")).alias("mined_rule"),
    )
