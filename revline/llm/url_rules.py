"""URL filtering by host and path rules and by association rules mined from labelled URLs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKED = "<blocked>"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, in small letters; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fixed_verdict(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits; NULL if none does.

    Each of ``rules`` is a verdict and a host with a path, as ``("block", "example.org/es/")``.
    It covers the host and its subdomains where the path starts with the rule's.
    """
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL: each domain above the top level one, words of host and path, and query keys.

    Numbers are left out: they name single pages.
    """
    host, path = host_of(url), path_of(url)
    words = lambda mark, text, split: F.transform(
        F.filter(F.split(text, split), lambda w: (w != "") & ~w.rlike("^[0-9]+$")), lambda w: F.concat(F.lit(mark), w)
    )
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    keys = F.transform(F.split(query, "&"), lambda q: F.substring_index(q, "=", 1))
    return F.array_distinct(
        F.concat(
            F.array(F.concat(F.lit("site:"), F.regexp_extract(host, r"([^.]*\.[^.]*)$", 1)), F.concat(F.lit("host:"), host)),
            words("name:", host, r"[.\-_]"),
            words("path:", F.lower(path), r"[/.\-_]"),
            F.transform(F.filter(keys, lambda k: k != ""), lambda k: F.concat(F.lit("key:"), k)),
        )
    )


def mine_rules(
    labelled: DataFrame, url: str = "url", blocked: str = "blocked",
    min_support: float = 0.002, min_count: int = 10, min_confidence: float = 0.6, min_lift: float = 1.5,
) -> DataFrame:
    """Token combinations that mark blocked URLs: ``tokens, confidence, support``.

    ``labelled`` holds a URL and a boolean a row; rows with a NULL in either are
    left out. A rule must hold for ``min_support`` of all labelled URLs and for
    ``min_count`` of them. Rules that a smaller combination covers with no less confidence
    say nothing new, but dropping them is left to the match, which takes the best.
    """
    items = F.when(F.col(blocked), F.concat(url_tokens(F.col(url)), F.array(F.lit(BLOCKED)))).otherwise(url_tokens(F.col(url)))
    baskets = labelled.filter(F.col(url).isNotNull() & F.col(blocked).isNotNull()).select(items.alias("items"))
    support = min(1.0, max(min_support, min_count / max(1, baskets.count())))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    return (
        model.associationRules.filter((F.col("consequent")[0] == BLOCKED) & (F.col("lift") >= min_lift))
        .select(F.array_sort("antecedent").alias("tokens"), "confidence", "support")
    )


def match_rules(urls: DataFrame, rules: DataFrame, key: str, url: str = "url") -> DataFrame:
    """``key, confidence, tokens`` of the most confident mined rule that each URL matches; no row for the others.

    Rules are found by an inverted index: each is listed under its first token,
    so a URL meets only the rules that start with one of its own tokens.
    """
    have = urls.select(F.col(key).alias("_key"), url_tokens(F.col(url)).alias("_have"))
    met = have.select("_key", "_have", F.explode("_have").alias("_token")).join(
        rules.select(F.col("tokens")[0].alias("_token"), "tokens", "confidence"), "_token"
    )
    full = met.filter(F.size(F.array_except("tokens", "_have")) == 0)
    best = full.groupBy("_key").agg(F.max(F.struct("confidence", "tokens")).alias("best"))
    return best.select(F.col("_key").alias(key), "best.confidence", "best.tokens")


def judge_urls(pages: DataFrame, fixed: Sequence[tuple[str, str]], mined: DataFrame) -> DataFrame:
    """One row per row of ``pages``: ``page_id, host, path, rule, verdict``.

    A fixed rule decides where one fits; elsewhere a URL is blocked if it
    matches a mined rule and allowed if not. NULL URLs and URLs without ``://``
    have an empty host and path and are allowed.
    """
    url = F.col("url")
    parts = pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"))
    parts = parts.withColumn("fixed", fixed_verdict(F.col("host"), F.col("path"), fixed))
    # rules depend on the URL alone, so each is matched once however many pages share it
    open_urls = parts.filter("fixed is null and url is not null").select("url").distinct()
    matched = match_rules(open_urls.withColumn("same", F.col("url")), mined, "same").withColumnRenamed("same", "url")
    verdict = F.coalesce("fixed.verdict", F.when(F.col("confidence").isNotNull() & F.col("fixed").isNull(), "block").otherwise("allow"))
    return parts.join(matched, "url", "left").select(
        "page_id", "host", "path", F.col("fixed.rule").alias("rule"), verdict.alias("verdict"), "confidence", "tokens"
    )
