"""Judge URLs by a list of pattern rules without trying every rule on every URL.

A rule is a host and a path, such as ``example.net/en/``. It holds for the
host and all its subdomains, for URLs whose path starts with the rule's; in
the path, ``*`` stands for any characters. Every label of the host and every
whole segment of the path is a token that a matching URL must contain. Each
rule is filed under the one of its tokens that the fewest URLs have. A URL's
own tokens fetch the rules filed under them, and only these are matched as
regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mundart.session import sized_broadcast

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    start = F.locate("://", url)
    return F.when(start > 0, F.substr(url, start + 3)).otherwise(F.lit(""))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case (A-Z); else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(host: Column, path: Column) -> Column:
    """The labels of a host and the segments of a path; a leading ``/`` marks segments."""
    segments = F.transform(F.split(path, "/"), lambda s: F.concat(F.lit("/"), s))
    return F.array_distinct(F.concat(F.split(host, r"\."), segments))


def _quoted(text: Column) -> Column:
    """A regular expression for the text itself."""
    return F.regexp_replace(text, r"([^\p{L}\p{N}])", r"\\$1")


def compiled_rules(rules: DataFrame) -> DataFrame:
    """``rule``, ``verdict``, the ``pattern`` that host and path together must match, and the rule's ``tokens``.

    Rows without a rule, a host or a verdict are left out. The last path
    segment may go on in a URL, and one with ``*`` is no fixed text: neither
    gives a token. The host always does.
    """
    rule = F.col("rule").cast("string")
    host = F.translate(F.substring_index(rule, "/", 1), UPPER, LOWER)
    path = F.substr(rule, F.length(host) + 1)
    segments = F.split(path, "/")
    whole = F.filter(F.slice(segments, F.lit(2), F.greatest(F.size(segments) - 2, F.lit(0))), lambda s: ~s.contains("*"))
    return rules.select(rule.alias("rule"), F.col("verdict").cast("string").alias("verdict"),
                        host.alias("host"), path.alias("path"), whole.alias("whole")).where(
        "host <> '' AND verdict IS NOT NULL").select(
        F.concat("host", "path").alias("rule"), "verdict",
        F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), _quoted(F.col("host")), F.lit("(?![^/])"),
                 F.array_join(F.transform(F.split("path", r"\*"), _quoted), ".*")).alias("pattern"),
        F.array_distinct(F.concat(F.split("host", r"\."), F.transform("whole", lambda s: F.concat(F.lit("/"), s)))).alias("tokens")
    ).distinct()


def rule_index(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """``token``, ``rule``, ``verdict`` and ``pattern``: each rule once, under its token that the fewest ``urls`` have.

    ``urls`` has ``host`` and ``path``. Equally rare tokens go by code point.
    """
    compiled = compiled_rules(rules)
    by_token = compiled.select("rule", "verdict", "pattern", F.explode("tokens").alias("token"))
    wanted = sized_broadcast(by_token.select("token").distinct())
    seen = urls.select(F.explode(_tokens(F.col("host"), F.col("path"))).alias("token")).join(
        wanted, "token", "left_semi").groupBy("token").agg(F.count(F.lit(1)).alias("urls"))
    rarity = F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), "token")
    return by_token.join(seen, "token", "left").groupBy("rule", "verdict", "pattern").agg(
        F.min(rarity)["token"].alias("token"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages`` (``page_id``, ``url``).

    ``rules`` has ``rule`` and ``verdict``. Of all rules that fit a URL the
    longest decides; of equally long ones the last by code point, and of two
    verdicts for one rule the last too (``block`` wins over ``allow``). Where none
    fits, ``rule`` is null and the verdict is ``otherwise``. A null URL, or one
    without ``://``, has an empty host and path and no rule. Repeated rows are
    each judged; other columns are ignored; an empty table gives no rows.

    Only URLs are read. Rules are broadcast if they are few, and then a row's
    candidates are reduced before the one shuffle by page.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    index = sized_broadcast(rule_index(rules, urls), bound=rules)
    key = ["page_id", "host", "path"]
    candidates = urls.select(*key, F.explode(_tokens(F.col("host"), F.col("path"))).alias("token")).join(index, "token")
    fitting = candidates.where(F.rlike(F.concat("host", "path"), F.col("pattern"))).select(
        *key, "rule", "verdict", F.lit(0).alias("rows"))
    every = urls.select(*key, F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"),
                        F.lit(1).alias("rows"))
    best = F.max(F.when(F.col("rule").isNotNull(), F.struct(F.length("rule").alias("length"), "rule", "verdict")))
    judged = every.unionByName(fitting).groupBy(*key).agg(best.alias("best"), F.sum("rows").cast("int").alias("rows"))
    return judged.select(*key, F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
                         F.explode(F.array_repeat(F.lit(0), F.col("rows"))).alias("_")).drop("_")
