"""Allow and block rules for URLs, found through the URL's own words.

A rule is a host and a path, such as ``example.com/en/``: it fits that host
and its subdomains where the path starts with the rule's; ``*`` stands for
any text. Each rule is filed under the literal word of it that the fewest
URLs contain. A URL then looks up only the rules filed under its words, and
only those run their regular expressions. Everything is DataFrame functions.
Rules too many to broadcast are joined so that a word of most URLs, such as
``com``, spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from jewelbox.operators.lookup import join_lookup
from jewelbox.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Site areas that hold little text worth keeping; used where no rule of the caller fits.
COMMON_PATTERNS = [
    ("*/login/", "block"), ("*/signin/", "block"), ("*/cart/", "block"), ("*/checkout/", "block"),
    ("*/casino/", "block"), ("*/porn/", "block"), ("*/ads/", "block"), ("*/wp-admin/", "block"),
]


def _fold(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty without one."""
    return _fold(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _words(text: Column) -> Column:
    """The distinct words of a URL, and the empty word under which rules without a literal one are filed."""
    return F.array_union(F.split(_fold(text), "[^a-z0-9]+"), F.array(F.lit("")))


def _index(rules: DataFrame, words: DataFrame) -> DataFrame:
    """(filed_under, rules): every rule under its literal word that the fewest rows of ``words`` hold."""
    host = _fold(F.substring_index("rule", "/", 1))
    quoted = F.regexp_replace(F.concat(host, F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)")),
                              r"([\\\[\]{}()+?.^$|&#-])", r"\\$1")
    pattern = F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), F.replace(quoted, F.lit("*"), F.lit(".*")))
    # a word counts only where the rule says that it ends there: not beside a * or at the open end
    literal = F.regexp_extract_all(_fold(F.col("rule")), F.lit("(?<![a-z0-9*])([a-z0-9]+)(?=[^a-z0-9*])"), F.lit(1))
    listed = materialize(rules.where(F.col("rule").isNotNull()).select(
        "rule", "verdict", "level", pattern.alias("pattern"),
        F.explode(F.when(F.size(literal) > 0, literal).otherwise(F.array(F.lit("")))).alias("word")), "url-rules")
    own = materialize(listed.select(F.col("word").alias("listed_word"), F.lit(True).alias("listed")).distinct(), "rule-words")
    counts = (join_lookup(words, own, "word", "listed_word", "page_id").where("listed")
              .groupBy("word").agg(F.count(F.lit(1)).alias("urls")))
    rarest = F.min(F.struct(F.coalesce("urls", F.lit(0)), "word"))["word"]
    return materialize(
        listed.join(counts, "word", "left")
        .groupBy("rule", "verdict", "level", "pattern").agg(rarest.alias("filed_under"))
        .groupBy("filed_under").agg(F.collect_list(F.struct(
            "level", F.length("rule").alias("size"), "rule", "verdict", "pattern")).alias("rules")), "rule-index")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rule and verdict that apply to each page.

    ``pages`` needs page_id and url, ``rules`` rule, verdict and level. Of the
    rules that fit a URL the one of the highest level wins, then the longest,
    then the last in text order; with none, rule is null and the verdict is
    ``default``. A null url, or one without ``://``, has an empty host and path.
    Returns page_id, url, host, path, rule, level and verdict for every row,
    repeated ones included.
    """
    urls = pages.select("page_id", F.col("url").cast("string").alias("url"))
    urls = urls.withColumn("address", F.concat(url_host(F.col("url")), url_path(F.col("url"))))
    fits = F.filter("rules", lambda r: F.rlike(F.col("address"), r["pattern"]))
    best = F.max(F.array_max(fits))
    # the empty word stands once in every row, so it counts equal rows
    words = urls.select("page_id", "url", "address", F.explode(_words(F.col("address"))).alias("word"))
    return (join_lookup(words, _index(rules, words), "word", "filed_under", "page_id")
            .groupBy("page_id", "url").agg(best.alias("best"), F.count_if(F.col("word") == "").alias("copies"))
            .select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                    F.col("best.rule").alias("rule"), F.col("best.level").alias("level"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
                    F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("__copy")).drop("__copy"))
