"""Allowing and blocking web pages by rules for their addresses.

A rule names a host and the start of a path, such as ``example.org/es/``; it
holds for the host and all its subdomains. A page can only meet rules that equal
the end of its host joined with the start of its path. So each page's address
is expanded into such expressions, and those meet the rules in a join on the
first bits of their hash; the whole digest then decides. The longest rule wins.
Pages without a rule are blocked if their host's name has a blocked word.

Rules may be many millions: nothing is compared with all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.corpus import read_corpus
from quayside.operators.sizing import broadcast_if_small, materialize

ALLOW, BLOCK = "allow", "block"

#: Hexadecimal digits of a digest that rules and pages are joined on.
SHORT = 8

#: Starts of addresses, with their rules, that are sent to all executors at most.
MOST_BROADCAST_SITES = 200_000

#: Rules for the pages of a corpus.
PAGE_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

#: Parts of host names that tell of advertising, gambling, pornography or spam.
BLOCKED_WORDS = ("ads", "adult", "bets", "betting", "casino", "escort", "gambling", "pills", "poker", "porn", "sex", "spam", "viagra", "xxx")


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z in lower case."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*+", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*+([^?#]*+)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def _digest(address: Column) -> Column:
    return F.sha2(address, 256)


def _rule_table(rules: DataFrame) -> DataFrame:
    address = F.regexp_replace("address", "^[^/]*+$", "$0/")  # a host alone means all its paths
    host = F.regexp_extract(address, "^[^/]*+", 0)
    table = rules.where("address is not null and verdict is not null").select(address.alias("rule"), "verdict", host.alias("rule_host"))
    return table.select(
        "rule", "verdict", _digest(F.col("rule")).alias("digest"),
        F.size(F.split("rule_host", r"\.")).alias("labels"), (F.length("rule") - F.length("rule_host")).alias("letters"),
    )


def _expressions(shapes: list[tuple[int, int]]) -> Column:
    """The digests of ``host`` and ``path`` cut to each shape that a rule has:
    so many names at the end of the host, so many characters of the path."""
    labels = F.size(F.split("host", r"\."))
    made = [
        F.when((labels >= n) & (F.length("path") >= k), _digest(F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, k))))
        for n, k in shapes
    ]
    return F.array_compact(F.array(*made)) if made else F.array().cast("array<string>")


def matched_sites(addresses: DataFrame, table: DataFrame, shapes: list[tuple[int, int]]) -> DataFrame:
    """``(host, path, rule, verdict)`` of the distinct ``addresses`` that meet a
    rule: the longest one, of equally long ones the one for the longer host."""
    short = lambda c: F.substring(c, 1, SHORT).alias("short")
    found = addresses.select("host", "path", F.explode(_expressions(sorted(shapes))).alias("seen"))
    met = found.select("*", short("seen")).join(table.select("*", short("digest")), "short").where("seen = digest")
    longest = F.max(F.struct(F.length("rule"), -F.col("letters"), "verdict", "rule")).alias("best")
    return met.groupBy("host", "path").agg(longest).select("host", "path", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, words: tuple[str, ...] = BLOCKED_WORDS, url: str = "url") -> DataFrame:
    """``(row, host, path, rule, verdict)`` for every page: its columns as a
    struct, the parts of its address, the rule that decided (null if none
    fits) and ``allow`` or ``block``.

    ``rules`` has an ``address`` and a ``verdict`` each; rules with a null are
    ignored, and of two verdicts for one address ``block`` holds. A page whose
    address is null or has no ``://`` has an empty host and path and is allowed.
    Repeated pages are judged alike; without rules only ``words`` decide.
    """
    address = F.col("row").getField(url)
    split = pages.select(F.struct("*").alias("row")).select("row", host_of(address).alias("host"), path_of(address).alias("path"))
    split = split.withColumns({c: F.coalesce(c, F.lit("")) for c in ("host", "path")})
    table = materialize(_rule_table(rules))
    # Lengths of names and paths in use: few, however many rules there are.
    shapes = [tuple(r) for r in table.select("labels", "letters").distinct().collect()]
    start = F.substring("path", 1, max((k for _, k in shapes), default=0))  # no rule looks further, so a site's pages are mostly alike
    sites = materialize(matched_sites(split.select("host", start.alias("path")).distinct(), table, shapes))
    sites = sites.select(F.col("host").alias("site"), F.col("path").alias("start"), "rule", F.col("verdict").alias("ruled"))
    sites, _ = broadcast_if_small(sites, MOST_BROADCAST_SITES)
    judged = split.join(sites, (F.col("host") == F.col("site")) & (start == F.col("start")), "left")
    spoken = F.arrays_overlap(F.split("host", "[^a-z0-9]+"), F.lit(list(words)).cast("array<string>"))
    verdict = F.coalesce("ruled", F.when(spoken, BLOCK).otherwise(ALLOW))
    return judged.select("row", "host", "path", "rule", verdict.alias("verdict"))


def page_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the web pages may be used, by their addresses."""
    rules = spark.createDataFrame(list(PAGE_RULES.items()), "address string, verdict string")
    pages = read_corpus(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("row.page_id", "host", "path", "rule", "verdict")
