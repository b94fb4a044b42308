"""URL filters: pattern rules indexed by their rarest literal token.

A rule is a host and path prefix or a keyword.  Every URL that a rule fits
contains the rule's whole literal tokens, so each rule is filed under the one
that fewest URLs carry, and a URL's tokens fetch the few rules whose regular
expression is worth running.  A rule without a whole token is filed under the
empty token, which every URL has.  Verdicts are found once for each distinct
address.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_TOKEN_END = "[^A-Za-z0-9]+"


class Rule(NamedTuple):
    """``text`` names the rule; of the rules that fit, the highest rank and then the longest text wins."""

    text: str
    verdict: str
    pattern: str
    tokens: list[str]
    rank: int


def address_rule(address: str, verdict: str) -> Rule:
    """Fits ``host/path``: the host and its subdomains, and paths that start with the given one."""
    host, slash, path = address.partition("/")
    literal = re.sub(r"([^A-Za-z0-9/])", r"\\\1", host.lower() + slash + path)
    tokens = re.findall(r"[A-Za-z0-9]+(?=[^A-Za-z0-9])", host.lower() + slash + path)
    return Rule(address, verdict, rf"(?s)^(?:[^/]*\.)?{literal}", tokens, 1)


def keyword_rule(word: str, verdict: str) -> Rule:
    """Fits addresses that have ``word`` as a whole token of the host or path, in any case."""
    return Rule(word, verdict, rf"(?i)(?<![a-z0-9]){word}(?![a-z0-9])", [word.lower()], 0)


#: Verdicts for addresses that the caller's own rules leave open: spam trades, by words in their addresses.
SPAM_RULES = [
    keyword_rule(w, "block")
    for w in ("adult", "bets", "betting", "casino", "escort", "jackpot", "pills", "poker", "porn", "viagra", "xxx")
]


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row; columns of these names are replaced.

    The host is what follows the first ``://``, with A-Z in lower case.  A
    NULL URL, or one without ``://``, has an empty host and path.  ``rule`` is
    NULL and ``verdict`` is ``default`` where no rule fits.
    """
    split = r"(?s)://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, split, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    own = pages.select(
        F.struct(*[F.col(c) for c in pages.columns]).alias("page"),
        F.coalesce(host, F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract(url, split, 2), F.lit("")).alias("path"),
    ).withColumn("address", F.concat("host", "path"))
    if rules:
        tokens = own.select("address").distinct().select(
            "address", F.explode(F.array_distinct(F.concat(F.split(F.lower("address"), _TOKEN_END), F.array(F.lit(""))))).alias("token")
        )
        listed = pages.sparkSession.createDataFrame(
            [(r.text, r.verdict, r.pattern, [*r.tokens, ""][: len(r.tokens) or 1], r.rank) for r in rules],
            "rule string, verdict string, pattern string, tokens array<string>, rank int",
        )
        filed = listed.withColumn("token", F.explode("tokens")).withColumn("token", F.lower("token"))
        uses = tokens.join(filed.select("token").distinct(), "token", "left_semi").groupBy("token").agg(F.count(F.lit(1)).alias("uses"))
        rarest = F.row_number().over(Window.partitionBy("pattern", "rule").orderBy(F.coalesce("uses", F.lit(0)), "token"))
        index = filed.join(uses, "token", "left").withColumn("place", rarest).where("place = 1")
        fits = tokens.join(index, "token").where(F.expr("address rlike pattern"))
        best = fits.groupBy("address").agg(
            F.max_by(F.struct("rule", "verdict", "rank"), F.struct("rank", F.length("rule"), "rule")).alias("best")
        )
        own = own.join(best, "address", "left")
    else:
        own = own.withColumn("best", F.lit(None).cast("struct<rule:string,verdict:string,rank:int>"))
    kept = [F.col("page")[c].alias(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return own.select(
        *kept, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
