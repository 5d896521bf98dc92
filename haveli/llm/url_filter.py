"""Judging URLs by a tree of path templates for each host.

A path's segments lead down a tree under its host, as deep as the path
goes. Of the pages in a branch, some are labelled good or bad. While a
branch has both kinds, it is divided by its next segment. Segments that
look like numbers or keys become wildcards, and so do those with few
pages whose labels don't stand out. Where a part's share of bad pages
doesn't differ significantly from the other parts of its branch, they are
judged together. A template whose smoothed share of bad pages is high is
rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haveli.sources.scratch import Scratch

#: Words in a host name that mark its pages as bad where no better labels are at hand.
SUSPECT_HOST = r"(^|[.-])(casino|pills|bets?|betting|spam|adult|porn|xxx|ads|adserver|malware)([.-]|$)"
#: Words that fill the text of spam pages and are rare in others.
SPAM_TERMS = (
    r"(?i)\b(casinos?|jackpots?|roulette|slots|poker|bets?|betting|sportsbook|viagra|cialis|levitra|pills|porn|porno|xxx|escorts?"
    r"|payday|malware|warez)\b"
)
_MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
_AFTER_SCHEME = r"^(?s:.*?)://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _AFTER_SCHEME, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _AFTER_SCHEME, 2)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest (verdict, ``host/path``) rule that fits, and its verdict; null if none does.

    A rule fits its host and all subdomains if the path begins with its own.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for what, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(what)).otherwise(verdict)
    return rule, verdict


def is_spam(html: Column) -> Column:
    """Whether a page's text has three spam terms or more, and one for every 500 characters; null without a page."""
    text = F.regexp_replace(html, _MARKUP, " ")
    terms = F.size(F.regexp_extract_all(text, F.lit(SPAM_TERMS), 1))
    return F.when(html.isNotNull(), (terms >= 3) & (terms * 500 >= F.length(F.regexp_replace(text, r"\s+", " "))))


def _segments(path: Column) -> Column:
    """All segments, variable ones as ``*``."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(
        parts, lambda s: F.when(s.rlike(r"\d{2,}|^\d|^[0-9a-fA-F-]{8,}$") | (F.length(s) > 40), F.lit("*")).otherwise(s)
    )


def _apart(known: Column, bad: Column, all_known: Column, all_bad: Column) -> Column:
    """Whether a part's share of bad pages differs significantly from that of the rest."""
    pooled, others = (all_bad + 1) / (all_known + 2), all_known - known
    spread = F.sqrt(pooled * (1 - pooled) * (1 / (known + 1) + 1 / (others + 1)))
    return F.abs((bad + pooled) / (known + 1) - (all_bad - bad + pooled) / (others + 1)) > 2.6 * spread


def _sums(prefix: str = "") -> list[Column]:
    return [F.sum(c).alias(prefix + c) for c in ("pages", "known", "bad")]


def _divided(branches: DataFrame, work: Scratch, level: int, least_pages: int, few_pages: int, weight: float) -> DataFrame:
    """Lead ``branches`` one segment down: their new template and purity, and the sums of the part they are in now.

    The end of a path is a part of its own, with an empty segment.
    """
    node, sums = ["host", "template"], [F.col(c) for c in ("known", "bad", "all_known", "all_bad")]
    branches = branches.withColumn("segment", F.coalesce(F.get("segments", F.lit(level)), F.lit("")))
    below = work.write("below", branches.groupBy(*node, "purity", "segment").agg(*_sums()))
    above = below.groupBy(*node).agg(*_sums("all_"))
    usual = (F.col("pages") >= least_pages) | ((F.col("pages") >= few_pages) & _apart(*sums))
    name = F.when(usual | (F.col("segment") == ""), F.col("segment")).otherwise("*")
    named = work.write("named", below.join(above, node).withColumn("name", name))

    parts = named.groupBy(*node, "purity", "name", "all_known", "all_bad").agg(*_sums("part_"))
    alone = _apart(F.col("part_known"), F.col("part_bad"), F.col("all_known"), F.col("all_bad"))
    parts = work.write("parts", parts.withColumn("together", F.when(alone, F.concat(F.lit("/"), "name")).otherwise("")))
    judged = parts.groupBy(*node, "together").agg(
        ((F.sum("part_bad") + weight * F.first("purity")) / (F.sum("part_known") + weight)).alias("part_purity")
    )
    parts = parts.join(judged, [*node, "together"])
    parts = parts.select(*node, "name", "part_purity", "part_pages", "part_known", "part_bad")
    steps = named.select(*node, "segment", "name").join(parts, [*node, "name"])
    below = F.when(F.col("name") == "", F.col("template")).otherwise(F.concat("template", F.lit("/"), "name"))
    branches = branches.drop("purity", "part_pages", "part_known", "part_bad").join(work.write("steps", steps), [*node, "segment"])
    branches = branches.withColumn("template", below).withColumnRenamed("part_purity", "purity")
    return branches.drop("segment", "name")


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]] = (),
    id_column: str = "page_id",
    url: str = "url",
    bad: Column | None = None,
    html: str | None = None,
    least_pages: int = 20,
    few_pages: int = 5,
    reject_at: float = 0.5,
    weight: float = 1.0,
) -> DataFrame:
    """(id, host, path, rule, verdict, template, purity) for every row of ``pages``.

    ``bad`` labels a page: true, false, or null for unknown; by default
    words in its host name decide, and spam terms in its text if ``html``
    names the column of pages. ``purity`` is the template's share of bad
    pages, drawn towards that of the branch above it, the host's towards the
    whole table's, as if by ``weight`` more pages; with the defaults, one
    page known to be bad outweighs a clean table. A segment with fewer than
    ``least_pages`` is a wildcard, unless it has ``few_pages`` and their
    labels stand out. A ``rule`` that fits decides the ``verdict``
    (``allow`` or ``block``); else a purity of ``reject_at`` or more blocks.
    A null URL, or one without ``://``, has an empty host and path; those
    pages share a template.
    """
    work = Scratch(pages.sparkSession, "urls")
    if bad is None:
        bad = host_of(F.col(url)).rlike(SUSPECT_HOST)
        bad = bad | is_spam(F.col(html)) if html else bad
    rows = pages.select(F.col(id_column).alias("id"), F.col(url).alias("url"), bad.cast("int").alias("bad"))
    rows = rows.select("*", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rows = rows.withColumn("segments", _segments(F.col("path")))
    branches = rows.groupBy("host", "segments").agg(
        F.count("*").alias("pages"), F.count("bad").alias("known"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")
    )
    branches = work.write("branches", branches)

    whole = branches.agg(*_sums()).select(((F.col("bad") + 1) / (F.col("known") + 2)).alias("share"))
    prior = F.lit(whole.first()[0] or 0.5)
    hosts = work.write("hosts", branches.groupBy("host").agg(*_sums("part_")))
    of_host = (F.col("part_bad") + weight * prior) / (F.col("part_known") + weight)
    going = branches.join(hosts, "host").select("*", F.lit("").alias("template"), of_host.alias("purity"))

    # Only a branch with both kinds of labels can have parts that differ.
    mixed = (F.col("part_pages") >= least_pages) & (F.col("part_bad") > 0) & (F.col("part_bad") < F.col("part_known"))
    done, level = [], 0
    while True:
        left = F.size("segments") - level
        further = mixed & (left >= 0)
        rest = F.concat("template", F.repeat(F.lit("/*"), F.greatest(left, F.lit(0))))
        going = work.write("going", going)
        done.append(going.where(~further).select("host", "segments", rest.alias("template"), "purity"))
        going = going.where(further)
        if going.isEmpty():
            break
        going, level = _divided(going, work, level, least_pages, few_pages, weight), level + 1
    judged = work.write("verdicts", reduce(DataFrame.unionByName, done))

    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    found = rows.join(judged, ["host", "segments"])
    decided = F.coalesce(verdict, F.when(F.col("purity") >= reject_at, "block").otherwise("allow"))
    return found.select(
        F.col("id").alias(id_column), "host", "path", rule.alias("rule"), decided.alias("verdict"), "template", "purity"
    )
