"""URL filter: host and path rules first, then an empirical-Bayes reputation of hosts.

How often a host serves bad pages is estimated from labelled page outcomes. A
host with few pages says little about itself, so its rate is shrunk towards
that of its registered domain, which is shrunk towards that of its suffix, and
that towards the rate of all pages. How strongly follows from the data: the more
the groups of a level differ beyond chance, the less they are shrunk. A host is
blocked when even the lower bound of its rate lies above the limit. A host
without labelled pages is judged by what its domain or suffix lets expect.

All of it is DataFrame expressions. Pages are counted per host before the
shuffle, and only blocked hosts are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LIMIT = 0.5
DEVIATIONS = 2.0
#: Second labels that, before a two-letter country code, belong to the suffix.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """Struct of ``rule`` and ``verdict``: the longest rule that fits, or null.

    A rule is (verdict, host and path), such as ``("block", "example.com/ads/")``.
    It fits its host and all subdomains where the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def with_levels(hosts: DataFrame) -> DataFrame:
    """Add ``domain`` (registered domain) and ``suffix``; a host without dots or a numeric address is all three."""
    labels = F.split(F.regexp_replace("host", r":\d*$", ""), r"\.")
    last, second = F.element_at(labels, -1), F.try_element_at(labels, F.lit(-2))
    two = (F.length(last) == 2) & second.isin(*SECOND_LEVEL)
    whole = (F.size(labels) < 2) | last.rlike(r"^\d*$")
    depth = F.when(two, 2).otherwise(1)

    def join(n: Column) -> Column:
        return F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")

    return (hosts.withColumn("suffix", F.when(whole, F.col("host")).otherwise(join(depth)))
            .withColumn("domain", F.when(whole, F.col("host")).otherwise(join(depth + 1))))


def _strength() -> Column:
    """Pseudo-pages that a group's prior ``rate`` is worth, from how far the groups' own rates spread around it.

    Groups that differ by chance alone spread by their binomial variance.
    """
    rate, pages = F.col("rate"), F.col("pages")
    variance = rate * (1 - rate)
    spread = F.sum(pages * F.pow(F.col("bad") / pages - rate, 2))
    extra = (spread - F.sum(variance)) / F.greatest(F.sum((pages - 1) * variance), F.lit(1e-9))
    return F.least(F.greatest(1 / F.greatest(extra, F.lit(1e-6)) - 1, F.lit(2.0)), F.lit(1000.0))


def host_reputation(outcomes: DataFrame, deviations: float = DEVIATIONS) -> DataFrame:
    """Per host: ``pages``, ``bad`` pages, shrunk ``rate`` and its ``lower`` bound, ``deviations`` below.

    ``outcomes`` has ``host`` and ``bad`` (0 or 1). A row with a null ``bad``
    teaches nothing, but its host is judged too; null and empty hosts are not.
    """
    counted = with_levels(outcomes.filter("host != ''").groupBy("host").agg(
        F.count("bad").alias("pages"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")))
    # each domain counts its hosts' own rates and each suffix its domains', so that one busy host can't speak for them
    own = [F.count_if(F.col("pages") > 0).alias("pages"), F.coalesce(F.sum(F.try_divide("bad", "pages")), F.lit(0.0)).alias("bad")]
    domains = counted.groupBy("domain", "suffix").agg(*own)
    suffixes = domains.groupBy("suffix").agg(*own)
    rates = suffixes.agg(F.coalesce(F.try_divide(F.sum("bad"), F.sum("pages")), F.lit(0.0)).alias("rate"))
    for level, above, groups in (("suffix", None, suffixes), ("domain", "suffix", domains), ("host", "domain", counted)):
        groups = groups.join(rates, above) if above else groups.crossJoin(F.broadcast(rates))
        strength = groups.filter("pages > 0").agg(F.coalesce(_strength(), F.lit(1000.0)).alias("strength"))  # one row
        groups = groups.crossJoin(F.broadcast(strength))
        weight = F.col("pages") + F.col("strength")
        shrunk = (F.col("bad") + F.col("strength") * F.col("rate")) / weight
        groups = groups.select(level, "pages", "bad", shrunk.alias("rate"), weight.alias("weight"))
        rates = groups.select(level, "rate")
    lower = F.col("rate") - deviations * F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("weight") + 1))
    return groups.select("host", "pages", "bad", "rate", lower.alias("lower"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], outcomes: DataFrame, limit: float = LIMIT) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for every page.

    The longest fitting rule decides. Without one, a page is blocked when its
    host's lower bound exceeds ``limit``; see ``host_reputation`` for ``outcomes``. A null url or one without ``://`` has
    an empty host and path, and is allowed. ``rules`` is a short list.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = host_reputation(outcomes).filter(F.col("lower") > limit).select("host", F.lit(True).alias("bad_host"))
    verdict = F.coalesce("found.verdict", F.when(F.col("bad_host"), "block"), F.lit("allow"))
    return judged.join(blocked, "host", "left").select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                                                       verdict.alias("verdict"))
