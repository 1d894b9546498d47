"""URL filter: hand-written rules first, else the reputation of the page's host.

A host's share of bad pages is estimated with a beta-binomial model. Few hosts
have many labelled pages, so each estimate is shrunk towards that of its
registered domain, which is shrunk towards that of its suffix (``net``,
``co.uk``), which is shrunk towards the share over all pages. How strongly a
level is shrunk follows from how much its members differ in the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.llm.common import ascii_lower, checkpointed

#: Public suffixes of two labels under which anyone can register a domain.
TWO_LABEL_SUFFIXES = (
    "ac.uk", "co.id", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn",
    "com.mx", "com.sg", "com.tr", "com.tw", "gov.uk", "ne.jp", "net.au", "or.id", "or.jp", "org.au", "org.uk",
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for a url without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_suffix(host: Column) -> Column:
    """The public suffix of a host: its last label, or last two for ``TWO_LABEL_SUFFIXES``."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_LABEL_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def registered_domain(host: Column) -> Column:
    """The suffix and the label before it; the host itself where it has no more labels."""
    return F.when(F.substring_index(host, ".", -2).isin(*TWO_LABEL_SUFFIXES),
                  F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, else nulls.

    A rule is a pair such as ``("block", "example.com/en/")``. It fits its host
    and all subdomains where the url's path starts with the rule's path.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rest = text.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def prior_strength(groups: DataFrame, least: float = 1.0, most: float = 1000.0) -> float:
    """How many labelled pages the prior of a level weighs, from the (``labelled``, ``bad``) counts of its groups.

    Compares the spread of the groups' shares with what chance alone would
    give (method of moments); groups that don't differ beyond chance give
    ``most``, groups that are wholly good or wholly bad give ``least``.
    """
    seen = groups.where("labelled > 0")
    total = seen.agg(F.sum("labelled").alias("n"), F.sum("bad").alias("k"), F.count("*").alias("groups"),
                     F.sum(F.col("bad") * F.col("bad") / F.col("labelled")).alias("square")).first()
    if not total["n"] or total["n"] <= total["groups"]:
        return most
    rate = total["k"] / total["n"]
    by_chance = rate * (1 - rate)
    if by_chance == 0:
        return most
    spread = total["square"] / total["n"] - rate * rate
    fewer = total["groups"] / total["n"]
    alike = (spread - by_chance * fewer) / (by_chance * (1 - fewer))
    return min(most, max(least, 1 / alike - 1)) if alike > 0 else most


def host_reputation(pages: DataFrame, margin: float = 1.645) -> DataFrame:
    """One row per host of ``pages`` (``host``, ``bad``: boolean or null if not labelled).

    Returns host, labelled, bad, bad_rate (posterior mean) and bad_rate_low, the
    bound that the host's true share of bad pages exceeds with about 95 %
    probability (``margin`` standard deviations below the mean).
    """
    hosts = checkpointed(pages.groupBy("host").agg(F.count("bad").alias("labelled"),
                                                   F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad"))
                         .withColumns({"domain": registered_domain(F.col("host")), "suffix": host_suffix(F.col("host"))}))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    total = suffixes.agg(F.sum("labelled").alias("n"), F.sum("bad").alias("k")).first()
    overall = ((total["k"] or 0) + 1) / ((total["n"] or 0) + 2)

    def shrunk(prior: Column, strength: float) -> Column:
        return (F.col("bad") + strength * prior) / (F.col("labelled") + strength)

    suffix_rates = suffixes.select("suffix", shrunk(F.lit(overall), prior_strength(suffixes)).alias("suffix_rate"))
    domain_rates = (domains.join(suffix_rates, "suffix")
                    .select("domain", shrunk(F.col("suffix_rate"), prior_strength(domains)).alias("domain_rate")))
    strength = prior_strength(hosts)
    weight = F.col("labelled") + strength
    rate = F.col("bad_rate")
    return (hosts.join(domain_rates, "domain")
            .withColumn("bad_rate", shrunk(F.col("domain_rate"), strength))
            .withColumn("bad_rate_low", F.greatest(F.lit(0.0), rate - margin * F.sqrt(rate * (1 - rate) / (weight + 1))))
            .select("host", "labelled", "bad", "bad_rate", "bad_rate_low"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = (),
               most_bad: float = 0.5) -> DataFrame:
    """Allow or block every page by its url.

    ``pages`` has page_id and url, ``outcomes`` has page_id and bad (boolean) for
    the labelled pages; rows with a null id or outcome are ignored there, and a
    page labelled more than once counts as bad if any label says so. Returns
    page_id, host, path, rule, verdict and the host's bad_rate and bad_rate_low,
    one row for each row of ``pages``. The longest fitting rule decides; without
    one, a host is blocked if its share of bad pages surely exceeds
    ``most_bad``. A null url, or one without ``://``, has an empty host and path
    and is judged as the host ``""``. Other columns are ignored.
    """
    url = F.col("url")
    parts = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    labels = outcomes.where("page_id IS NOT NULL AND bad IS NOT NULL").groupBy("page_id").agg(F.max("bad").alias("bad"))
    reputation = checkpointed(host_reputation(parts.select("page_id", "host").join(labels, "page_id", "left")))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("bad_rate_low") > most_bad, "block").otherwise("allow")
    return (parts.join(reputation.select("host", "bad_rate", "bad_rate_low"), "host", "left")
            .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"),
                    "bad_rate", "bad_rate_low"))
