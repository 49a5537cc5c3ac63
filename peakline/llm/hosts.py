"""Reputation of web hosts from labelled pages, and url filtering by it.

A host with few labelled pages says little about itself, so its share of good pages is shrunk
towards that of its registered domain, which is shrunk towards that of its suffix, and that towards the share
over all. Each level's outcomes are beta-binomial: the level above gives the mean of the prior, and its
strength is estimated from how much the members' shares vary (empirical Bayes, by moments). A
host without labelled pages has its domain's prior. A host is blocked when even the upper bound of
its share of good pages is low.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakline.llm.rows import checkpointed

#: Host and path prefix with the verdict on all urls they fit.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

#: Names before a country's own under which domains are registered, as in ``co.uk`` and ``com.au``.
REGISTRIES = ("ac", "co", "com", "edu", "go", "gob", "gov", "gouv", "ltd", "mil", "ne", "net", "nom", "or", "org", "sch")

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, UPPER.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the url's or a parent of it and whose path begins the url's; else null."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _last_names(host: Column, more: int) -> Column:
    """What domains are registered under, as ``org`` or ``co.uk``, and so many names before it."""
    shared = host.rlike(rf"(^|[.])({'|'.join(REGISTRIES)})[.][a-z]{{2}}$")
    return F.when(shared, F.substring_index(host, ".", -2 - more)).otherwise(F.substring_index(host, ".", -1 - more))


def suffix_of(host: Column) -> Column:
    """The suffix under which the host's domain is registered."""
    return _last_names(host, 0)


def domain_of(host: Column) -> Column:
    """The host's registered domain."""
    return _last_names(host, 1)


def _shrunk(table: DataFrame, level: str, above: Column) -> DataFrame:
    """Adds the posterior share of good pages of each member of a level, given the share above it.

    The prior's strength fits the weighted spread of the members' shares; it is one row of sums,
    so it comes to the driver.
    """
    share = F.col("good") / F.col("seen")
    sums = table.select("good", "seen", above.alias("mean")).filter("seen > 1").agg(
        F.sum("seen").alias("n"),
        F.count("*").alias("k"),
        F.sum(F.col("seen") * (share - F.col("mean")) ** 2).alias("spread"),
        F.sum(F.col("seen") * F.col("mean") * (1 - F.col("mean"))).alias("binomial"),
    ).first()
    strength = 10.0
    if sums["k"] and sums["binomial"]:
        # With strength s, the spread is binomial / n * (k + (n - k) / (s + 1)).
        excess = sums["spread"] * sums["n"] / sums["binomial"] - sums["k"]
        strength = min(max((sums["n"] - sums["k"]) / excess - 1, 1.0), 1000.0) if excess > 0 else 1000.0
    return table.withColumn(f"{level}_share", (F.col("good") + strength * above) / (F.col("seen") + strength)).withColumn(
        f"{level}_weight", F.col("seen") + strength
    )


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """(host, low, share, high) from labelled pages given as (host, good boolean).

    ``share`` is the posterior mean of the host's share of good pages; ``low`` and ``high`` bound
    it by two posterior deviations. A page whose ``good`` is null is no evidence, but its host gets a
    row. Null hosts are left out.
    """
    hosts = outcomes.filter("host is not null").groupBy("host").agg(
        F.coalesce(F.sum(F.col("good").cast("long")), F.lit(0)).alias("good"), F.count("good").alias("seen")
    )
    hosts = checkpointed(
        hosts.withColumn("domain", domain_of(F.col("host"))).withColumn("suffix", suffix_of(F.col("host")))
    )
    total = hosts.agg(F.sum("good"), F.sum("seen")).first()
    mean = (total[0] + 1) / (total[1] + 2) if total[1] else 0.5
    both = [F.sum("good").alias("good"), F.sum("seen").alias("seen")]
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*both), "suffix", F.lit(mean))
    domains = hosts.groupBy("domain", "suffix").agg(*both).join(suffixes.select("suffix", "suffix_share"), "suffix")
    domains = _shrunk(domains, "domain", F.col("suffix_share"))
    hosts = _shrunk(hosts.join(domains.select("domain", "domain_share"), "domain"), "host", F.col("domain_share"))
    share = F.col("host_share")
    width = 2 * F.sqrt(share * (1 - share) / (F.col("host_weight") + 1))
    return hosts.select("host", (share - width).alias("low"), share.alias("share"), (share + width).alias("high"))


def document_shown(url: Column) -> Column:
    """The ``doc_id`` in which a url's path ends, as in ``/en/17``, ``/en/17/`` or ``/en/17.html``; else null."""
    return F.regexp_extract(path_of(url), r"/([0-9]+)(?:[.][A-Za-z]+)?/?$", 1).try_cast("long")


def labelled_outcomes(pages: DataFrame, labels: DataFrame, url_col: str = "url") -> DataFrame:
    """(host, good) of each page that shows a labelled document.

    A page's url names its document (:func:`document_shown`). A document is good if its ``quality`` is 1.
    """
    url = F.col(f"`{url_col}`")
    shown = pages.select(host_of(url).alias("host"), document_shown(url).alias("doc_id"))
    return shown.join(labels.select("doc_id", (F.col("quality") == 1).alias("good")), "doc_id").select("host", "good")


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame | None = None,
    rules: dict[str, str] = RULES,
    id_col: str = "page_id",
    url_col: str = "url",
    least_share: float = 0.5,
) -> DataFrame:
    """(page_id, host, path, rule, verdict, share) for every page.

    A fitting rule decides. Other pages are blocked if the upper bound of their host's share of
    good pages is under ``least_share``. ``outcomes`` (host, good) are the labelled pages; without
    them, pages that a rule decides serve as such. A host without a labelled page is judged by
    what its registered domain, its suffix and all hosts lead to expect of it. A null url has an empty
    host and path; an empty host is allowed.
    """
    url = F.col(f"`{url_col}`")
    judged = pages.select(F.col(f"`{id_col}`").alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = reduce(lambda done, r: done.when(F.col("rule") == r, F.lit(rules[r])), rules, F.when(F.lit(False), ""))
    judged = judged.withColumn("by_rule", by_rule)
    if outcomes is None:
        outcomes = judged.filter("rule is not null").select("host", (F.col("by_rule") == "allow").alias("good"))
    every = judged.select("host").distinct().withColumn("good", F.lit(None).cast("boolean"))
    # One row a host, written first, so that Spark can split the join at a host with very many pages.
    hosts = checkpointed(
        host_reputation(outcomes.select("host", "good").unionByName(every))
        .filter("host <> ''").select("host", "share", F.col("high").alias("bound"))
    )
    judged = judged.join(hosts, "host", "left")
    verdict = F.coalesce("by_rule", F.when(F.col("bound") < least_share, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "share")
