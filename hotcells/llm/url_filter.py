"""URL filtering by allow/block rules and host reputation. No Python code runs on executors."""

from __future__ import annotations

import math
import string
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcells.llm.beta import beta_quantile
from hotcells.llm.public_suffixes import default_suffix_rules, with_suffix_and_domain
from hotcells.operators.lookup import lookup_join
from hotcells.runtime import interim_tables, stored

LEVELS = ("site", "domain", "suffix", "crawl")


@dataclass(frozen=True)
class PriorConfig:
    """Bounds on the fitted priors, expressed as page counts.

    Each level's prior strength is clamped between ``least_strength`` and ``most_strength``, because
    the variance among a few groups can be very low or very high by chance. ``most_influence`` caps
    the effective sample size that a group contributes to its parent, since pages within a group
    are correlated. Set it to infinity to count every page in full.
    """

    least_strength: float = 2.0
    most_strength: float = 1000.0
    most_influence: float = 30.0

    def __post_init__(self) -> None:
        if (
            not 0 < self.least_strength <= self.most_strength < math.inf
            or self.most_influence <= 1
        ):
            raise ValueError(
                "strengths must be positive and in order, and influence above 1"
            )


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a ``host`` and its subdomains, matched by ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: DataFrame | None = None,
    priors: PriorConfig = PriorConfig(),
) -> DataFrame:
    """Add ``host``, ``path``, ``bad_rate``, ``bad_rate_bound``, ``rule`` and ``verdict`` to pages.

    The longest rule matching a page's ``url`` applies, and block rules take precedence in a tie. If
    no rule matches, a page is blocked when its host's bad-page rate exceeds ``max_bad_rate`` with
    the given ``confidence``; see :func:`host_reputation` for that and the other parameters.

    A null URL, or one without ``://``, has an empty host and path and no reputation, and is
    allowed. Returns one row per input row. Existing columns with these names are overwritten, and
    all others are preserved.
    """
    parsed = pages.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    with interim_tables(pages.sparkSession) as keep:
        reputation = keep(host_reputation(parsed, labels, confidence, suffixes, priors))
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    conditions = [
        (rule, rule.fits(F.col("host"), F.col("path"))) for rule in sorted_rules
    ]
    fallback_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, "block"
    ).otherwise("allow")
    no_rule = F.lit(None).cast("string")
    decision_cols = {
        "rule": F.coalesce(
            *(F.when(matches, rule.name) for rule, matches in conditions), no_rule
        ),
        "verdict": F.coalesce(
            *(F.when(matches, rule.verdict) for rule, matches in conditions),
            fallback_verdict,
        ),
    }
    unscored = parsed.drop("bad_rate", "bad_rate_bound")
    return lookup_join(unscored, reputation, ["host"], "left").withColumns(
        decision_cols
    )


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to a ``/``, ``?`` or ``#``, and lowercase A-Z."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def host_reputation(
    pages: DataFrame,
    labels: DataFrame,
    confidence: float = 0.95,
    suffixes: DataFrame | None = None,
    priors: PriorConfig = PriorConfig(),
) -> DataFrame:
    """Estimate the posterior mean ``bad_rate`` and its lower ``bad_rate_bound`` for each ``host``.

    ``labels`` has a ``url`` and a boolean ``bad`` for each labelled page; nulls are ignored. Rates
    follow a three-level hierarchical beta-binomial model. A suffix is shrunk towards the whole
    crawl, a registered domain towards its suffix and a host towards its domain, with the prior
    strength fitted to the variance at each level. As a result, an unlabelled host inherits its
    domain's rate, a few bad pages have limited effect on a host in a good domain, and one very
    large host cannot dominate its siblings. User names and ports are ignored. The rate exceeds the
    bound with the given ``confidence``.

    ``suffixes`` is a table of public suffix rules, see :mod:`hotcells.llm.public_suffixes`. It
    defaults to the common second-level domains of all country codes.
    """
    suffixes = (
        default_suffix_rules(pages.sparkSession) if suffixes is None else suffixes
    )
    observations = pages.select("url", F.lit(None).cast("boolean").alias("bad")).union(
        labels.select("url", F.col("bad").cast("boolean"))
    )
    host_counts = observations.groupBy(url_host(F.col("url")).alias("host")).agg(
        F.count("bad").alias("n"), F.count_if("bad").alias("bad")
    )
    hosts = stored(_with_ancestors(stored(host_counts.where("host != ''")), suffixes))

    levels = []
    groups = hosts.selectExpr("*", "1D AS passed")
    for level in range(len(LEVELS)):
        groups = (
            groups.groupBy(*LEVELS[level:])
            .agg(F.expr("sum(n * passed) AS n"), F.expr("sum(bad * passed) AS bad"))
            .withColumn("passed", 1 / (1 + (F.col("n") - 1) / priors.most_influence))
        )
        levels.append(
            groups.withColumnsRenamed(dict(zip(LEVELS[level:], ("name", "parent"))))
        )

    # The root level (the whole crawl) has a uniform prior.
    posteriors = levels.pop().selectExpr(
        "name AS parent", "bad + 1 AS alpha", "n + 2 AS weight"
    )
    for groups in reversed(levels):
        posteriors = _posteriors(groups, posteriors, priors)

    mean = F.col("alpha") / F.col("weight")
    # With millions of bad pages and no good ones, beta can round to zero.
    beta = F.greatest(F.col("weight") - F.col("alpha"), F.lit(sys.float_info.epsilon))
    lower_bound = beta_quantile(F.col("alpha"), beta, 1 - confidence)
    scored = lookup_join(
        hosts, posteriors.withColumnRenamed("parent", "site"), ["site"]
    )
    return scored.select(
        "host", mean.alias("bad_rate"), lower_bound.alias("bad_rate_bound")
    )


def _with_ancestors(hosts: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add the normalized hostname as ``site``, with its registered ``domain`` and ``suffix``.

    An IP address is its own domain and suffix, since it says nothing about other addresses.
    """
    site = F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")
    with_domains = with_suffix_and_domain(hosts.withColumn("site", site), suffixes)
    ip_address = F.when(F.col("site").rlike(r"^(\[.*\]|[0-9.]+)\z"), F.col("site"))
    ancestors = {name: F.coalesce(ip_address, name) for name in ("domain", "suffix")}
    return with_domains.withColumns(ancestors | {"crawl": F.lit("")})


def _posteriors(
    groups: DataFrame, parent_posteriors: DataFrame, priors: PriorConfig
) -> DataFrame:
    """Compute one level's beta posteriors as ``(parent, alpha, weight)`` for the level below.

    A group's prior mean is its parent's posterior excluding the group's own pages, which would
    otherwise be counted again at every level.
    """
    with_prior = stored(
        lookup_join(groups, parent_posteriors, ["parent"]).selectExpr(
            "name",
            "n",
            "bad",
            "(alpha - bad * passed) / (weight - n * passed) AS prior",
        )
    )
    strength = min(
        max(_fit_prior_strength(with_prior), priors.least_strength),
        priors.most_strength,
    )
    return with_prior.select(
        F.col("name").alias("parent"),
        (strength * F.col("prior") + F.col("bad")).alias("alpha"),
        (strength + F.col("n")).alias("weight"),
    )


def _fit_prior_strength(groups: DataFrame) -> float:
    """Estimate the prior strength from the overdispersion of group rates (method of moments)."""
    ((excess_var, max_excess_var),) = (
        groups.where("n > 1")
        .selectExpr(
            "sum(pow(bad / n - prior, 2) - prior * (1 - prior) / n)",
            "sum(prior * (1 - prior) * (1 - 1 / n))",
        )
        .collect()
    )
    return (
        max_excess_var / excess_var - 1
        if excess_var is not None and excess_var > 0
        else math.inf
    )
