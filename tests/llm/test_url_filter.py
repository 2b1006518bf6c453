"""Tests for URL rules and host reputation. All hosts and pages are synthetic."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np
import pytest

from hotcells.llm import queries
from hotcells.llm.page_outcomes import label_pages
from hotcells.llm.public_suffixes import (
    default_suffix_rules,
    read_suffix_rules,
    with_suffix_and_domain,
)
from hotcells.llm.url_filter import PriorConfig, UrlRule, host_reputation, classify_urls
from hotcells.sources.tables import read_table
from tests.llm.corpus import documents, read_input_rows, add_conflicting_columns
from tests.samples import create_df

OUTCOME_SCHEMA = "url string, bad boolean"
PAGE_FACT_SCHEMA = "n long, host string, bad boolean, labelled boolean"


def create_pages_df(spark, urls):
    return create_df(spark, enumerate(urls), "page_id long, url string")


def create_outcomes_df(spark, counts):
    """Create labelled pages from ``(host, (bad_count, total_count))`` pairs."""
    rows = [
        (f"http://{host}/{n}", n < bad)
        for host, (bad, total) in counts
        for n in range(total)
    ]
    return create_df(spark, rows, OUTCOME_SCHEMA)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "HTTP://A.Example.COM/en/x?q=/#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com?next=/en/": ("example.com", "", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "x/y://net/fr/a\nb://com/": ("net", "/fr/a\nb://com/", "net/fr/", "block"),
        "ftp://É.İnet/es/": ("É.İnet", "/es/", None, "allow"),
    }
    pages = add_conflicting_columns(
        create_pages_df(spark, cases), "host", "verdict", "bad_rate", "bad", "n"
    )
    classified_df = classify_urls(
        pages, create_df(spark, [], OUTCOME_SCHEMA), queries.URL_RULES
    ).orderBy("page_id")
    assert classified_df.select("host", "path", "rule", "verdict").collect() == list(
        cases.values()
    )
    assert {
        tuple(row) for row in classified_df.select("bad", "bad_rate").collect()
    } == {
        ("theirs", None),
        ("theirs", 0.5),
    }


def test_block_rule_takes_precedence_on_length_tie(spark):
    rules = [UrlRule("allow", "a.org", "/"), UrlRule("block", "org", "/xy")]
    pages = create_pages_df(spark, ["http://a.org/xyz"] * 2)
    classified_df = classify_urls(pages, create_df(spark, [], OUTCOME_SCHEMA), rules)
    assert (
        classified_df.select("rule", "verdict").collect() == [("org/xy", "block")] * 2
    )


def test_host_reputation_requires_evidence_and_inherits_from_domain(spark, either_join):
    counts = {
        f"{name}.good{n}.co.uk": (n % 3, 30) for n in range(12) for name in ("www", "m")
    }
    counts |= {f"s{n}.spam.co.uk": (28, 30) for n in range(4)}
    counts |= {
        "unlucky.good0.co.uk": (2, 2),
        "taken.good1.co.uk": (490, 500),
        "10.0.0.1": (60, 60),
    }
    expected_verdicts = {
        "www.good0.co.uk": "allow",
        "unlucky.good0.co.uk": "allow",
        "taken.good1.co.uk": "block",
        "unseen.good1.co.uk": "allow",
        "me@taken.good1.co.uk.:8080": "block",
        "s0.spam.co.uk": "block",
        "unseen.spam.co.uk": "block",
        "unseen.co.uk": "allow",
        "s1.spam.co.uk": "allow",
        "10.0.0.1": "block",
        "11.0.0.1": "allow",
    }
    pages = create_pages_df(spark, (f"https://{host}/" for host in expected_verdicts))
    rules = [UrlRule("allow", "s1.spam.co.uk")]
    classified_df = classify_urls(
        pages, create_outcomes_df(spark, counts.items()), rules
    )
    assert dict(classified_df.select("host", "verdict").collect()) == expected_verdicts


def test_shrinkage_estimates_have_lower_error_than_raw_rates(spark):
    rng = np.random.default_rng(0)
    true_rates = {}
    counts = {}
    for domain, mean in enumerate(rng.beta(2, 6, 40)):
        for host, rate in enumerate(rng.beta(40 * mean, 40 * (1 - mean), 8)):
            true_rates[f"h{host}.d{domain}.org"] = rate
            counts[f"h{host}.d{domain}.org"] = (rng.binomial(6, rate), 6)
    estimates = host_reputation(
        create_pages_df(spark, []), create_outcomes_df(spark, counts.items())
    ).collect()
    raw_error = sum(
        (bad / total - true_rates[host]) ** 2 for host, (bad, total) in counts.items()
    )
    assert (
        sum((row.bad_rate - true_rates[row.host]) ** 2 for row in estimates)
        < 0.35 * raw_error
    )
    assert (
        np.mean([row.bad_rate_bound <= true_rates[row.host] for row in estimates]) > 0.9
    )


def test_public_suffix_uses_longest_match_or_exception_rule(spark, tmp_path):
    (tmp_path / "rules").write_text(
        "// A comment\n\nuk\nCo.uk remark\n*.ck\n!www.ck\na.b.io\n"
    )
    cases = {
        "www.shop.co.uk": ("co.uk", "shop.co.uk"),
        "co.uk": ("co.uk", "co.uk"),
        "taco.uk": ("uk", "taco.uk"),
        "a.b.c.ck": ("c.ck", "b.c.ck"),
        "a.www.ck": ("ck", "www.ck"),
        "y.x.a.b.io": ("a.b.io", "x.a.b.io"),
        "c.b.io": ("io", "b.io"),
        "a.co.id": ("id", "co.id"),
        "": ("", ""),
    }
    sites = create_df(spark, zip(cases), "site string")
    result_df = with_suffix_and_domain(
        sites, read_suffix_rules(spark, str(tmp_path / "rules"))
    )
    assert {site: tuple(rest) for site, *rest in result_df.collect()} == cases
    default_rows = with_suffix_and_domain(sites, default_suffix_rules(spark)).collect()
    assert ("a.co.id", "co.id", "a.co.id") in default_rows


def reference_posteriors(counts, priors):
    """Return the posterior ``(alpha, beta)`` for each host in ``{host: (bad_count, total_count)}``.

    Host names must have the form ``site.domain.suffix``.
    """

    def get_parent(name, level):
        return name.partition(".")[2] if level < 2 else ""

    def downweight(group):
        return group / (1 + (group[1] - 1) / priors.most_influence)

    levels = [{host: np.array(group, float) for host, group in counts.items()}]
    for level in range(3):
        levels.append(defaultdict(lambda: np.zeros(2)))
        for name, group in levels[level].items():
            levels[-1][get_parent(name, level)] += downweight(group)
    posteriors = {"": levels[3][""] + (1, 2)}
    for level in (2, 1, 0):
        groups = levels[level].items()
        prior_means = {
            name: np.divide(*posteriors[get_parent(name, level)] - downweight(g))
            for name, g in groups
        }
        group_stats = [
            (bad / n, n, prior_means[name]) for name, (bad, n) in groups if n > 1
        ]
        excess_variance = sum(
            (rate - p) ** 2 - p * (1 - p) / n for rate, n, p in group_stats
        )
        max_excess_variance = sum(p * (1 - p) * (1 - 1 / n) for _, n, p in group_stats)
        strength = (
            max_excess_variance / excess_variance - 1
            if excess_variance > 0
            else math.inf
        )
        strength = np.clip(strength, priors.least_strength, priors.most_strength)
        posteriors = {
            name: group + (strength * prior_means[name], strength)
            for name, group in groups
        }
    return {
        host: (alpha, weight - alpha) for host, (alpha, weight) in posteriors.items()
    }


def reference_beta_cdf(alpha, beta, rate):
    """Approximate the beta CDF by summing the density over a fine log-odds grid."""
    log_odds = np.linspace(-400, 400, 400_001)
    log_density = -alpha * np.logaddexp(0, -log_odds) - beta * np.logaddexp(0, log_odds)
    masses = np.exp(log_density - log_density.max())
    return (
        np.interp(math.log(rate / (1 - rate)), log_odds, masses.cumsum() - masses / 2)
        / masses.sum()
    )


def generate_host_counts():
    rng, counts = np.random.default_rng(3), {}
    for domain, mean in enumerate(rng.beta(1.2, 1.5, 18)):
        for site, total in enumerate([0, 1, 4, 25, 300 if domain < 3 else 9]):
            host = f"s{site}.d{domain}.{['org', 'co.id', 'de'][domain % 3]}"
            counts[host] = (
                rng.binomial(total, rng.beta(15 * mean, 15 - 15 * mean)),
                total,
            )
    return counts


def assert_verdicts_match_reference(rows, counts, priors):
    posteriors = reference_posteriors(counts, priors)
    for row in {row.host: row for row in rows}.values():
        alpha, beta = posteriors[row.host]
        assert row.bad_rate == pytest.approx(alpha / (alpha + beta), abs=1e-9)
        assert reference_beta_cdf(alpha, beta, row.bad_rate_bound) == pytest.approx(
            0.05, abs=1e-3
        )
        assert row.verdict == (
            "block" if reference_beta_cdf(alpha, beta, 0.5) < 0.05 else "allow"
        )
    assert (
        5 < len({row.host for row in rows if row.verdict == "block"}) < len(counts) / 2
    )


def test_reputation_with_unconstrained_priors_matches_reference(spark, either_join):
    counts = generate_host_counts()
    priors = PriorConfig(1e-9, 1e9, math.inf)
    pages = create_pages_df(spark, (f"http://{host}/" for host in counts))
    classified_df = classify_urls(
        pages, create_outcomes_df(spark, counts.items()), priors=priors
    )
    assert_verdicts_match_reference(classified_df.collect(), counts, priors)


def test_url_verdicts_query_matches_reference(spark, tmp_path):
    counts = generate_host_counts()
    pages = [
        (host, k < bad, k < n)
        for host, (bad, n) in counts.items()
        for k in range(n + 1)
    ]
    facts_df = create_df(
        spark, ((n, *page) for n, page in enumerate(pages)), PAGE_FACT_SCHEMA
    )
    text_expr = "concat('Text ', n)"
    html_expr = f"concat('<article>', {text_expr}, '</article>') html"
    tables = {
        "pages": facts_df.selectExpr(
            "n page_id", "concat('http://', host, '/', n) url", html_expr
        ),
        "documents": facts_df.selectExpr("-n doc_id", f"{text_expr} text"),
        "labels": facts_df.where("labelled").selectExpr(
            "-n doc_id", "1 quality", "int(bad) toxic"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert_verdicts_match_reference(
        queries.url_verdicts(spark, str(tmp_path)).collect(), counts, PriorConfig()
    )


def test_pages_inherit_labels_from_matching_documents(spark, either_join):
    docs = documents(
        spark, ["Fine & good.\nMore", "Junk <x>", "Junk <x>", "Unknown", None]
    )
    labels = [
        (0, 1, 0),
        (1, 1, 0),
        (2, None, 1),
        (3, None, None),
        (4, 0, 1),
        (None, 0, 1),
    ]
    articles = [
        "<h1>T</h1><p>Fine &amp; good.</p><p>More</p>",
        "<b>Junk &lt;x&gt;",
        "Unknown",
        "",
    ]
    html = [
        f"<nav>Home</nav><article>{article}</article>end" for article in articles
    ] + [None]
    labelled_df = label_pages(
        create_df(spark, zip("abcde", html), "url string, html string"),
        docs,
        create_df(spark, labels, "doc_id long, quality int, toxic int"),
    )
    assert sorted(labelled_df.collect()) == [("a", False), ("b", True)]


def test_url_verdicts_on_input_dataset(spark, given):
    urls = {row["page_id"]: row["url"] for row in read_input_rows(given, "pages")}
    rows = queries.url_verdicts(spark, given).collect()
    rates_by_host = defaultdict(set)
    assert sorted(row.page_id for row in rows) == sorted(urls)
    for row in rows:
        host, path = re.search(r"://([^/?#]*)([^?#]*)", urls[row.page_id]).groups()
        matching_rules = [
            (len(rule.name), rule.name, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        fallback = (0, None, "block" if row.bad_rate_bound > 0.5 else "allow")
        assert row[1:5] == (host, path, *max(matching_rules, default=fallback)[1:])
        rates_by_host[host].add(row.bad_rate)
    assert all(len(rates) == 1 for rates in rates_by_host.values())
    tables = (
        read_table(spark, given, name) for name in ("pages", "documents", "labels")
    )
    assert label_pages(*tables).count() > len(urls) / 4


def test_handles_empty_input_and_rejects_invalid_rule(spark):
    assert (
        classify_urls(
            create_pages_df(spark, []), create_df(spark, [], OUTCOME_SCHEMA)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="allow or block"):
        UrlRule("maybe", "com")
