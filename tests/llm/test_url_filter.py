"""Tests for URL parsing and rule matching against hand-written cases, and for host reputation shrinkage."""

import numpy as np
import pytest

from quarterlight.llm import queries
from quarterlight.llm.url_filter import HostReputation
from tests.comparing import to_sorted_tuples
from tests.llm.corpus import sort_tuples, with_clashing_columns, write_corpus

# All URLs are synthetic test data.
URL_RULE_CASES = [
    (
        "https://Example.ORG/es/1?x#y",
        "example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "http://m.example.org/en/12",
        "m.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    ("http://m.example.org/en/21", "m.example.org", "/en/21", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://a.example.com/de/", "a.example.com", "/de/", "com/de/", "block"),
    ("http://a.example.com/de/", "a.example.com", "/de/", "com/de/", "block"),
    ("http://a.example.com/DE/", "a.example.com", "/DE/", None, "allow"),
    ("http://example.org?next=http://b.com/de/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("://É.Com/fr/\nx", "É.com", "/fr/\nx", "com/fr/", "allow"),
    ("file:///es/", "", "/es/", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("http://a.net/" + "x" * 100_000, "a.net", "/" + "x" * 100_000, None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_outcomes_df(spark, counts: dict[str, tuple[int, int]]):
    rows = [
        (f"http://{host}/{i}", i < n_bad)
        for host, (n_bad, n_pages) in counts.items()
        for i in range(n_pages)
    ]
    return spark.createDataFrame(
        [*rows, (None, True), ("http://x.test/", None)], "url string, is_bad boolean"
    )


def pages(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_parses_urls_and_applies_rules_without_labels(spark):
    reputation = HostReputation.fit(make_outcomes_df(spark, {}))
    pages_df = with_clashing_columns(
        pages(spark, [row[0] for row in URL_RULE_CASES]),
        "host",
        "rate",
        "name",
        "_belief",
        "_name",
    )
    verdicts_df = reputation.with_verdicts(pages_df, queries.URL_RULES)
    assert to_sorted_tuples(
        verdicts_df, "url", "host", "path", "rule", "verdict"
    ) == sort_tuples(URL_RULE_CASES)
    assert set(to_sorted_tuples(verdicts_df, "rate", "name", "_belief", "_name")) == {
        ("extra",) * 4
    }
    assert reputation.with_verdicts(pages(spark, [])).collect() == []


def test_priors_propagate_from_suffix_to_domain_to_host(spark, as_if_large):
    counts = {
        f"{sub}.site{n}.test": (n % 3, 30) for n in range(12) for sub in ("www", "blog")
    }
    counts |= {
        "a.spam.test": (58, 60),
        "b.spam.test": (39, 40),
        "one.site1.test": (1, 1),
        "even.test": (21, 40),
    }
    counts |= {"spam.co.uk": (40, 40), "fine.co.uk": (2, 90), "10.0.0.1": (30, 30)}
    expected = {
        "a.spam.test": "block",
        "new.spam.test": "block",
        "me@new.spam.test.:8080": "block",
        "www.spam.co.uk": "block",
        "10.0.0.1": "block",
        "99.0.0.1": "allow",
        "other.co.uk": "allow",
        "one.site1.test": "allow",
        "even.test": "allow",
        "unknown.example": "allow",
    }
    reputation = HostReputation.fit(make_outcomes_df(spark, counts))
    pages_df = pages(spark, [f"http://{host}/" for host in expected])
    rows_by_host = {
        row.host: row for row in reputation.with_verdicts(pages_df).collect()
    }
    assert {host: row.verdict for host, row in rows_by_host.items()} == expected

    suffix_counts = np.sum(
        [host_counts for host, host_counts in counts.items() if host.endswith(".test")],
        axis=0,
    )
    alpha = 200 * reputation.overall_rate
    beta = 200 * (1 - reputation.overall_rate)
    for level, (n_bad, n_labelled) in {
        "suffix": suffix_counts,
        "domain": (21, 40),
        "host": (21, 40),
    }.items():
        prior_scale = min(1, reputation.strengths[level] / (alpha + beta))
        alpha = alpha * prior_scale + n_bad
        beta = beta * prior_scale + n_labelled - n_bad
    assert rows_by_host["even.test"].bad_rate == pytest.approx(alpha / (alpha + beta))
    quantile = np.quantile(np.random.default_rng(0).beta(alpha, beta, 200_000), 0.05)
    assert rows_by_host["even.test"].bad_rate_floor == pytest.approx(
        quantile, abs=0.003
    )


def test_prior_strength_is_recovered_from_beta_binomial_hosts(spark):
    rng = np.random.default_rng(0)
    counts = {
        f"h{n}.d{n % 3}.test": (int(rng.binomial(25, rng.beta(3, 7))), 25)
        for n in range(2000)
    }
    assert HostReputation.fit(make_outcomes_df(spark, counts)).strengths[
        "host"
    ] == pytest.approx(10, rel=0.2)


def test_pages_join_labels_on_doc_id_in_url_path(spark, tmp_path):
    page_rows = [
        (
            1000 + n,
            f"http://{'spam' if n < 30 else f'site{n % 5}'}.test/en/{n}.html?page=2",
        )
        for n in range(150)
    ]
    label_rows = [(n, int(n >= 15), int(15 <= n < 29)) for n in range(150)]
    verdicts_df = queries.url_verdicts(
        spark, write_corpus(spark, tmp_path, pages=page_rows, labels=label_rows)
    )
    assert to_sorted_tuples(verdicts_df, "page_id", "verdict") == [
        (1000 + n, "block" if n < 30 else "allow") for n in range(150)
    ]
