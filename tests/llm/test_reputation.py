"""Tests for URL reputation with shrinkage towards domain and suffix priors, on synthetic hosts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmstrata.llm import urls
from filmstrata.llm.reputation import (
    ReputationModel,
    UrlRule,
    fit_reputation,
    classify_urls,
)
from tests.support import assert_rows

OUTCOMES_SCHEMA = "url string, bad boolean"


def make_labelled_urls(host: str, n_bad: int, n_good: int) -> list[tuple[str, bool]]:
    return [(f"http://{host}/", n < n_bad) for n in range(n_bad + n_good)]


@pytest.fixture(scope="module")
def reputation(frame) -> ReputationModel:
    rows = [(None, True), ("no host", True), ("http://unjudged.test/", None)]
    for n in range(12):
        rows += make_labelled_urls(f"www.fine{n}.test", 1, 19) + make_labelled_urls(
            f"blog.fine{n}.test", n % 4, 16
        )
        rows += make_labelled_urls(f"s{n}.farm.test", 9, 1) + make_labelled_urls(
            f"www.junk{n}.invalid", 18, 2
        )
    rows += make_labelled_urls("unlucky.fine0.test", 1, 0) + make_labelled_urls(
        "hacked.fine1.test", 300, 10
    )
    rows += make_labelled_urls("honest.farm.test", 10, 3000)
    return fit_reputation(frame(OUTCOMES_SCHEMA, rows))


def test_hosts_with_few_labels_fall_back_to_parent_prior(frame, reputation):
    expected = [
        ("unlucky.fine0.test", "site", "allow"),
        ("hacked.fine1.test", "site", "block"),
        ("me@hacked.fine1.test.:8080", "site", "block"),
        ("honest.farm.test", "site", "allow"),
        ("new.farm.test", "domain", "block"),
        ("new.fine5.test", "domain", "allow"),
        ("new.invalid", "suffix", "block"),
        ("new.test", "suffix", "allow"),
        ("new.example", "web", "allow"),
    ]
    pages = frame("url string", [f"https://{host}/page" for host, *_ in expected])
    assert_rows(
        classify_urls(pages, reputation).select("host", "evidence", "verdict"), expected
    )


def test_shrinkage_estimates_have_lower_error_than_observed_rates(frame):
    rng = np.random.default_rng(0)
    rows = []
    true_rates = {}
    observed_rates = {}
    for domain, mean in enumerate(rng.beta(2, 4, 60)):
        for site, rate in enumerate(rng.beta(20 * mean, 20 * (1 - mean), 10)):
            host = f"s{site}.d{domain}.test"
            n_bad = int(rng.binomial(5, rate))
            true_rates[host], observed_rates[host] = rate, n_bad / 5
            rows += make_labelled_urls(host, n_bad, 5 - n_bad)
    outcomes = frame(OUTCOMES_SCHEMA, rows)
    result = classify_urls(
        outcomes.select("url").distinct(), fit_reputation(outcomes)
    ).toPandas()
    expected = result.host.map(true_rates)
    raw_mse = np.mean((result.host.map(observed_rates) - expected) ** 2)
    assert np.mean((result.bad_share - expected) ** 2) < 0.35 * raw_mse
    assert 0.92 < np.mean(result.bad_share_bound <= expected) < 0.99


def test_longest_matching_rule_overrides_reputation(frame, reputation):
    rules = [UrlRule("block", "test"), UrlRule("allow", "farm.test", "/en/")]
    expected = [
        (
            "HTTP://S1.Farm.TEST/en/A?q=/x#y",
            "s1.farm.test",
            "/en/A",
            "farm.test/en/",
            "allow",
        ),
        ("http://farm.test/EN/", "farm.test", "/EN/", "test/", "block"),
        ("http://myfarm.test/en/", "myfarm.test", "/en/", "test/", "block"),
        ("http://new.test?u=http://farm.test/en/", "new.test", "", None, "allow"),
        ("x://É.contest/\n", "É.contest", "/\n", None, "allow"),
        ("farm.test/en/", "", "", None, "allow"),
        ("a://b/" + "long" * 300_000, "b", "/" + "long" * 300_000, None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages = frame(
        "url string, site int, host int", [(row[0], 1, 2) for row in expected]
    )
    result = classify_urls(pages, reputation, rules).where("site = 1")
    assert_rows(result.select("url", "host", "path", "rule", "verdict"), expected)


def test_extracts_public_suffix_and_registered_domain(frame):
    expected = [
        ("a.b.example.co.uk", "co.uk", "example.co.uk"),
        ("www.example.org", "org", "example.org"),
        ("localhost", "localhost", "localhost"),
        ("192.0.2.1", "", "192.0.2.1"),
    ]
    host = F.col("name")
    suffix = urls.public_suffix(host)
    hosts = frame("name string", [row[0] for row in expected])
    assert_rows(
        hosts.select(host, suffix, urls.registered_domain(host, suffix)), expected
    )


def test_allows_all_urls_without_labels(frame):
    empty_model = fit_reputation(frame(OUTCOMES_SCHEMA, []))
    pages = frame("url string", ["http://a.test/"])
    assert_rows(
        classify_urls(pages, empty_model).select("bad_share", "verdict"),
        [(0.5, "allow")],
    )
    assert classify_urls(pages.limit(0), empty_model).isEmpty()
