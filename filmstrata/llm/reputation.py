"""Filter URLs by explicit rules, falling back to host reputation when no rule matches.

Reputation is a hierarchical model: a host's bad-page rate is beta-distributed around the rate of
its registered domain, the domain's around that of its public suffix, and the suffix's around the
global rate. Prior strengths are estimated from the labelled pages (empirical Bayes). Hosts with
few labels therefore shrink towards their parent's rate, while hosts with many rely on their own.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.names import named
from filmstrata.llm.frames import salted_left_join
from filmstrata.llm.urls import (
    COMPOUND_SUFFIXES,
    host_name,
    public_suffix,
    registered_domain,
    url_host,
    url_path,
)
from filmstrata.sources.scratch import Workspace, materialize

# Ordered from least to most specific. ``web`` is the root level, shared by all pages.
_HIERARCHY_LEVELS = ["web", "suffix", "domain", "site"]

# Minimum, maximum and default prior strength, as pseudo-counts of pages. The default applies when
# no group has two members to estimate the variance from.
_WEAKEST_PRIOR = 2.0
_STRONGEST_PRIOR = 100.0
_UNKNOWN_PRIOR = 10.0

VERDICT_COLUMNS = (
    "host",
    "path",
    "rule",
    "evidence",
    "bad_share",
    "bad_share_bound",
    "verdict",
)


class UrlRule(NamedTuple):
    """Allow or block the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The concatenated host and path, e.g. ``example.net/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class ReputationModel:
    """Beta posteriors of the bad-page rate, each a ``mean`` and a ``weight`` in pages.

    ``levels`` holds one DataFrame each for suffixes, domains and sites. ``overall`` is the global
    posterior.
    """

    levels: dict[str, DataFrame]
    overall: tuple[float, float]
    compound_suffixes: Collection[str]


def fit_reputation(
    labelled_pages: DataFrame,
    url_col: str = "url",
    bad_col: str = "bad",
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> ReputationModel:
    """Fit a reputation model on all labelled pages.

    Rows without a label or a host are ignored; every other row is one observation. Pages are
    pre-aggregated by host before any shuffle, and only two sums per level reach the driver.
    """
    labelled_pages = labelled_pages.select(named(url_col), named(bad_col)).toDF(
        "url", "bad"
    )
    is_bad = F.col("bad").cast("boolean")
    site_stats = (
        _with_site(labelled_pages)
        .filter(is_bad.isNotNull() & (F.col("site") != ""))
        .groupBy("site")
        .agg(
            F.count("*").cast("double").alias("pages"),
            F.avg(is_bad.cast("int")).alias("share"),
        )
    )
    stats = _with_domain_hierarchy(site_stats, compound_suffixes)
    with Workspace() as workspace:
        # Bottom-up pass: the prior strength caps the effective sample size that a child
        # contributes to its parent, regardless of its page count.
        level_stats, strengths = {}, {}
        for depth in range(len(_HIERARCHY_LEVELS) - 1, 0, -1):
            level, group_cols = _HIERARCHY_LEVELS[depth], _HIERARCHY_LEVELS[:depth]
            stats = workspace.store(stats)
            strength = strengths[level] = _estimate_prior_strength(stats, group_cols)
            effective_size = (
                F.col("pages") * (strength + 1) / (F.col("pages") + strength)
            )
            level_stats[level] = stats.withColumn("voice", effective_size)
            bad_share = F.sum(F.col("voice") * F.col("share")) / F.sum("voice")
            stats = level_stats[level].groupBy(*group_cols)
            stats = stats.agg(F.sum("voice").alias("pages"), bad_share.alias("share"))

        page_count, bad_share = stats.select("pages", "share").first() or (0.0, 0.0)
        overall = ((page_count * bad_share + 1) / (page_count + 2), page_count + 2)

        # Top-down pass: a child's prior is its parent's posterior, excluding the child's own
        # contribution (leave-one-out).
        posteriors: dict[str, DataFrame] = {}
        for parent_level, level in zip(_HIERARCHY_LEVELS, _HIERARCHY_LEVELS[1:]):
            if parent_level in posteriors:
                children = level_stats[level].join(
                    posteriors[parent_level], parent_level
                )
            else:
                children = level_stats[level].withColumns(_constant_posterior(overall))
            posteriors[level] = materialize(
                _compute_posteriors(children, level, strengths[level])
            )
    return ReputationModel(posteriors, overall, compound_suffixes)


def classify_urls(
    pages: DataFrame,
    model: ReputationModel,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    z_score: float = 1.645,
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule`` and ``verdict`` (allow or block).

    The longest matching rule applies, with ties broken by rule order. If none matches, a page is
    blocked when ``bad_share_bound`` exceeds ``max_bad_share``. This lower bound is ``z_score``
    posterior standard deviations below the mean ``bad_share``, which avoids blocking on sparse
    data. ``evidence`` is the most specific level with labels: site, domain, suffix or web.

    A null URL, or one without ``://``, gets an empty host and path and the global reputation.
    Duplicate rows are preserved. Each site is scored once, and the scores are attached to the
    pages with a single salted join.
    """
    other_cols = [name for name in pages.columns if name.lower() not in VERDICT_COLUMNS]
    urls = pages.select(
        named(url_col).alias("url"), F.struct(*map(named, other_cols)).alias("others")
    )
    urls = _with_site(urls)
    sites = materialize(
        _get_most_specific_posteriors(urls.select("site").distinct(), model)
    )
    urls = salted_left_join(urls, sites, "site")

    posterior = F.col("posterior")
    stddev = F.sqrt(
        posterior["mean"] * (1 - posterior["mean"]) / (posterior["weight"] + 1)
    )
    lower_bound = F.greatest(posterior["mean"] - z_score * stddev, F.lit(0.0))
    urls = urls.withColumn("path", url_path(F.col("url"))).withColumn(
        "rule", _match_rule(rules)
    )
    reputation_verdict = F.when(lower_bound > max_bad_share, "block").otherwise("allow")
    return urls.select(
        "others.*",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        posterior["level"].alias("evidence"),
        posterior["mean"].alias("bad_share"),
        lower_bound.alias("bad_share_bound"),
        F.coalesce("rule.verdict", reputation_verdict).alias("verdict"),
    )


def _get_most_specific_posteriors(
    sites: DataFrame, model: ReputationModel
) -> DataFrame:
    """Return each ``site`` with the ``posterior`` of its most specific labelled level."""
    sites = _with_domain_hierarchy(sites, model.compound_suffixes)
    candidates = [_posterior_struct("web", **_constant_posterior(model.overall))]
    for level, level_df in model.levels.items():
        posterior = _posterior_struct(level, F.col("mean"), F.col("weight")).alias(
            f"of_{level}"
        )
        sites = sites.join(level_df.select(level, posterior), level, "left")
        candidates.insert(0, F.col(f"of_{level}"))
    return sites.select("site", F.coalesce(*candidates).alias("posterior"))


def _with_site(urls: DataFrame) -> DataFrame:
    urls_with_host = urls.withColumn("host", url_host(F.col("url")))
    return urls_with_host.withColumn("site", host_name(F.col("host")))


def _with_domain_hierarchy(
    sites: DataFrame, compound_suffixes: Collection[str]
) -> DataFrame:
    return (
        sites.withColumn("web", F.lit(""))
        .withColumn("suffix", public_suffix(F.col("site"), compound_suffixes))
        .withColumn("domain", registered_domain(F.col("site"), F.col("suffix")))
    )


def _estimate_prior_strength(children: DataFrame, group_cols: Sequence[str]) -> float:
    """Estimate the beta prior's strength, in pages, by the method of moments.

    Child rates vary around their parent's rate due to sampling noise. Any excess variance comes
    from the intraclass correlation between pages of the same child, which is 1 / (strength + 1).
    """
    page_count = F.col("pages")
    bad_share = F.col("share")
    total = F.sum(page_count)
    mean = F.sum(page_count * bad_share) / total
    variance = mean * (1 - mean) * F.try_divide(total, total - 1)
    dof = F.count("*") - 1
    group_stats = children.groupBy(*group_cols).agg(
        (F.sum(page_count * bad_share**2) - total * mean**2 - variance * dof).alias(
            "excess"
        ),
        (variance * (total - F.sum(page_count**2) / total - dof)).alias("room"),
    )
    excess, max_excess = group_stats.agg(F.sum("excess"), F.sum("room")).first()
    if max_excess is None or max_excess < 1e-6:
        return _UNKNOWN_PRIOR
    strength = max_excess / excess - 1 if excess > 0 else _STRONGEST_PRIOR
    return min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)


def _compute_posteriors(children: DataFrame, level: str, strength: float) -> DataFrame:
    """Compute each child's posterior from its counts and its parent's ``mean`` and ``weight``."""
    remaining_weight = F.col("weight") - F.col("voice")
    prior_mean = (
        F.col("weight") * F.col("mean") - F.col("voice") * F.col("share")
    ) / remaining_weight
    # The parent's rate is itself uncertain, which weakens the prior.
    prior_weight = strength * remaining_weight / (strength + remaining_weight + 1)
    weight = prior_weight + F.col("pages")
    mean = (prior_weight * prior_mean + F.col("pages") * F.col("share")) / weight
    return children.select(level, mean.alias("mean"), weight.alias("weight"))


def _constant_posterior(overall: tuple[float, float]) -> dict[str, Column]:
    return {"mean": F.lit(overall[0]), "weight": F.lit(overall[1])}


def _posterior_struct(level: str, mean: Column, weight: Column) -> Column:
    return F.struct(
        F.lit(level).alias("level"), mean.alias("mean"), weight.alias("weight")
    )


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = F.col("host"), F.col("path")
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(*matches, F.lit(None).cast("struct<name:string,verdict:string>"))
