"""URL-based page filtering: explicit rules take precedence, with host reputation as the fallback.

A host's bad-page rate is estimated by empirical Bayes. Its labelled pages update a beta prior centred on the
estimate for its registered domain. The domain is shrunk towards its public suffix in the same way, and the suffix
towards the whole crawl. Prior strength is derived from the between-group variance at each level. A host is blocked
only when the lower bound of its posterior exceeds the threshold, so weak evidence never blocks a host.

Only built-in expressions are used. Labelled pages are pre-aggregated to counts per name before the first shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.llm.tasks import unique_column_name
from quarterlight.operators.joins import with_join_hint
from quarterlight.sources.workspace import materialize_checkpoint

ALLOW, BLOCK = "allow", "block"

# Common two-label public suffixes; for any other host, the last label is treated as the suffix.
TWO_LABEL_SUFFIXES = (
    *(
        "ac.uk",
        "co.in",
        "co.jp",
        "co.kr",
        "co.nz",
        "co.uk",
        "co.za",
        "com.ar",
        "com.au",
        "com.br",
        "com.cn",
    ),
    *("com.mx", "com.tr", "com.tw", "gov.uk", "net.au", "org.au", "org.uk"),
)

_LEVELS = ("suffix", "domain", "host")
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 200.0


class Rule(NamedTuple):
    """An allow or block rule for a lower-case host and its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class ReputationSettings:
    """Thresholds for blocking a host: its bad-page rate must exceed ``max_bad_rate`` at the given ``confidence``."""

    max_bad_rate: float = 0.5
    confidence: float = 0.95
    two_label_suffixes: Sequence[str] = TWO_LABEL_SUFFIXES


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and any ``/``, ``?`` or ``#``; empty if absent."""
    return F.translate(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1),
        _UPPER,
        _UPPER.lower(),
    )


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


@dataclass(frozen=True)
class HostReputation:
    """A reputation model built from labelled ``pages`` and ``bad`` page counts per ``level`` and ``name``.

    For each level, ``groups`` holds the number of names and ``strengths`` the prior strength as a page pseudo-count.
    """

    settings: ReputationSettings
    counts: DataFrame
    groups: dict[str, int]
    overall_rate: float
    strengths: dict[str, float]

    @classmethod
    def fit(
        cls, outcomes: DataFrame, settings: ReputationSettings = ReputationSettings()
    ) -> "HostReputation":
        """Fit a model on all rows of ``url`` and boolean ``is_bad``, ignoring those without a host or a label."""
        labelled = (
            outcomes.select(extract_host(F.col("url")).alias("host"), "is_bad")
            .dropna()
            .filter("host != ''")
        )
        names = _host_names_by_level(F.col("host"), settings)
        hierarchy = [
            F.struct(
                F.lit(level).alias("level"), name.alias("name"), parent.alias("parent")
            )
            for (level, name), parent in zip(
                names.items(), [F.lit(""), *names.values()]
            )
        ]
        agg_exprs = F.count("*").alias("pages"), F.count_if("is_bad").alias("bad")
        exploded = labelled.select("is_bad", F.inline(F.array(*hierarchy)))
        counts = materialize_checkpoint(
            exploded.groupBy("level", "name", "parent").agg(*agg_exprs)
        )

        level_stats = {row.level: row for row in _estimate_dispersion(counts).collect()}
        suffix_stats = level_stats.get(_LEVELS[0])
        overall_rate = (
            (suffix_stats.bad + 0.5) / (suffix_stats.pages + 1) if suffix_stats else 0.5
        )
        group_counts = {
            level: level_stats[level].groups if level_stats else 0 for level in _LEVELS
        }
        strengths = {
            level: _prior_strength(
                level_stats[level].correlation if level_stats else None
            )
            for level in _LEVELS
        }
        return cls(settings, counts, group_counts, overall_rate, strengths)

    def with_verdicts(self, pages: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
        """Add ``host``, ``path``, the longest matching ``rule``, ``bad_rate``, ``bad_rate_floor`` and ``verdict``.

        Ties in rule length go to the first rule. A host without labelled pages inherits the prior from the nearest
        level that has some. A null URL, or one without ``://``, has an empty host and path, matches no rule, and
        falls back to the overall crawl rate. Duplicate rows are preserved and each gets a verdict.
        """
        host = F.col("host")
        path = F.col("path")
        estimate_col = unique_column_name(pages, "_belief")
        scored = pages.withColumns(
            {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
        )
        scored = scored.withColumn(
            estimate_col, _belief(F.lit(self.overall_rate), F.lit(_MAX_STRENGTH))
        )
        for level, name in _host_names_by_level(host, self.settings).items():
            scored = self._updated(scored, estimate_col, level, name)

        rate = F.col(estimate_col)["rate"]
        weight = F.col(estimate_col)["weight"]
        lower_bound = _beta_lower_bound(
            rate * weight, (1 - rate) * weight, self.settings.confidence
        )
        reputation_verdict = F.when(
            lower_bound > self.settings.max_bad_rate, BLOCK
        ).otherwise(ALLOW)
        rule = _longest_matching_rule(host, path, rules)
        verdict = F.coalesce(rule["verdict"], reputation_verdict)
        output_cols = {
            "rule": rule["name"],
            "bad_rate": rate,
            "bad_rate_floor": lower_bound,
            "verdict": verdict,
        }
        return scored.withColumns(output_cols).drop(estimate_col)

    def _updated(
        self, pages: DataFrame, estimate_col: str, level: str, name: Column
    ) -> DataFrame:
        """Update the estimate with this level's counts, using it as a prior with strength capped at its own weight."""
        join_key = unique_column_name(pages, "_name")
        counts_col = unique_column_name(pages, "_counts")
        level_counts = self.counts.filter(F.col("level") == level)
        level_counts = level_counts.select(
            F.col("name").alias(join_key), F.struct("pages", "bad").alias(counts_col)
        )
        joined = pages.join(
            with_join_hint(level_counts, self.groups[level]),
            name == F.col(join_key),
            "left",
        )

        total, bad = (
            F.coalesce(F.col(counts_col)[field], F.lit(0)) for field in ("pages", "bad")
        )
        strength = F.least(F.col(estimate_col)["weight"], F.lit(self.strengths[level]))
        posterior = _belief(
            (bad + strength * F.col(estimate_col)["rate"]) / (total + strength),
            total + strength,
        )
        return joined.withColumn(estimate_col, posterior).drop(join_key, counts_col)


def _belief(rate: Column, weight: Column) -> Column:
    return F.struct(rate.alias("rate"), weight.alias("weight"))


def _host_names_by_level(
    host: Column, settings: ReputationSettings
) -> dict[str, Column]:
    """Return the host's name per level, without user info, port or trailing dot. IP addresses are never truncated."""
    hostname = F.regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")
    is_ip_address = hostname.rlike(r"^[0-9.]+$|^\[")
    has_two_label_suffix = F.substring_index(hostname, ".", -2).isin(
        *settings.two_label_suffixes
    )

    def extract_last_labels(count: int) -> Column:
        labels = F.substring_index(hostname, ".", -count)
        extended_labels = F.substring_index(hostname, ".", -count - 1)
        return (
            F.when(is_ip_address, hostname)
            .when(has_two_label_suffix, extended_labels)
            .otherwise(labels)
        )

    return dict(
        zip(_LEVELS, (extract_last_labels(1), extract_last_labels(2), hostname))
    )


def _estimate_dispersion(counts: DataFrame) -> DataFrame:
    """Compute each level's totals and intraclass ``correlation`` by the beta-binomial method of moments.

    This is the ANOVA estimator, comparing groups that share a parent. It needs only sums per parent, so a suffix
    that covers most domains does not cause skew.
    """
    parent_stats = counts.groupBy("level", "parent").agg(
        F.count("*").alias("groups"),
        F.sum("pages").alias("pages"),
        F.sum("bad").alias("bad"),
        F.expr("sum(pow(bad, 2) / pages) AS squared_rates"),
        F.expr("sum(pow(pages, 2)) AS squared_sizes"),
    )
    level_stats = parent_stats.groupBy("level").agg(
        *[F.sum(name).alias(name) for name in ("groups", "pages", "bad")],
        F.expr(
            "try_divide(sum(squared_rates - pow(bad, 2) / pages), sum(groups - 1)) AS between"
        ),
        F.expr("try_divide(sum(bad - squared_rates), sum(pages - groups)) AS within"),
        F.expr(
            "try_divide(sum(pages - squared_sizes / pages), sum(groups - 1)) AS usual_size"
        ),
    )
    between, within, group_size = map(F.col, ("between", "within", "usual_size"))
    return level_stats.withColumn(
        "correlation",
        F.try_divide(between - within, between + (group_size - 1) * within),
    )


def _prior_strength(correlation: float | None) -> float:
    """Return the prior strength as a page pseudo-count. Groups that differ only by chance get maximum pooling."""
    return max(_MIN_STRENGTH, 1 / max(correlation or 0, 1 / (_MAX_STRENGTH + 1)) - 1)


def _beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate a lower beta quantile by the arcsine square root transform, roughly normal even near 0 and 1."""
    angle = F.asin(F.sqrt(alpha / (alpha + beta))) - NormalDist().inv_cdf(
        confidence
    ) / (2 * F.sqrt(alpha + beta))
    return F.sin(F.greatest(angle, F.lit(0.0))) ** 2


def _longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    match_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )
