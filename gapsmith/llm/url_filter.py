"""Allow or block URLs using explicit rules, falling back to host reputation.

A host's bad-page rate has a beta prior centred on its registered domain's rate. The domain's prior is
centred on its suffix's rate, and the suffix's on the global rate. The prior strength at each level
is estimated from the outcomes (empirical Bayes). Only built-in SQL functions are used.
"""

import json
import re
import string
from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    sqrt,
    substring_index,
    transform,
    translate,
    trim,
    when,
    zeroifnull,
)

from gapsmith.functions.arrays import let, record
from gapsmith.functions.text import count_occurrences, or_empty_string
from gapsmith.operators.skew import lookup_join
from gapsmith.session import checkpoint

# Common second-level domains under country-code TLDs, and hosts with user-owned subdomains.
_COUNTRY_SECOND_LEVEL_DOMAINS = "ac co com edu gob gov mil ne net or org".split()
_SHARED_HOSTS = ["blogspot.com", "github.io"]

_LEVELS = ("everything", "suffix", "domain", "site")
_DEFAULT_STRENGTH, _MAX_STRENGTH = 10.0, 1_000.0


class Rule(NamedTuple):
    """A ``verdict`` for URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``; both are empty if it is missing."""
    host, path = (
        regexp_extract(or_empty_string(url), r"://([^/?#]*+)([^?#]*+)", group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def common_suffixes(spark: SparkSession) -> DataFrame:
    """Build a fallback public suffix list: common second-level domains under any two-letter TLD, plus shared hosts."""
    letters = split(lit(string.ascii_lowercase), "")
    countries = (
        spark.range(1)
        .withColumn("a", explode(letters))
        .withColumn("b", explode(letters))
    )
    suffix = explode(
        transform(
            lit(_COUNTRY_SECOND_LEVEL_DOMAINS),
            lambda sld: concat(sld, lit("."), "a", "b"),
        )
    )
    return countries.select(suffix.alias("suffix")).union(
        spark.range(1).select(explode(lit(_SHARED_HOSTS)))
    )


def _count_labels(hostname: Column | str) -> Column:
    return count_occurrences(hostname, ".") + 1


def _last_labels(hostname: Column, count: Column) -> Column:
    return call_function("substring_index", hostname, lit("."), -count)


def _join_on_domain_suffix(
    df: DataFrame, host_col: str, lookup: DataFrame, how: str
) -> DataFrame:
    """Explode ``host_col`` into domain suffixes, up to the longest in ``lookup``, and join on ``tail``."""
    max_labels = lookup.agg(F.max(_count_labels("tail"))).first()[0] or 1
    label_counts = explode(
        sequence(lit(1), least(_count_labels(host_col), lit(max_labels)))
    )
    candidates = df.withColumn("labels", label_counts).withColumn(
        "tail", _last_labels(col(host_col), col("labels"))
    )
    return lookup_join(candidates, lookup, ["tail"], [host_col], how)


def _get_host_hierarchy(hosts: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Return each ``host`` with its key at every level of the hierarchy.

    User info, port and a trailing dot are ignored, and all IP addresses share one suffix. The longest
    matching ``suffix`` is used, falling back to the last label. As in the public suffix list, ``*.ck``
    makes every name directly under ck a suffix, and the exception ``!www.ck`` takes precedence.
    """
    entry = lower(trim("suffix"))
    marker = col("mark")
    site = col("site")
    labels = col("labels")
    suffix_rules = suffixes.select(
        regexp_replace(entry, r"\A(?:\*\.|!)", ""), left(entry, lit(1))
    ).toDF("tail", "mark")
    sites = hosts.withColumn(
        "site", regexp_replace(substring_index("host", "@", -1), r"\.?(?::\d*+)?\z", "")
    )
    exception_labels = F.max(when(marker == "!", labels - 1))
    matched_labels = F.max(
        when(marker == "*", when(labels < _count_labels(site), labels + 1)).when(
            marker.isNotNull(), labels
        )
    )
    is_ip_address = site.rlike(r"\A(?:\[.*|[\d.]++)\z")
    suffix = when(is_ip_address, "[address]").otherwise(_last_labels(site, labels))
    domain = when(is_ip_address, site).otherwise(_last_labels(site, labels + 1))
    return checkpoint(
        _join_on_domain_suffix(sites, "site", suffix_rules, "left")
        .groupBy("host", "site")
        .agg(coalesce(exception_labels, matched_labels, lit(1)).alias("labels"))
        .select(
            "host",
            *(
                key.alias(level)
                for key, level in zip((lit("*"), suffix, domain, site), _LEVELS)
            ),
        )
    )


def _estimate_prior_strength(
    child_counts: DataFrame, parent_keys: Sequence[str]
) -> float:
    """Estimate the strength, in pages, of a parent's rate as the prior for its children.

    Uses the weighted moment estimator of Kleinman, "Proportions with extraneous variance", 1973,
    pooled over all parents. Weights saturate with page count, so no single child dominates the estimate.
    """
    pages = col("pages")
    rate = col("bad") / col("pages")
    weight = pages / (pages + _DEFAULT_STRENGTH)
    aggregates = {
        "between": F.sum(weight * rate * rate)
        - F.sum(weight * rate) ** 2 / F.sum(weight),
        "per_spread": F.sum(weight) - F.sum(weight * weight) / F.sum(weight),
        "per_noise": F.sum(weight / pages)
        - F.sum(weight * weight / pages) / F.sum(weight),
        "inside": F.sum(weight * rate * (1 - rate)),
        "inside_weight": F.sum(weight * (1 - 1 / pages)),
    }
    parent_stats = child_counts.groupBy(*parent_keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    totals = parent_stats.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in aggregates)
    ).first()
    if min(totals.per_spread, totals.inside_weight) < 0.01:
        return _DEFAULT_STRENGTH
    within_var = totals.inside / totals.inside_weight
    between_var = (totals.between - totals.per_noise * within_var) / totals.per_spread
    return (
        _MAX_STRENGTH
        if between_var * _MAX_STRENGTH <= within_var
        else max(within_var / between_var, 1.0)
    )


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Compute a beta distribution quantile using Paulson's cube-root approximation (1942).

    The error is within 0.01 for shape parameters of at least 1, and 0.03 at 0.5. Smaller shapes are clamped to 0.5.
    """
    z = NormalDist().inv_cdf(probability)

    def approximate_quantile(shapes: Column) -> Column:
        a = 1 / (9 * shapes.alpha)
        b = 1 / (9 * shapes.beta)
        root = sqrt(
            greatest(a * (1 - b) ** 2 + b * (1 - a) ** 2 - z * z * a * b, lit(0.0))
        )
        ratio = greatest((1 - a) ** 2 - z * z * a, lit(0.0)) / (
            (1 - a) * (1 - b) - z * root
        )
        return 1 - 1 / (1 + shapes.alpha / shapes.beta * ratio**3)

    if probability > 0.5:
        return 1 - beta_quantile(beta, alpha, 1 - probability)
    return let(
        record(alpha=greatest(alpha, lit(0.5)), beta=greatest(beta, lit(0.5))),
        approximate_quantile,
    )


def compute_host_reputation(
    hosts: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: DataFrame | None = None,
) -> DataFrame:
    """Compute ``judged_pages``, the posterior ``bad_rate`` and its ``lower_bound`` for each distinct ``host``.

    ``outcomes`` has a ``url`` and a boolean ``is_bad`` per labelled page. Every row is counted except
    those missing a host or an outcome. A child contributes only its effective sample size to its
    parent, so one very large host cannot dominate its siblings' estimates. An unseen host gets the
    estimate of its nearest observed ancestor, or 0.5 if there are no outcomes. A null host is treated as
    empty. ``suffixes`` lists each public ``suffix``, with wildcards and exceptions; the default is ``common_suffixes``.
    """
    counts = checkpoint(
        outcomes.select(parse_host_and_path("url")[0], col("is_bad").cast("double"))
        .where((col("host") != "") & col("is_bad").isNotNull())
        .groupBy("host")
        .agg(F.sum("is_bad").alias("bad"), F.count("*").cast("double").alias("pages"))
    )
    hosts = checkpoint(hosts.select(or_empty_string("host").alias("host")).distinct())
    suffixes = common_suffixes(hosts.sparkSession) if suffixes is None else suffixes
    hierarchy = _get_host_hierarchy(hosts.union(counts.select("host")), suffixes)
    counts = counts.join(hierarchy, "host").withColumn("share", lit(1.0))
    bad = col("bad")
    pages = col("pages")
    share = col("share")
    level_stats = []
    for depth in range(len(_LEVELS), 0, -1):
        weighted_sums = F.sum(bad * share).alias("bad"), F.sum(pages * share).alias(
            "pages"
        )
        counts = checkpoint(counts.groupBy(*_LEVELS[:depth]).agg(*weighted_sums))
        strength = (
            _estimate_prior_strength(counts, _LEVELS[: depth - 1]) if depth > 1 else 1.0
        )
        counts = counts.withColumn(
            "share", (strength + 1) / (strength + pages) if depth > 1 else lit(0.0)
        )
        level_stats.append((_LEVELS[:depth], counts, strength))

    alpha, beta = col("alpha"), col("beta")
    posteriors = hosts.join(hierarchy, "host").withColumns(
        {"alpha": lit(0.5), "beta": lit(0.5)}
    )
    for keys, counts, strength in reversed(level_stats):
        # Weaken the prior when the parent's own estimate is uncertain.
        weight = strength / (strength + alpha + beta + 1) if len(keys) > 1 else lit(1.0)
        posteriors = (
            lookup_join(
                posteriors.drop("bad", "pages"), counts.drop("share"), keys, ["host"]
            )
            .fillna(0.0, ["bad", "pages"])
            .withColumns(
                {"alpha": alpha * weight + bad, "beta": beta * weight + pages - bad}
            )
        )
    return posteriors.select(
        "host",
        pages.cast("long").alias("judged_pages"),
        (alpha / (alpha + beta)).alias("bad_rate"),
        beta_quantile(alpha, beta, 1 - confidence).alias("lower_bound"),
    )


def _create_rules_df(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    rules_json = lit(json.dumps([rule._asdict() for rule in rules]))
    schema = "array<struct<verdict: string, host: string, path: string>>"
    return spark.range(1).select(inline(from_json(rules_json, schema)))


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``ruling`` for each distinct ``host`` and ``path`` with a match.

    Each path is truncated to every prefix length used by the rules for its host and parent domains, then
    equi-joined. A host with a million rules therefore needs a few lookups per page, not a million comparisons.
    """
    rules = checkpoint(
        rules.select(
            col("host").alias("tail"), col("path").alias("start"), "verdict"
        ).dropna()
    )
    prefix_lengths = rules.select("tail", length("start").alias("length")).distinct()
    prefixes = _join_on_domain_suffix(
        urls.select("host", "path"), "host", prefix_lengths, "inner"
    ).where("length <= length(path)")
    prefixes = prefixes.withColumn("start", left("path", "length"))
    rule_name = concat("tail", "start")
    verdict = col("verdict")
    priority = record(
        size=length(rule_name),
        blocks=verdict == "block",
        rule=rule_name,
        ruling=verdict,
    )
    return (
        lookup_join(prefixes, rules, ["tail", "start"], ["host", "path"], "inner")
        .groupBy("host", "path")
        .agg(F.max(priority).alias("best"))
        .select("host", "path", "best.rule", "best.ruling")
    )


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: DataFrame | Sequence[Rule] = (),
    max_bad_rate: float = 0.25,
    confidence: float = 0.95,
    suffixes: DataFrame | None = None,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host reputation for each page.

    ``rules`` may be a DataFrame of any size with the fields of ``Rule``; rows containing a null are ignored.
    The longest matching rule applies, and blocking rules win ties. If no rule matches, a page is
    blocked when its host's bad rate exceeds ``max_bad_rate`` at the given ``confidence`` (see
    ``compute_host_reputation``). A null or malformed URL has an empty host, which is treated as unseen.
    Duplicate rows are preserved.
    """
    parsed_urls = pages.select("page_id", *parse_host_and_path("url"))
    reputation = compute_host_reputation(parsed_urls, outcomes, confidence, suffixes)
    rules = (
        rules
        if isinstance(rules, DataFrame)
        else _create_rules_df(pages.sparkSession, rules)
    )
    with_rules = lookup_join(
        parsed_urls, _match_rules(parsed_urls, rules), ["host", "path"], ["page_id"]
    )
    reputation_verdict = when(col("lower_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    return lookup_join(with_rules, reputation, ["host"], ["page_id", "path"]).select(
        *parsed_urls.columns,
        "rule",
        coalesce("ruling", reputation_verdict).alias("verdict"),
        *reputation.columns[1:],
    )


def page_outcomes(
    pages: DataFrame, max_symbol_ratio: float = 0.05, max_repeat_ratio: float = 0.3
) -> DataFrame:
    """Return ``url`` and ``is_bad`` for each fetched page, based on the visible text of its ``html``.

    A page is bad if it has no visible text, too high a ratio of decorative symbols, or too high a
    ratio of consecutively repeated words. ``is_bad`` is null when ``html`` is null.
    """
    markup_pattern = (
        r"(?is)<(?:(script|style)\b.*?(?:</\1\s*+>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)"
    )
    symbol_chars = re.escape("!#$%&*@^|~")

    def compute_repeat_ratio(words: Column) -> Column:
        repeats = F.filter(words, lambda word, index: word == get(words, index - 1))
        return array_size(repeats) / array_size(words)

    def is_bad(text: Column) -> Column:
        symbol_ratio = regexp_count(
            text, lit(rf"&amp;|(?!&#?\w++;)(?<!&)[{symbol_chars}]")
        ) / length(text)
        repeat_ratio = let(
            regexp_extract_all(text, lit(r"\S++"), 0), compute_repeat_ratio
        )
        return when(~text.rlike(r"\S"), True).otherwise(
            (symbol_ratio > max_symbol_ratio) | (repeat_ratio > max_repeat_ratio)
        )

    return pages.select(
        "url",
        explode(array(let(regexp_replace("html", markup_pattern, " "), is_bad))).alias(
            "is_bad"
        ),
    )
