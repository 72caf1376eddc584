"""Tests for URL rules and host reputation. All URLs are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from gapsmith.llm import url_filter
from gapsmith.llm.queries import URL_RULES, url_verdicts
from tests.llm.corpus import make_df, collect_tuples, uses_python_udf


def make_outcomes_df(spark, host_counts, *extra_records):
    records = [
        (f"https://{host}/{n}", n < bad_count)
        for host, (bad_count, page_count) in host_counts.items()
        for n in range(page_count)
    ]
    return make_df(spark, [*records, *extra_records], url="string", is_bad="bool")


def make_pages_df(spark, urls):
    df = make_df(spark, list(enumerate(urls)), page_id="int64", url="string")
    return df.withColumns(dict.fromkeys(["host", "verdict", "bad"], lit("extra")))


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "HTTP://A.Example.NET/en/X?y=/z#w": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?x=/": ("example.net", "", None, "allow"),
        "http://É.magnet/": ("É.magnet", "/", None, "allow"),
        "http://example.com/de/a://b": (
            "example.com",
            "/de/a://b",
            "example.com/de/",
            "block",
        ),
        "://org/fr/"
        + "x" * 100_000: ("org", "/fr/" + "x" * 100_000, "org/fr/", "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = make_pages_df(spark, cases)
    classified_df = url_filter.classify_urls(
        pages_df.union(pages_df), make_outcomes_df(spark, {}), URL_RULES
    )
    expected = [(page_id, *result) for page_id, result in enumerate(cases.values())]
    assert collect_tuples(classified_df, *classified_df.columns[:5]) == sorted(
        expected * 2, key=repr
    )
    assert not uses_python_udf(classified_df)


def test_rule_table_lookup_matches_brute_force(spark):
    rng = random.Random(1)

    def make_host_and_path():
        return ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4))), "/".join(
            ["", *rng.choices("xy", k=3)]
        )

    rule_targets = (make_host_and_path() for _ in range(40))
    rules = [
        (rng.choice(["allow", "block"]), host, path[: rng.randrange(2, 7)])
        for host, path in rule_targets
    ]
    url_parts = [make_host_and_path() for _ in range(300)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matches = [
            (len(h + p), v, h + p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected.append((page_id, *max(matches, default=(0, "allow", None))[1:]))
    rules_df = make_df(
        spark,
        [*rules, ("block", None, "/")],
        verdict="string",
        host="string",
        path="string",
    )
    pages_df = make_pages_df(
        spark, [f"http://{host}{path}" for host, path in url_parts]
    )
    classified_df = url_filter.classify_urls(
        pages_df, make_outcomes_df(spark, {}), rules_df
    )
    assert collect_tuples(classified_df, "page_id", "verdict", "rule") == sorted(
        expected, key=repr
    )


def test_registered_domains_follow_wildcards_and_exceptions(spark):
    domains = {
        "a.shop.com.ar": "shop.com.ar",
        "a.b.c.ck": "b.c.ck",
        "a.www.ck": "www.ck",
        "a.b.ar": "b.ar",
        "ck": "ck",
    }
    custom_suffixes_df = make_df(
        spark, [("*.ck",), ("!www.ck",), (None,)], suffix="string"
    )
    suffixes_df = url_filter.common_suffixes(spark).union(custom_suffixes_df)
    hierarchy_df = url_filter._get_host_hierarchy(
        make_df(spark, list(zip(domains)), host="string"), suffixes_df
    )
    assert dict(collect_tuples(hierarchy_df, "host", "domain")) == domains


BENIGN_HOSTS = {
    f"{sub}.site{n}.example": (n % 2, 20) for n in range(20) for sub in "abc"
}


def test_high_volume_bad_host_does_not_block_sibling_hosts(spark):
    outcomes_df = make_outcomes_df(
        spark, BENIGN_HOSTS | {"huge.site2.example": (3_000, 3_000)}
    )
    pages_df = make_pages_df(
        spark, [f"http://{sub}.site2.example/" for sub in ("huge", "a", "unseen")]
    )
    classified_df = url_filter.classify_urls(pages_df, outcomes_df)
    assert collect_tuples(classified_df, "page_id", "verdict") == [
        (0, "block"),
        (1, "allow"),
        (2, "allow"),
    ]


def test_query_uses_stored_outcomes_and_suffixes(spark, tmp_path):
    same_suffix_hosts = {f"a.site{n}.host.example": (0, 20) for n in range(20)}
    spam_hosts = {f"{sub}.farm.host.example": (19, 20) for sub in "abc"}
    tables = {
        "pages": make_pages_df(
            spark, ["http://new.farm.host.example/", "http://new.fair.host.example/"]
        ),
        "page_outcomes": make_outcomes_df(
            spark, BENIGN_HOSTS | same_suffix_hosts | spam_hosts
        ),
        "public_suffixes": make_df(spark, [("host.example",)], suffix="string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    classified_df = url_verdicts(spark, str(tmp_path))
    (_, spam_verdict, spam_bound), (_, _, benign_bound) = collect_tuples(
        classified_df, "page_id", "verdict", "lower_bound"
    )
    assert spam_verdict == "block" and benign_bound < spam_bound - 0.2


def test_host_reputation_shrinks_towards_domain_rate(spark):
    host_counts = (
        BENIGN_HOSTS
        | {f"{sub}.farm.co.uk": (18, 20) for sub in "abc"}
        | {"a.fair.co.uk": (0, 40)}
    )
    host_counts |= {"unlucky.site0.example": (1, 1), "lucky.farm.co.uk": (0, 1)}
    expected = {
        "user@a.farm.co.uk.:8080": "block",
        "lucky.farm.co.uk": "block",
        "unseen.farm.co.uk": "block",
        "unseen.fair.co.uk": "allow",
        "unlucky.site0.example": "allow",
        "192.0.2.1": "allow",
    }
    outcomes_df = make_outcomes_df(
        spark, host_counts, (None, True), ("https://a.fair.co.uk/", None)
    )
    classified_df = url_filter.classify_urls(
        make_pages_df(spark, [f"http://{host}/" for host in expected]), outcomes_df
    )
    assert dict(collect_tuples(classified_df, "host", "verdict")) == expected


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng, true_rates = np.random.default_rng(0), {}
    for domain, mean in enumerate(rng.beta(2, 5, size=60)):
        true_rates |= {
            f"h{n}.d{domain}.example": rng.beta(30 * mean, 30 * (1 - mean))
            for n in range(10)
        }
    host_counts = {
        host: (rng.binomial(8, rate), 8) for host, rate in true_rates.items()
    }
    hosts_df = make_df(spark, [(host,) for host in true_rates], host="string")
    results = collect_tuples(
        url_filter.compute_host_reputation(
            hosts_df, make_outcomes_df(spark, host_counts)
        ),
        "host",
        "bad_rate",
        "lower_bound",
    )
    raw_error = sum(
        (host_counts[host][0] / 8 - rate) ** 2 for host, rate in true_rates.items()
    )
    assert (
        sum((estimate - true_rates[host]) ** 2 for host, estimate, _ in results)
        < 0.4 * raw_error
    )
    assert (
        0.9 < np.mean([bound <= true_rates[host] for host, _, bound in results]) < 0.99
    )


def test_beta_quantiles_match_numerical_integration(spark):
    shapes_df = make_df(
        spark,
        [(a, b) for a in (0.5, 1, 3, 40) for b in (1, 8, 500)],
        a="float64",
        b="float64",
    )
    quantile_cols = (
        url_filter.beta_quantile(col("a"), col("b"), q).alias(f"at{q}")
        for q in (0.05, 0.95)
    )
    for a, b, *actual in collect_tuples(shapes_df, "a", "b", *quantile_cols):
        sqrt_grid = (np.arange(200_000) + 0.5) / 200_000
        cumulative_mass = np.cumsum(
            sqrt_grid ** (2 * a - 1) * (1 - sqrt_grid**2) ** (b - 1)
        )
        expected = np.interp(
            [0.05, 0.95], cumulative_mass / cumulative_mass[-1], sqrt_grid**2
        )
        assert actual == pytest.approx(list(expected), abs=0.01 if a >= 1 else 0.03)


def test_page_quality_is_based_on_visible_text(spark):
    cases = {
        "<script>$$$ !!! '</p>'</script><!-- ### --><p>Plain words &amp; more of them, &#169; long ago.</p>": False,
        "<p>BUY!! NOW!! $$$</p>": True,
        "<p>go go go go now now</p>": True,
        "<p></p>": True,
        "": True,
        None: None,
    }
    pages_df = make_df(
        spark,
        [(str(i), html) for i, html in enumerate(cases)],
        url="string",
        html="string",
    )
    assert [
        is_bad for _, is_bad in collect_tuples(url_filter.page_outcomes(pages_df))
    ] == list(cases.values())


def test_empty_table(spark):
    assert (
        collect_tuples(
            url_filter.classify_urls(
                make_pages_df(spark, []), make_outcomes_df(spark, {"a.example": (1, 2)})
            )
        )
        == []
    )
