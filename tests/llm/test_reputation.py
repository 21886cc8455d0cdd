import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm.plans import URL_RULES
from tallyhouse.llm.web.reputation import (
    beta_lower_bound,
    compute_host_reputation,
    classify_urls,
)
from tallyhouse.llm.web.urls import Rule, domain_and_suffix
from tests.builders import make_df
from tests.comparison import assert_same_rows, max_partition_size, collect_rows


def labelled_pages(spark, host_counts: dict[str, tuple[int, int]]):
    """Build the given numbers of bad and good pages, plus one unlabelled page, for each synthetic host."""
    labels = {
        host: [True] * num_bad + [False] * num_good + [None]
        for host, (num_bad, num_good) in host_counts.items()
    }
    pages = [
        (f"http://{host}/a", label) for host in host_counts for label in labels[host]
    ]
    return make_df(spark, "url string, bad boolean", pages)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = [
        (
            "https://WWW.Example.NET/en/1?q=/de/#x",
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://a.net?/", "a.net", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        (
            "x://É.example.com/de/a://b.org/fr/\n",
            "É.example.com",
            "/de/a://b.org/fr/\n",
            "example.com/de/",
            "block",
        ),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        *[("://a.org/fr/", "a.org", "/fr/", "org/fr/", "allow")] * 2,
        *[
            (url, "", "", None, "allow")
            for url in (None, "", "example.net/", "http://")
        ],
    ]
    pages_df = make_df(
        spark, "url string, host int, row int", [(row[0], 1, 2) for row in expected]
    )
    classified_df = classify_urls(
        pages_df,
        compute_host_reputation(pages_df.withColumn("bad", lit(None).cast("boolean"))),
        URL_RULES,
    )
    assert_same_rows(
        collect_rows(classified_df.select("url", "host", "path", "rule", "verdict")),
        expected,
    )
    assert classified_df.first().row == 2


def test_extracts_registered_domains_and_suffixes(spark):
    expected = [
        ("a.b.example.com", "example.com", "com"),
        ("me@shop.example.co.uk.:8080", "example.co.uk", "co.uk"),
        ("192.0.2.1:80", "192.0.2.1", ""),
        ("[::1]", "[::1]", ""),
        ("intranet", "intranet", "intranet"),
        ("", "", ""),
    ]
    hosts_df = make_df(spark, "host string", [row[:1] for row in expected])
    assert (
        collect_rows(hosts_df.select("host", *domain_and_suffix(col("host"))))
        == expected
    )


def test_domain_and_suffix_priors_dominate_until_host_has_enough_labels(spark):
    host_counts = {
        f"{name}.fine{i}.com": (i % 3, 20) for i in range(20) for name in "abc"
    }
    host_counts |= {f"h{i}.spam.com": (19, 1) for i in range(12)} | {
        f"www.d{i}.junk": (20, 1) for i in range(40)
    }
    cases = {
        "unlucky.fine1.com": ((3, 0), "allow"),
        "hacked.fine2.com": ((60, 3), "block"),
        "new.spam.com": ((3, 0), "block"),
        "honest.spam.com": ((1, 60), "allow"),
        "www.newcomer.junk": ((3, 0), "block"),
        "www.newcomer.com": ((3, 0), "allow"),
        "unlabelled.fine3.com": ((0, 0), "allow"),
        "pardoned.spam.com": ((50, 0), "allow"),
    }
    pages_df = labelled_pages(
        spark, host_counts | {host: counts for host, (counts, _) in cases.items()}
    )
    classified_df = classify_urls(
        pages_df,
        compute_host_reputation(pages_df),
        [Rule("allow", "pardoned.spam.com", "/")],
    )
    actual = dict(collect_rows(classified_df.select("host", "verdict").distinct()))
    assert {host: actual[host] for host in cases} == {
        host: verdict for host, (_, verdict) in cases.items()
    }


def test_shrinkage_reduces_error_and_lower_bounds_have_expected_coverage(spark):
    rng = np.random.default_rng(0)
    rates = {}
    host_counts = {}
    for domain, mean in enumerate(rng.beta(2, 4, 150)):
        for i, rate in enumerate(rng.beta(25 * mean, 25 * (1 - mean), 8)):
            host = f"h{i}.d{domain}.com"
            num_pages = int(rng.integers(1, 12))
            num_bad = int(rng.binomial(num_pages, rate))
            rates[host], host_counts[host] = rate, (num_bad, num_pages - num_bad)
    reputation = compute_host_reputation(labelled_pages(spark, host_counts)).toPandas()
    true_rates = reputation.host.map(rates)
    assert ((reputation.bad_rate - true_rates) ** 2).mean() < 0.3 * (
        (reputation.bad_pages / reputation.labelled_pages - true_rates) ** 2
    ).mean()
    assert 0.88 < (reputation.bad_rate_low <= true_rates).mean() < 0.99


@pytest.mark.parametrize(
    ("alpha", "beta"), [(0.5, 0.5), (1, 1), (3, 1), (2, 30), (40, 2), (5000, 5000)]
)
def test_lower_bound_matches_beta_quantile(spark, alpha, beta):
    bound = (
        spark.range(1).select(beta_lower_bound(lit(alpha), lit(beta), 0.95)).first()[0]
    )
    quantile = np.quantile(np.random.default_rng(0).beta(alpha, beta, 10**6), 0.05)
    assert bound == pytest.approx(quantile, abs=0.015 / min(alpha, beta) + 1e-4)


def test_hot_host_does_not_cause_partition_skew(spark, as_if_large, settings):
    settings({"spark.sql.shuffle.partitions": "24"})
    pages_df = spark.range(9000, numPartitions=12).selectExpr(
        "concat('http://h', least(id, 50), '.com/') AS url"
    )
    pages_df = pages_df.withColumn("bad", lit(False))
    assert (
        max_partition_size(classify_urls(pages_df, compute_host_reputation(pages_df)))
        < 3000
    )
