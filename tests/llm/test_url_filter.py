"""Test URL filtering rules and the gradient-boosted tree classifier. All URLs are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from glucostride.llm import queries
from glucostride.llm.boosting import fit_boosted_trees
from glucostride.llm.url_filter import entropy, classify_urls, train_url_model
from tests.llm.building import normalize_rows, table


def make_labelled_df(spark, rows):
    return table(spark, rows, url="string", blocked="bool")


def make_pages_df(spark, rows):
    return table(spark, rows, page_id="int64", url="string")


def random_url(seed):
    """Return a synthetic (url, blocked) example.

    A URL is blocked if it has a numeric host, or a suspicious TLD and at least 3 query parameters.
    """
    rng = Random(seed)
    is_numeric = rng.random() < 0.2
    has_suspicious_tld = seed % 3 == 0
    n_parameters = rng.randrange(6)
    alphabet = "0123456789x" if is_numeric else "abcdefgh"
    domain = "".join(rng.choices(alphabet, k=rng.randint(6, 12)))
    values = (rng.randrange(10 ** rng.randrange(9)) for _ in range(n_parameters))
    query = "&".join(f"p={value}" for value in values)
    url = f"https://{domain}.{'zzzz' if has_suspicious_tld else 'test'}/{'a/' * rng.randrange(4)}?{query}"
    return url, is_numeric or (has_suspicious_tld and n_parameters >= 3)


def test_decision_stump_takes_one_newton_step_on_best_split(spark):
    train_df = table(
        spark, [(n % 2, n, n >= 20) for n in range(40)], a="int64", b="int64", y="bool"
    )
    (tree,) = fit_boosted_trees(
        train_df, ["a", "b"], "y", n_trees=1, depth=1, learning_rate=1
    ).trees
    assert tree.splits == {1: ("b", 19.5)}
    assert tree.values == pytest.approx({2: -10 / 6, 3: 10 / 6})


def test_model_meets_holdout_accuracy_without_python_udfs(spark):
    examples = [random_url(seed) for seed in range(1500)]
    model = train_url_model(
        make_labelled_df(spark, [*examples[:1000], (None, True), ("x", None)]), 800, 5
    )
    classified_df = classify_urls(
        make_pages_df(spark, [(n, examples[n][0]) for n in range(1000, 1500)]), model
    )
    is_correct = [
        (row.verdict == "block") == examples[row.page_id][1]
        for row in classified_df.collect()
    ]
    assert sum(is_correct) >= 0.98 * 500
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InArrow" not in plan


def test_entropy_in_bits(spark):
    entropy_df = spark.range(1).select(
        [entropy(F.lit(text)) for text in ("", "aaa", "a.a.", "ab😀*")]
    )
    assert tuple(entropy_df.first()) == pytest.approx((0, 0, 1, 2))


def test_applies_longest_matching_rule_and_scores_edge_case_urls(spark):
    cases = [
        (
            "https://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/15",
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("x://É.com/de/\n://y", "É.com", "/de/\n://y", "com/de/", "block"),
        ("http://telecom/de/", "telecom", "/de/", None, "allow"),
        (f"http://a.net/{'b' * 100_000}", "a.net", f"/{'b' * 100_000}", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    model = train_url_model(make_labelled_df(spark, []))
    pages_df = make_pages_df(spark, [(None, url) for url, *_ in cases])
    classified_df = classify_urls(pages_df, model, queries.CRAWL_RULES)
    assert normalize_rows(classified_df) == normalize_rows(
        (None, *case[1:], 0.5) for case in cases
    )
    assert classify_urls(make_pages_df(spark, []), model).isEmpty()


def test_model_blocks_gambling_hosts_and_allows_benign_hosts_in_sample(
    spark, sample_dir
):
    model_verdicts = (
        queries.url_verdicts(spark, sample_dir).filter("rule IS NULL").collect()
    )
    assert {row.verdict for row in model_verdicts if "casino" in row.host} <= {"block"}
    assert {row.verdict for row in model_verdicts if "-" not in row.host} == {"allow"}
    assert any(row.verdict == "block" for row in model_verdicts)
