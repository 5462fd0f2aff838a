"""Test main text extraction from HTML. All pages, including malformed ones, are synthetic."""

import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from glucostride.llm import queries
from glucostride.llm.arrays import lengths_to_offsets
from glucostride.llm.html_blocks import Page
from glucostride.llm.html_extraction import extract_main_text
from glucostride.llm.suffix_array import shared_substrings, suffix_array
from tests.llm.building import normalize_rows, random_text, table

SYMBOL_SEQUENCES = st.lists(
    st.lists(st.integers(0, 2), max_size=15), min_size=1, max_size=5
)


def run_extraction(spark, rows, **options):
    pages_df = table(spark, rows, page_id="int64", url="string", html="string")
    return normalize_rows(
        extract_main_text(pages_df, **options).select("page_id", "text")
    )


def make_plain_div_page(*blocks):
    return "".join(f"<div>{block}</div>" for block in blocks)


@given(SYMBOL_SEQUENCES, st.integers(1, 7))
def test_suffix_array_is_sorted_and_counts_rows_per_substring(rows, length):
    symbols = [symbol for row in rows for symbol in row]
    order, _ = suffix_array(np.array(symbols, int), length)
    prefixes = [symbols[start : start + length] for start in order]
    assert sorted(order) == list(range(len(symbols))) and prefixes == sorted(prefixes)

    starts, counts = shared_substrings(
        np.array(symbols, int), lengths_to_offsets([*map(len, rows)]), length
    )
    expected = Counter(
        ngram for row in rows for ngram in set(zip(*(row[n:] for n in range(length))))
    )
    assert {
        tuple(symbols[n : n + length]): count for n, count in zip(starts, counts)
    } == expected


@pytest.mark.parametrize(
    ("source", "texts", "roles"),
    [
        ("<p>a <b>b</b>c\n &amp;&#233;&nbsp;<p>d<br>e", ["a bc &é", "d", "e"], "111"),
        (
            '<title>t</title><script>x="</p>y"</script><style>p{}</style><!-- c -->z',
            ["z"],
            "1",
        ),
        (
            "<header>a</header><main><header>b</header><footer>c</footer></main>",
            [*"abc"],
            "020",
        ),
        ('<article>a<div id="userComments"><p>b</div>c</article>d', [*"abcd"], "3031"),
        (
            '<div class="has-sidebar shadow">a</div><div class="x ad-slot">b</div>',
            [*"ab"],
            "10",
        ),
        ("<nav><b>a</nav></b></div>b<p hidden>c<p>d < e", ["a", "b", "d < e"], "011"),
        ("<div>" * 20_000 + "deep", ["deep"], "1"),
        (
            "<form><main>a<article>b<article>c</article></article></main>d",
            [*"abcd"],
            "2300",
        ),
        (
            "<p><a href>a</a> | <a href>b</a><p><a name>c <a href>d</a>",
            ["a | b", "c d"],
            "01",
        ),
    ],
    ids=range(9),
)
def test_parses_block_texts_and_roles(source, texts, roles):
    page = Page(source)
    assert (page.texts, "".join(page.roles)) == (texts, roles)


@given(
    st.lists(st.sampled_from([*"<>&#;!-[]/?\"'= a1", "<p", "CDATA", "<![", "script"]))
)
def test_parser_tolerates_malformed_markup(fragments):
    assert all(Page("".join(fragments)).texts)


@pytest.mark.parametrize("part_bytes", [1500, 10**6])
def test_removes_unmarked_boilerplate_by_host_wide_frequency(spark, part_bytes):
    menu = "<ul><li>Home<li>News<li>Sport<li>Weather</ul>"
    ten_percent_block = random_text(101, 12)
    three_page_block = random_text(102, 12)
    two_page_block = random_text(103, 12)

    def get_shared_blocks(n):
        return (
            [ten_percent_block] * (n % 10 == 0)
            + [three_page_block] * (1 <= n <= 3)
            + [two_page_block] * (n in (4, 5))
        )

    rows = [
        (
            n,
            f"http://A.test/{n}",
            menu
            + make_plain_div_page(
                random_text(n, 30), *get_shared_blocks(n), random_text(100, 9)
            ),
        )
        for n in range(40)
    ]
    other_host_row = (
        40,
        "http://b.test/",
        make_plain_div_page(random_text(40, 30), ten_percent_block),
    )
    expected = [
        (n, "\n".join([random_text(n, 30)] + [two_page_block] * (n in (4, 5))))
        for n in range(40)
    ]
    assert run_extraction(
        spark, [*rows, other_host_row], part_bytes=part_bytes
    ) == normalize_rows(
        [*expected, (40, f"{random_text(40, 30)}\n{ten_percent_block}")]
    )


@pytest.mark.parametrize("part_bytes", [3000, 10**6])
def test_removes_all_templates_from_large_host_and_counts_duplicates_once(
    spark, part_bytes
):
    templated_pages = [
        (n, make_plain_div_page(random_text(n, 30), random_text(1000 + n % 100, 12)))
        for n in range(300)
    ]
    quotation = random_text(2000, 20)
    duplicate_pages = [
        (n, make_plain_div_page(random_text(300, 30), quotation))
        for n in range(300, 350)
    ]
    quoting_page = (350, make_plain_div_page(random_text(350, 30), quotation))
    rows = [
        (n, f"http://a.test/{n}", body)
        for n, body in [*templated_pages, *duplicate_pages, quoting_page]
    ]
    expected = [(n, random_text(n, 30)) for n, _ in templated_pages] + [
        (350, f"{random_text(350, 30)}\n{quotation}")
    ]
    expected += [
        (n, f"{random_text(300, 30)}\n{quotation}") for n, _ in duplicate_pages
    ]
    assert run_extraction(spark, rows, part_bytes=part_bytes) == normalize_rows(
        expected
    )


def test_article_keeps_quotations_and_drops_host_wide_boilerplate(spark):
    def get_content_blocks(n):
        return [random_text(n, 20)] + [random_text(100, 20)] * (n < 5)

    rows = [
        (
            n,
            "http://a.test/",
            f"<article>{make_plain_div_page(*get_content_blocks(n), random_text(101, 10))}</article>own{n}",
        )
        for n in range(10)
    ]
    assert run_extraction(spark, rows) == normalize_rows(
        (n, "\n".join(get_content_blocks(n))) for n in range(10)
    )


def test_distributes_duplicate_rows_across_partitions(spark):
    rows = [(1, "http://a.test/", make_plain_div_page(random_text(1, 50)))] * 600
    pages_df = table(
        spark, rows, page_id="int64", url="string", html="string"
    ).repartition(16)
    texts_df = extract_main_text(pages_df, part_bytes=5000).filter(
        F.col("text") == random_text(1, 50)
    )
    partition_sizes = Counter(texts_df.select(F.spark_partition_id()).collect())
    assert partition_sizes.total() == 600 and max(partition_sizes.values()) < 300


def test_handles_host_with_more_splits_than_pages(spark):
    rows = [
        (
            n,
            "http://a.test/",
            make_plain_div_page(random_text(n, 3000), random_text(9, 12)),
        )
        for n in range(3)
    ]
    assert run_extraction(spark, rows, part_bytes=2000) == [
        (n, random_text(n, 3000)) for n in range(3)
    ]


def test_handles_edge_case_rows(spark):
    duplicate_text = random_text(1, 30)
    long_text = random_text(2, 200_000)
    rows = [
        (1, None, None),
        (2, "no host", ""),
        (None, None, "plain"),
        *[(3, "http://copies.test/", make_plain_div_page(duplicate_text))] * 4,
        (4, "http://long.test/", f"<p>{long_text}"),
        (5, "http://bare.test/", "<nav>only a menu</nav>"),
        (6, "http://nested.test/", "a<main>b<article>c</article></main>"),
    ]
    expected = [
        (1, ""),
        (2, ""),
        (None, "plain"),
        *[(3, duplicate_text)] * 4,
        (4, long_text),
        (5, ""),
    ]
    assert run_extraction(spark, rows) == normalize_rows([*expected, (6, "c")])
    assert run_extraction(spark, []) == []


def test_extracts_complete_articles_from_sample(spark, sample, sample_dir):
    def extract_article(source):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", source, re.S)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(text).split()) for text in blocks))
        )

    pages = sample.sql("FROM pages").fetchall()
    expected = [
        (page_id, url, extract_article(source), len(extract_article(source)))
        for page_id, url, source in pages
    ]
    result_df = queries.page_texts(spark, sample_dir).select(
        "page_id", "url", "text", "n_chars"
    )
    assert normalize_rows(result_df) == normalize_rows(expected)
