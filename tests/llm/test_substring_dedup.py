"""Test substring deduplication against a plain Python reference that counts every window."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from glucostride import settings
from glucostride.llm import definitions, queries
from glucostride.llm.substring_dedup import remove_repeated_passages
from glucostride.llm.suffix_tree import Subtree
from tests.comparing import assert_same_rows
from tests.llm.building import documents, normalize_rows, edge_case_rows, random_text


def expected_rows(rows, window):
    words_by_doc = [re.findall(r"[^ \t-\r]+", text or "") for _, text in rows]
    ngrams_by_doc = [
        list(zip(*(words[n:] for n in range(window)))) for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, words_by_doc, ngrams_by_doc):
        starts = (start for start, ngram in enumerate(ngrams) if counts[ngram] > 1)
        removed_positions = {start + n for start in starts for n in range(window)}
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), kept_text


def assert_matches_reference(spark, rows, window, **options):
    actual_df = remove_repeated_passages(documents(spark, rows), window, **options)
    assert normalize_rows(actual_df.drop("removed")) == normalize_rows(
        expected_rows(rows, window)
    )


def test_builds_and_prunes_suffix_subtree():
    symbols = np.frombuffer(b"banana", np.uint8).astype(np.int32)
    tree = Subtree(symbols, np.arange(6), np.full(6, 6), max_depth=6)
    assert tree.leaves.tolist() == [5, 3, 1, 0, 4, 2]
    assert tree.branch_depths.tolist() == [0, 1, 3, 0, 0, 2]
    tree.prune(2)
    assert (tree.leaves.tolist(), tree.nodes_at(2).tolist()) == (
        [3, 1, 4, 2],
        [1, 1, 2, 2],
    )


def test_removes_repeated_passages_of_35_words_but_not_34(spark):
    rows = [
        (1, f"a {random_text(1, 35)} b {random_text(2, 34)} c"),
        (2, f"{random_text(2, 34)}\nd e\t{random_text(1, 35)}"),
        (3, f"{random_text(3, 40)} f {random_text(3, 40)}"),
    ]
    actual = (
        remove_repeated_passages(documents(spark, rows)).orderBy("doc_id").collect()
    )
    spans = [list(map(tuple, row.removed)) for row in actual]
    assert spans == [[(1, 36)], [(36, 71)], [(0, 40), (41, 81)]]
    assert actual[2].kept_text == "f"


@pytest.mark.parametrize(
    ("window", "vocabulary", "group_suffixes"),
    [(1, 9000, 50), (8, 4, 10**5), (16, 2, 30)],
)
def test_random_repeats_match_reference_across_group_sizes(
    spark, configure, window, vocabulary, group_suffixes
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 20})
    rows = [
        (n, random_text(n, Random(n).randrange(120), vocabulary)) for n in range(150)
    ]
    assert_matches_reference(
        spark, rows, window, group_suffixes=group_suffixes, passes=1 + window % 3
    )


def test_skewed_and_edge_case_rows_match_reference_with_broadcast_disabled(
    spark, configure
):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 25,
            settings.BROADCAST_BYTES: 0,
        }
    )
    line = random_text(1, 30)
    passage = random_text(2, 80).split()
    rows = [
        *((n, " ".join(passage)) for n in range(100)),
        *(
            (100 + n, f"{random_text(n, 4, 3)} {line} {random_text(-n - 999, 4, 3)}")
            for n in range(200)
        ),
        *(
            (300 + n, f"own{n} {' '.join(passage[n : n + 30 + n % 9])}")
            for n in range(40)
        ),
        (400, "la " * 500),
    ]
    assert_matches_reference(spark, rows + edge_case_rows(), 35, group_suffixes=32)


def test_duplicate_rows_are_distributed_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    configure({settings.GROUP_ROWS: 20})
    duplicates_df = documents(spark, [(7, random_text(7, 40))] * 600).repartition(16)
    fully_removed_df = remove_repeated_passages(duplicates_df).filter("n_removed = 40")
    rows_per_partition = Counter(
        fully_removed_df.select(F.spark_partition_id()).collect()
    )
    assert rows_per_partition.total() == 600 and max(rows_per_partition.values()) < 300


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_sample_matches_reference_sql(spark, sample, sample_dir):
    expected = sample.sql(definitions.DEDUPLICATED_PASSAGES_SQL).to_arrow_table()
    assert_same_rows(
        queries.deduplicated_passages(spark, sample_dir).toArrow(), expected
    )
