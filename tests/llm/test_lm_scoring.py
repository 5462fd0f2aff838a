"""Test lattice likelihoods by exhaustive segmentation, and word scores against their formula."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from glucostride.llm import definitions, queries
from glucostride.llm.lattice import PieceModel
from glucostride.llm.lm_scoring import score_documents, train_corpus_model
from tests.comparing import assert_same_rows
from tests.llm.building import documents, normalize_rows, edge_case_rows, random_text

WEIGHTS = {b" ": 3, b" a": 5, b"a": 4, b"ab": 6, b"bab": 2, b"b": 1, "é".encode(): 7}
MODEL = PieceModel.from_weights(WEIGHTS, end_weight=9)
TOTAL_WEIGHT = sum(WEIGHTS.values()) + 253 + 9
WORDS = st.lists(st.text("abé", min_size=1, max_size=6), min_size=1, max_size=5)


def enumerate_segmentations(data):
    """Yield the probability and piece count of each segmentation of `data`."""
    if not data:
        yield 1.0, 0
    for length in range(1, len(data) + 1):
        if weight := WEIGHTS.get(data[:length], length == 1):
            yield from (
                (weight / TOTAL_WEIGHT * p, n + 1)
                for p, n in enumerate_segmentations(data[length:])
            )


def marginal_probability(word):
    return sum(p for p, _ in enumerate_segmentations(f" {word}".encode()))


@given(WORDS)
def test_forward_algorithm_sums_over_all_segmentations(words):
    expected = [math.log(marginal_probability(word)) for word in words]
    assert MODEL.log_likelihoods(pa.array(words)) == pytest.approx(expected)


@given(WORDS)
def test_expected_counts_sum_to_mean_piece_count(words):
    mean_piece_counts = [
        sum(p * n for p, n in enumerate_segmentations(f" {w}".encode()))
        / marginal_probability(w)
        for w in words
    ]
    counts = MODEL.expected_counts(pa.array(words), np.full(len(words), 3))
    assert counts.sum() == pytest.approx(3 * sum(mean_piece_counts))


def test_document_score_includes_words_and_end_token(spark):
    docs_df = documents(spark, [(1, "AB\tbabé"), (2, None)])
    scored_df = score_documents(
        docs_df, train_corpus_model(docs_df, MODEL, adaptations=0)
    )
    expected = [
        math.log10(
            marginal_probability("ab") * marginal_probability("babé") * 9 / TOTAL_WEIGHT
        ),
        math.log10(9 / TOTAL_WEIGHT),
    ]
    assert [
        row.score for row in scored_df.orderBy("doc_id").collect()
    ] == pytest.approx(expected)


@pytest.mark.parametrize(("n_training", "common_words"), [(20, 5), (0, 1000)])
def test_word_scores_match_smoothed_unigram_formula_on_edge_cases(
    spark, n_training, common_words
):
    def tokenize(text):
        return [*re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()), None]

    rows = [(n, random_text(n, 40, 60).title()) for n in range(10)] + edge_case_rows()
    counts = Counter(token for _, text in rows[:n_training] for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    counts_by_doc = [
        (doc_id, [counts[token] for token in tokenize(text)]) for doc_id, text in rows
    ]
    expected = [
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((c + 0.5) / smoothed_total) for c in token_counts),
        )
        for doc_id, token_counts in counts_by_doc
    ]
    model = train_corpus_model(documents(spark, rows[:n_training]), MODEL)
    actual = normalize_rows(
        score_documents(documents(spark, rows), model, common_words)
    )
    assert [row[:4] for row in actual] == [
        pytest.approx(row) for row in normalize_rows(expected)
    ]
    assert all(-math.inf < row[4] < 0 for row in actual)
    assert score_documents(documents(spark, []), model).isEmpty()


def test_sample_scores_match_sql_definition_and_beat_unadapted_model(
    spark, sample, sample_dir
):
    texts = dict(sample.sql("SELECT doc_id, text FROM documents").fetchall())
    held_out = [doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1]
    sample.register("held_out_ids", pa.table({"doc_id": held_out}))
    actual = queries.document_likelihoods(spark, sample_dir).toArrow()
    expected = sample.sql(definitions.WORD_MODEL_SCORES_SQL).to_arrow_table()
    assert_same_rows(actual.drop_columns("score"), expected)

    piece_model = PieceModel.load(queries.tokenizer_file(queries.SCORING_TOKENIZER))
    words = [
        word
        for doc_id in held_out
        for word in texts[doc_id].encode().lower().decode().split()
    ]
    unadapted_score = piece_model.log_likelihoods(pa.array(words)).sum() / math.log(10)
    assert (
        unadapted_score
        < sum(actual.filter(actual["held_out"])["score"].to_pylist())
        < 0
    )
