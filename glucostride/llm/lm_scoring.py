"""Score documents by their likelihood under a unigram subword model.

Text is tokenized into ASCII-lowercased words followed by an end token. Pieces never cross word
boundaries, so the sum over all segmentations of a text is the product of its per-word sums. A
word-level model with add-half smoothing is also scored as a baseline.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucostride.functions.measures import total
from glucostride.llm.arrays import offsets_to_row_indices
from glucostride.llm.frames import stored
from glucostride.llm.lattice import PieceModel
from glucostride.llm.texts import LARGE_CHUNK_BYTES, Words, chunks, list_array
from glucostride.operators.joins import join_to

# The end-of-text token is stored in the word counts as an empty string.
_END_TOKEN = ""
_SMOOTHING = 0.5
_COMMON_WORD_BYTES = 64
_PARTIAL_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, score double, "
    "n_known bigint, log_gain double, rare_words array<string>"
)


@dataclass(frozen=True)
class CorpusModel:
    """A trained subword model with the corpus's word counts, token total and vocabulary size."""

    pieces: PieceModel
    counts: DataFrame
    n_tokens: int
    n_distinct: int


def train_corpus_model(
    docs: DataFrame,
    piece_model: PieceModel,
    adaptations: int = 1,
    prior_count: float = 10_000.0,
) -> CorpusModel:
    """Count the words in the corpus and adapt the subword probabilities to them.

    Each adaptation is one expectation-maximisation step over the lattices of all distinct words.
    The scores of `piece_model` initialise the first step and act as a prior worth `prior_count`
    pseudo-counts. With zero adaptations or empty input, those scores are used unchanged.
    """
    partial_counts = docs.select("text").mapInArrow(
        _count_words, "word string, count bigint"
    )
    counts = stored(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))
    end_token_count = total(F.when(F.col("word") == _END_TOKEN, F.col("count")))
    n_tokens, n_distinct, n_texts = counts.agg(
        total("count"), F.count("*"), end_token_count
    ).first()
    adapted_model = piece_model
    for _ in range(adaptations):
        expected_counts = _compute_expected_counts(
            counts.filter(F.col("word") != _END_TOKEN), adapted_model
        )
        adapted_model = piece_model.adapted(
            np.append(expected_counts[:-1], n_texts), prior_count
        )
    return CorpusModel(adapted_model, counts, n_tokens, n_distinct)


def score_documents(
    docs: DataFrame, model: CorpusModel, max_common_words: int = 250_000
) -> DataFrame:
    """Return each row's `doc_id` and the log10 probabilities of its full `text`.

    `score` comes from the subword model and `base_score` from the word model. `n_known` is how many
    of the `n_tokens` were seen in training. Counts for up to `max_common_words` words are sent to
    every task, and the rest are looked up with a join; this doesn't affect the result.

    Null or empty text is scored as just the end token. Null ids and duplicate rows are all scored.
    Empty input yields empty output, and other columns are ignored.
    """
    piece_model = model.pieces
    common_counts = _get_most_frequent_words(model.counts, max_common_words)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, limit=LARGE_CHUNK_BYTES):
            yield _compute_partial_scores(chunk, piece_model, common_counts)

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    scored = texts.mapInArrow(score_batches, _PARTIAL_SCORES_SCHEMA)
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()))
    rare_word_stats = (
        join_to(
            scored.select("row", F.explode("rare_words").alias("word")),
            model.counts,
            ["word"],
        )
        .groupBy("row")
        .agg(
            F.count("count").alias("rare_known"),
            F.sum(F.log10(1 + F.col("count") / _SMOOTHING)).alias("rare_gain"),
        )
    )
    oov_log_prob = math.log10(
        _SMOOTHING / (model.n_tokens + _SMOOTHING * (model.n_distinct + 1))
    )
    log_gain = F.col("log_gain") + F.zeroifnull("rare_gain")
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
        (F.col("n_tokens") * oov_log_prob + log_gain).alias("base_score"),
        "score",
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, limit=LARGE_CHUNK_BYTES):
        words = Words(pc.ascii_lower(chunk["text"]))
        yield pa.record_batch(
            {
                "word": pa.concat_arrays([words.vocabulary, pa.array([_END_TOKEN])]),
                "count": np.append(np.bincount(words.ids), len(chunk)),
            }
        )


def _get_most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return the end token and up to `limit` frequent short words. A histogram avoids a full sort."""
    short_words = counts.filter(F.octet_length("word") <= _COMMON_WORD_BYTES)
    frequency_bin = F.floor(F.log2("count"))
    histogram = sorted(
        short_words.groupBy(frequency_bin).count().collect(), reverse=True
    )
    cumulative_counts = accumulate(n_words for _, n_words in histogram)
    top_bins = [
        row[0] for row, n_words in zip(histogram, cumulative_counts) if n_words <= limit
    ]
    return (
        short_words.filter(frequency_bin.isin(top_bins) | (F.col("word") == _END_TOKEN))
        .toArrow()
        .combine_chunks()
    )


def _compute_expected_counts(counts: DataFrame, piece_model: PieceModel) -> np.ndarray:
    """Sum expected piece counts over the corpus, collecting at most one row per piece."""
    size = len(piece_model.log_probabilities)

    def sum_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for batch in batches:
            sums += piece_model.expected_counts(
                batch["word"], batch["count"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(sums), "expected": sums[sums != 0]}
        )

    partial_counts = counts.mapInArrow(
        sum_partition_counts, "piece bigint, expected double"
    )
    piece_ids, expected_counts = (
        partial_counts.groupBy("piece").agg(F.sum("expected")).toArrow().columns
    )
    return np.bincount(piece_ids.to_numpy(), expected_counts.to_numpy(), size)


def _compute_partial_scores(
    chunk: pa.RecordBatch, piece_model: PieceModel, common_counts: pa.Table
) -> pa.RecordBatch:
    """Compute the subword score and the common words' contribution to the word model score.

    A word's `log_gain` is its log10 probability minus that of an out-of-vocabulary word.
    """
    words = Words(pc.ascii_lower(chunk["text"]))
    text_indices = offsets_to_row_indices(words.offsets)

    def sum_per_text(token_values: np.ndarray) -> np.ndarray:
        """Sum over each text's tokens, given one value per vocabulary word and then the end token."""
        return np.bincount(text_indices, token_values[words.ids], len(chunk)) + float(
            token_values[-1]
        )

    log_likelihoods = np.append(
        piece_model.log_likelihoods(words.vocabulary), piece_model.log_probabilities[-1]
    )
    tokens = pa.concat_arrays([words.vocabulary, pa.array([_END_TOKEN])])
    counts = (
        common_counts["count"]
        .take(pc.index_in(tokens, common_counts["word"]))
        .fill_null(0)
        .to_numpy()
    )
    rare_positions = np.flatnonzero(counts[words.ids] == 0)
    rare_words = words.vocabulary.take(words.ids[rare_positions])
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_tokens": np.diff(words.offsets) + 1,
            "score": sum_per_text(log_likelihoods) / math.log(10),
            "n_known": sum_per_text(counts > 0).astype(np.int64),
            "log_gain": sum_per_text(np.log10(1 + counts / _SMOOTHING)),
            "rare_words": list_array(
                rare_words, np.searchsorted(rare_positions, words.offsets)
            ),
        }
    )
