"""Identify a document's language with a byte-level bidirectional GRU.

Text is split into consecutive windows of the length used in training. The network predicts language
probabilities for every byte, and these are mean-pooled over the whole document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucostride.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from glucostride.llm.frames import bounded_sample
from glucostride.llm.gru import PADDING, BidirectionalGRU
from glucostride.llm.texts import flat_bytes, make_text_udf

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_WINDOW_BYTES = 64
_EXCERPT_CHARS = 512
# Large enough to amortise NumPy's call overhead, small enough to fit in the CPU cache.
_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its class labels."""

    languages: list[str]
    network: BidirectionalGRU

    def predict(self, text: Column) -> Column:
        """Return a struct of the top language, `lang_pred`, and its pooled probability, `score`."""
        return make_text_udf(self._predicted, "lang_pred string, score double")(text)

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes."""
        data, offsets = flat_bytes(texts)
        text_indices, starts, ends = _window_bounds(offsets)
        sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            byte_probs = self.network.probabilities(
                _extract_windows(data, starts[batch], ends[batch])
            )
            np.add.at(
                sums, text_indices[batch], byte_probs.sum(axis=0, dtype=np.float64).T
            )
        return sums / np.maximum(np.diff(offsets), 1)[:, None]

    def _predicted(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            probs = self.pooled(texts.filter(has_letters))
            labels[has_letters], scores[has_letters] = probs.argmax(axis=1), probs.max(
                axis=1
            ).clip(0, 1)
        languages = pa.array([*self.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays(
            [languages, pa.array(scores)], ["lang_pred", "score"]
        )


def train_language_model(
    labelled_docs: DataFrame,
    max_examples: int = 4000,
    hidden_size: int = 16,
    steps: int = 200,
) -> LanguageModel:
    """Train a classifier on the `text` and `lang` of at most `max_examples` documents.

    Sampling is deterministic and balanced by language, and takes an excerpt from each text at a
    hash-based offset. Rows with a null `lang` or no letters are skipped; if none remain, the model
    has no languages.
    """
    n_start_positions = F.greatest(F.length("text") - _EXCERPT_CHARS + 1, F.lit(1))
    excerpt = F.substring(
        "text", 1 + F.pmod(F.xxhash64("text"), n_start_positions), _EXCERPT_CHARS
    )
    excerpts = labelled_docs.filter(F.col("lang").isNotNull()).select(
        "lang", excerpt.alias("excerpt")
    )
    sample = bounded_sample(excerpts, max_examples, balanced_by="lang").toArrow()
    sample = sample.filter(pc.match_substring_regex(sample["excerpt"], _LETTER_PATTERN))
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    network = BidirectionalGRU(hidden_size, len(languages))
    if len(languages) > 1:
        data, offsets = flat_bytes(sample["excerpt"].combine_chunks())
        text_indices, starts, ends = _window_bounds(offsets)
        network.fit(_extract_windows(data, starts, ends), labels[text_indices], steps)
    return LanguageModel(languages.tolist(), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, the `lang_pred` for its full `text`, and a `score` in [0, 1].

    The prediction is 'und' with score 0 if the text is null or has no letters, or if the model has
    no languages. Ties go to the language that sorts first. Null ids and duplicate rows are
    preserved. Empty input yields empty output, and other columns are ignored.
    """
    return docs.select("doc_id", model.predict(F.col("text")).alias("found")).select(
        "doc_id", "found.*"
    )


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter to rows where a known language scores at least `min_score`, keeping all columns.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(_LETTER_PATTERN))
    prediction = model.predict(F.col("text"))
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _window_bounds(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start offset and text end offset of each window covering the texts."""
    counts = -(-np.diff(offsets) // _WINDOW_BYTES)
    text_indices = offsets_to_row_indices(lengths_to_offsets(counts))
    starts = offsets[text_indices] + _WINDOW_BYTES * concat_ranges(
        np.zeros_like(counts), counts
    )
    return text_indices, starts, offsets[text_indices + 1]


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = np.arange(_WINDOW_BYTES)[:, None] + starts
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(PADDING)
    )
