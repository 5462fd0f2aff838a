"""Encode texts as token IDs with a pretrained tokenizer, tokenizing each distinct word once."""

from functools import lru_cache
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import Model

from glucostride.llm.arrays import lengths_to_offsets
from glucostride.llm.texts import Words, binary_array, byte_lengths, flat_bytes

_CACHED_WORDS = 500_000
_WORDS_PER_CALL = 256
# The Latin, Greek, Cyrillic, Armenian and Georgian alphabets lie below this code point.
_END_OF_ALPHABETS = 0x2000
# Trailing punctuation to split from a word.
_PUNCTUATION = '.,;:!?")]}*%&$#/=+-'

# Word-level encoding is enabled only if it matches full-text encoding on these texts.
_PROBE_TEXTS = [
    " Two  words,\tthen\nMORE. ",
    "it's 2025: Ünïcode, naïve… a-b's end.",
    "x y z",
    " ".join(f"word{sign}" for sign in [*_PUNCTUATION, _PUNCTUATION]),
]


class TextEncoder:
    """Encodes texts as token IDs without adding special tokens.

    If the tokenizer drops whitespace, folds case and splits off punctuation, each distinct word
    is encoded once and cached. Other tokenizers fall back to full-text encoding.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _with_ids(self._tokenizer, pa.array([], pa.string()))
        char_map = _build_normalization_map(self._tokenizer)
        self._not_plain = f"[^ {''.join(char_map)}]"
        self._spelled = pa.array(
            [char_map.get(chr(n), "") for n in range(_END_OF_ALPHABETS)]
        )
        self.vocabulary_size: int = self._tokenizer.get_vocab_size()
        self._by_word = self._wordwise(pa.array(_PROBE_TEXTS)).equals(
            self._whole(pa.array(_PROBE_TEXTS))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token IDs and per-text offsets. Null texts are treated as empty."""
        encoded = (
            self._wordwise(texts) if self._by_word else self._whole(texts.fill_null(""))
        )
        data, offsets = flat_bytes(encoded)
        return data.view(np.uint32), offsets // 4

    def _whole(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        ids = (encode(text, add_special_tokens=False).ids for text in texts.to_pylist())
        return pa.array(
            [np.array(text_ids, np.uint32).tobytes() for text_ids in ids], pa.binary()
        )

    def _wordwise(self, texts: pa.Array) -> pa.Array:
        words = Words(texts)
        parts, offsets = _normalize_and_split(words.vocabulary)
        distinct = parts.dictionary_encode()
        word_ids = _concat_values(
            self._looked_up(distinct.dictionary), distinct.indices, offsets
        )
        return _concat_values(word_ids, words.ids, words.offsets)

    def _looked_up(self, words: pa.Array) -> pa.Array:
        """Return token IDs for distinct words, hash-indexing them rather than the larger cache."""
        indices = pc.index_in(self._known["word"], words)
        hit_idx = indices.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(words)), hit_idx)
        # Normalization and pre-tokenization dominate runtime; plain words need only a character map.
        is_plain = ~np.asarray(
            pc.match_substring_regex(words.take(miss_idx), self._not_plain)
        )
        plain_idx = miss_idx[is_plain]
        other_idx = miss_idx[~is_plain]
        plain = self._with_plain_ids(words.take(plain_idx))
        other = _with_ids(self._tokenizer, words.take(other_idx))
        encoded = pa.concat_batches(
            [self._known.filter(indices.is_valid()), plain, other]
        )
        # The cache never evicts: the earliest words include most of the frequent ones.
        if len(self._known) < _CACHED_WORDS:
            self._known = pa.concat_batches([self._known, plain, other])[:_CACHED_WORDS]
        return encoded["ids"].take(
            np.argsort(np.concatenate([hit_idx, plain_idx, other_idx]))
        )

    def _with_plain_ids(self, words: pa.Array) -> pa.RecordBatch:
        code_points = np.frombuffer(
            bytes(flat_bytes(words)[0]).decode().encode("utf-32-le"), "<u4"
        )
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        normalized = _concat_values(self._spelled, code_points, offsets).view(
            pa.string()
        )
        return _with_model_ids(self._tokenizer.model, normalized).set_column(
            0, "word", words
        )


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> TextEncoder:
    """Return the process-wide encoder, so its word cache is reused across tasks."""
    return TextEncoder(tokenizer_json)


def _build_normalization_map(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each letter whose normalization is position-independent to its normalized form."""
    normalizer = tokenizer.normalizer
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    if (
        normalizer is None
        or splitter is None
        or any(token.content.isalpha() for token in added)
    ):
        return {}

    def pre_tokenize(word: str) -> list[str]:
        return [
            piece
            for piece, _ in splitter.pre_tokenize_str(normalizer.normalize_str(word))
        ]

    char_map = {}
    for char in filter(str.isalpha, map(chr, range(_END_OF_ALPHABETS))):
        # Skip uncased letters, such as Hangul, which may compose with adjacent characters.
        if char.islower() or char.isupper():
            mapped = "".join(pre_tokenize(char))
            if mapped and pre_tokenize(f"{char}a{2 * char}") == [
                f"{mapped}a{2 * mapped}"
            ]:
                char_map[char] = mapped
    return char_map


def _normalize_and_split(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split 'Word,' into 'word' and ',', so variants of a word are encoded only once.

    Returns the flattened parts and per-word offsets. Splits only after a lowercase letter, because
    other letters may normalize to a letter plus a mark that merges with the punctuation.
    """
    lower = pc.ascii_lower(words)
    stems = pc.ascii_rtrim(lower, _PUNCTUATION)
    is_alpha = pc.utf8_is_alpha(stems)
    data, starts = flat_bytes(pc.if_else(is_alpha, lower, words))
    stem_ends = starts[:-1] + byte_lengths(stems)
    punct_idx = np.flatnonzero(np.asarray(is_alpha) & (stem_ends < starts[1:]))
    split_idx = punct_idx[
        np.asarray(pc.match_substring_regex(stems.take(punct_idx), r"\p{Ll}$"))
    ]
    parts = binary_array(data, np.insert(starts, split_idx + 1, stem_ends[split_idx]))
    return parts.view(pa.string()), lengths_to_offsets(
        1 + np.bincount(split_idx, minlength=len(words))
    )


def _concat_values(
    values: pa.Array, indices: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Concatenate the bytes of the values at `indices` for each row delimited by `offsets`."""
    data, byte_offsets = flat_bytes(values.take(indices))
    return binary_array(data, byte_offsets[offsets])


def _with_model_ids(model: Model, words: pa.Array) -> pa.RecordBatch:
    ids, lengths = [], []
    word_list = words.to_numpy(zero_copy_only=False).tolist()
    for start in range(0, len(words), _WORDS_PER_CALL):
        tokens = list(map(model.tokenize, word_list[start : start + _WORDS_PER_CALL]))
        ids += map(attrgetter("id"), chain.from_iterable(tokens))
        lengths += map(len, tokens)
    packed = binary_array(
        np.fromiter(ids, np.uint32, len(ids)), lengths_to_offsets(lengths)
    )
    return pa.record_batch({"word": words, "ids": packed})


def _with_ids(tokenizer: Tokenizer, words: pa.Array) -> pa.RecordBatch:
    ids, lengths = [], [np.zeros(0, np.int64)]
    word_list = words.to_numpy(zero_copy_only=False).tolist()
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = word_list[start : start + _WORDS_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(encoding.ids)
        lengths.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    flat_ids = np.fromiter(chain.from_iterable(ids), np.uint32)
    packed = binary_array(flat_ids, lengths_to_offsets(np.concatenate(lengths)))
    return pa.record_batch({"word": words, "ids": packed})
