"""Sequence packing: lossless token ID round trips, full windows, and related-document grouping."""

import math
import string
import tracemalloc
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from glucostride.llm import bm25, neighbours, packing, queries, tokenizing
from glucostride.llm.arrays import lengths_to_offsets
from glucostride.llm.bm25 import CorpusStatistics, InvertedIndex
from glucostride.llm.packing import pack_documents, build_training_sequences
from glucostride.llm.texts import binary_array
from glucostride.llm.tokenizing import TextEncoder
from tests.llm.building import documents, edge_case_rows, random_text

TOKENIZER = queries.tokenizer_file(queries.PACKING_TOKENIZER)
FRAGMENTS = [
    *"aB.,'s 1\n\u00a0\u0301İΣßé😀\x1c",
    "The",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module", params=[queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def encoder_and_tokenizer(request):
    path = queries.tokenizer_file(request.param)
    return TextEncoder(Path(path).read_text()), Tokenizer.from_file(path)


def encode_texts(texts):
    encodings = Tokenizer.from_file(TOKENIZER).encode_batch(
        [text or "" for text in texts]
    )
    return [encoding.ids + [2] for encoding in encodings]


def sequence_lengths(pieces):
    """Return each sequence's token count, asserting its pieces are contiguous from offset 0."""
    by_sequence = defaultdict(list)
    for piece in pieces:
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for spans in by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
    return [sum(length for _, length in spans) for spans in by_sequence.values()]


def build_trilingual_index(n_texts):
    """Return the distinct terms, corpus statistics and inverted index of synthetic texts.

    The texts are drawn from three nearly disjoint vocabularies.
    """
    rng = np.random.default_rng(4)
    base_terms = [
        rng.integers(60, size=5 + n % 40) + n % 3 * 55 for n in range(n_texts)
    ]
    texts = [
        np.append(text, rng.integers(200, 400, size=2)).astype(np.uint16)
        for text in base_terms
    ]
    distinct_terms = [np.unique(text) for text in texts]
    statistics = CorpusStatistics(
        n_texts, 26.0, np.bincount(np.concatenate(distinct_terms))
    )
    index = InvertedIndex(
        np.concatenate(texts), lengths_to_offsets([*map(len, texts)]), statistics
    )
    return distinct_terms, statistics, index


@example(texts=["İ.", "a\u0958."])
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1
    )
)
def test_encoder_matches_tokenizer(encoder_and_tokenizer, texts):
    encoder, tokenizer = encoder_and_tokenizer
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_encoder_matches_tokenizer_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 40)
    encoder = TextEncoder(Path(TOKENIZER).read_text())
    texts = [
        f"{random_text(n, 30, vocabulary=80)} Plain {'ab' * n} words." for n in range(6)
    ]
    assert [
        [*encoder.encode(pa.array([text]))[0], 2] for text in texts
    ] == encode_texts(texts)


def test_worker_encoder_reuses_word_cache_across_tasks(monkeypatch):
    tokenizer_json = Path(TOKENIZER).read_text()
    texts = ["Violins, cellos and unhurried drums."]
    tokenizing.worker_encoder(tokenizer_json).encode(
        pa.array(["and violins cellos drums"])
    )
    original_with_model_ids = tokenizing._with_model_ids
    encoded_words = []

    def spy_with_model_ids(model, words):
        encoded_words.extend(words.to_pylist())
        return original_with_model_ids(model, words)

    monkeypatch.setattr(tokenizing, "_with_model_ids", spy_with_model_ids)
    ids, _ = tokenizing.worker_encoder(tokenizer_json).encode(pa.array(texts))
    assert [[*ids, 2]] == encode_texts(texts)
    assert encoded_words == ["unhurried"]


def test_accented_and_punctuated_words_use_model_fast_path(monkeypatch):
    encoder = TextEncoder(Path(TOKENIZER).read_text())
    texts = ["Übergröße; déjà?! SEÑOR Москва)"]
    original_with_ids = tokenizing._with_ids
    fallback_words = []

    def spy_with_ids(tokenizer, words):
        fallback_words.extend(words.to_pylist())
        return original_with_ids(tokenizer, words)

    monkeypatch.setattr(tokenizing, "_with_ids", spy_with_ids)
    assert [[*encoder.encode(pa.array(texts))[0], 2]] == encode_texts(texts)
    assert fallback_words == ["?!"]


def test_encoder_matches_tokenizer_on_unicode_letters_and_punctuation():
    letters = [*filter(str.isalpha, map(chr, range(0x2200)))]
    punctuation = string.punctuation
    rng = Random(3)
    texts = [
        f"{char} A{char}{rng.choice(punctuation)} {char}{rng.choice(letters)}"
        for char in letters
    ]
    texts += [
        f"Été{first}{second} it{first}s{second}"
        for first in punctuation
        for second in punctuation
    ]
    texts += ["ΟΔΟΣ. οδος! \u1112\u1161\u11ab, e\u0301; a=\u0338 end<|endoftext|>!"]
    ids, offsets = TextEncoder(Path(TOKENIZER).read_text()).encode(pa.array(texts))
    assert [
        [*token_ids, 2] for token_ids in np.split(ids, offsets[1:-1])
    ] == encode_texts(texts)


def test_encoder_preserves_ids_of_alphabetic_added_tokens():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    text = "glucostride and Überzucker"
    tokenizer.add_tokens(["glucostride", "Überzucker"])
    ids, _ = TextEncoder(tokenizer.to_str()).encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("last", [7, 2**16 - 1, 2**29 - 1, 2**29, 2**32 - 1])
def test_term_frequencies_are_counted_per_document_across_integer_widths(last):
    terms = np.array([last, 0, last, 0, last], np.min_scalar_type(last))
    actual = bm25.term_frequencies(terms, np.array([0, 3, 3, 5]))
    assert list(zip(*actual)) == [(0, 0, 1), (0, last, 2), (2, 0, 1), (2, last, 1)]


@given(
    chains=st.lists(st.lists(st.integers(1, 20), min_size=1, max_size=4), min_size=1)
)
def test_chain_remainders_are_packed_after_all_full_windows(chains):
    offsets = lengths_to_offsets([length for chain in chains for length in chain])
    ids = np.arange(offsets[-1], dtype=np.uint16)
    doc_ids = np.arange(len(offsets) - 1)
    chain_ids = np.repeat(np.arange(len(chains)), [*map(len, chains)])
    columns = [doc_ids, binary_array(ids, offsets), chain_ids, 0 * doc_ids]
    pieces = packing._split_into_pieces(
        pa.table(columns, ["doc_id", "ids", "chain", "shard"]), 8, ids.dtype
    )
    packed_ids = np.full(len(ids), -1)
    for piece in pieces.to_pylist():
        assert piece["offset"] + piece["length"] <= 8
        start = 8 * piece["sequence_id"] + piece["offset"]
        packed_ids[start : start + piece["length"]] = np.frombuffer(piece["ids"], "<u4")
    by_chain = np.split(ids, lengths_to_offsets([*map(sum, chains)])[1:-1])
    full_windows, remainders = zip(
        *(np.split(tokens, [len(tokens) // 8 * 8]) for tokens in by_chain)
    )
    assert packed_ids.tolist() == np.concatenate(full_windows + remainders).tolist()


def test_split_into_pieces_peak_memory_is_under_twice_output_size():
    ids = np.zeros(10**6, np.uint16)
    columns = [[1], binary_array(ids, np.array([0, len(ids)])), [0], [0]]
    shard = pa.table(columns, ["doc_id", "ids", "chain", "shard"])
    tracemalloc.start()
    packing._split_into_pieces(shard, 4096, ids.dtype)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 8 * len(ids)


def test_index_scores_match_bm25_formula():
    rng = Random(1)
    texts = [[rng.randrange(12) for _ in range(rng.randint(1, 30))] for _ in range(20)]
    doc_freq = np.bincount([term for text in texts for term in set(text)])
    statistics = CorpusStatistics(20, 15.0, doc_freq)
    terms = np.concatenate(texts).astype(np.uint16)
    index = InvertedIndex(
        terms, lengths_to_offsets([len(text) for text in texts]), statistics
    )

    def bm25_weight(term, text):
        idf = math.log(1 + (20 - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
        return (
            idf
            * text.count(term)
            * 2.2
            / (text.count(term) + 0.3 + 0.9 * len(text) / 15)
        )

    expected = [bm25_weight(3, text) + bm25_weight(7, text) for text in texts]
    assert index.scores(np.array([3, 7])) == pytest.approx(expected, rel=1e-5)
    assert index.key_terms(0, 1)[0] == max(
        sorted(texts[0]), key=lambda t: bm25_weight(t, texts[0])
    )


def test_edge_case_tokens_are_packed_exactly_once_across_shards(spark):
    rows = edge_case_rows() + [(n, random_text(n % 40, 3 + n % 40)) for n in range(150)]
    packed_df = pack_documents(
        documents(spark, rows), TOKENIZER, 2, window=128, shard_tokens=4000
    )
    pieces = packed_df.collect()
    assert Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    ) == Counter(
        (doc_id, len(ids), position, token)
        for (doc_id, _), ids in zip(rows, encode_texts(text for _, text in rows))
        for position, token in enumerate(ids)
    )
    n_shards = len({piece.sequence_id >> 32 for piece in pieces})
    assert n_shards > 1 and max(sequence_lengths(pieces)) == 128
    assert sum(size < 128 for size in sequence_lengths(pieces)) <= n_shards


def test_window_is_filled_with_documents_matching_seed_topic(spark):
    topics = [
        "apple pear plum cherry",
        "engine piston valve gear",
        "violin cello flute drum",
    ]
    rng = Random(2)
    rows = [(n, " ".join(rng.choices(topics[n % 3].split(), k=9))) for n in range(60)]
    pieces = pack_documents(documents(spark, rows), TOKENIZER, 2, window=50).collect()
    assert sequence_lengths(pieces) == [50] * 12
    assert len({(piece.sequence_id, piece.doc_id % 3) for piece in pieces}) == 12


@pytest.mark.parametrize(("hits", "chains"), [(1, 1), (10_000, 4)])
def test_neighbour_search_spans_all_shards(spark, monkeypatch, hits, chains):
    monkeypatch.setattr(neighbours, "_HITS_AT_ONCE", hits)
    monkeypatch.setattr(neighbours, "_CHAINS_AT_ONCE", chains)
    topics = "water house music money paper light".split()
    rows = [(n, f"{topics[n % 6]} {topics[n % 6]} violin") for n in range(24)]
    packed_df = pack_documents(
        documents(spark, rows), TOKENIZER, 2, window=16, shard_tokens=16
    )
    pieces = packed_df.collect()
    assert sequence_lengths(pieces) == [16] * 6
    assert len({(piece.sequence_id, piece.doc_id % 6) for piece in pieces}) == 6


@pytest.mark.parametrize("shard_tokens", [600, 10**6])
def test_neighbour_can_match_only_lowest_weight_term_of_long_seed(spark, shard_tokens):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    decoded_tokens = {tokenizer.decode([n]).strip() for n in range(1000, 1400)} - {
        "violin",
        "drum",
    }
    words = sorted(
        word for word in decoded_tokens if word.isascii() and word.isalpha()
    )[:60]
    seed_text = " ".join([*words, "violin"])
    ids = encode_texts([seed_text])[0]
    assert len(set(ids)) > 40
    # Choose document IDs so that the seed comes first under either sharding configuration.
    seed_id = spark.range(100).filter("pmod(xxhash64(id), 2) = 0").first().id
    rows = [
        (seed_id, seed_text),
        *((100 + n, "drum") for n in range(300)),
        (999, "violin"),
    ]
    docs_df = documents(spark, rows)
    window = len(ids) + 2
    pieces = pack_documents(docs_df, TOKENIZER, 2, window, shard_tokens).collect()
    assert {piece.doc_id for piece in pieces if piece.sequence_id == 0} == {
        seed_id,
        999,
    }


def test_query_batch_scores_match_index_for_dense_and_sparse_terms(monkeypatch):
    monkeypatch.setattr(bm25, "_MAX_DENSE_TERMS", 10)
    texts = np.random.default_rng(1).integers(40, size=(20, 15), dtype=np.uint16)
    query_terms = [np.unique(text) for text in texts]
    statistics = CorpusStatistics(20, 15.0, np.bincount(np.concatenate(query_terms)))
    index = InvertedIndex(texts.ravel(), lengths_to_offsets([15] * 20), statistics)
    scores = bm25.QueryBatch(query_terms, statistics).scores(*index.weighted_terms())
    assert scores / 1024 == pytest.approx(
        np.array([*map(index.scores, query_terms)]), abs=15 / 2048
    )


@pytest.mark.parametrize("depth", [1, 5, 40])
def test_top_k_prunes_low_weight_documents_without_losing_hits(monkeypatch, depth):
    monkeypatch.setattr(bm25, "_MAX_DENSE_TERMS", 30)
    monkeypatch.setattr(neighbours, "_DOCUMENTS_AT_ONCE", 16)
    rng = np.random.default_rng(3)
    texts = [
        rng.integers(100, size=2 ** (n % 8), dtype=np.uint16) for n in range(200)
    ] * 3
    distinct_terms = [np.unique(text) for text in texts]
    statistics = CorpusStatistics(
        600, 32.0, np.bincount(np.concatenate(distinct_terms))
    )
    index = InvertedIndex(
        np.concatenate(texts), lengths_to_offsets([*map(len, texts)]), statistics
    )
    terms, weights, offsets = index.weighted_terms()
    batch = bm25.QueryBatch(distinct_terms[:50], statistics)
    original_scores = bm25.QueryBatch.scores
    n_scored = []
    expected = np.argsort(-batch.scores(terms, weights, offsets), kind="stable")[
        :, :depth
    ]

    def spy_scores(*args):
        scores = original_scores(*args)
        n_scored.append(scores.size)
        return scores

    monkeypatch.setattr(bm25.QueryBatch, "scores", spy_scores)
    columns = [
        np.arange(600),
        binary_array(terms, offsets),
        binary_array(weights, offsets),
    ]
    rows = pa.record_batch(columns, ["number", "terms", "weights"])
    top_hits = np.zeros((50, 0), np.uint64)
    for chunk in (rows[350:], rows[:0], rows[:350]):
        top_hits = neighbours._update_top_hits(
            top_hits, depth, batch, chunk, terms.dtype
        )
    assert (
        ~np.sort(top_hits)[:, ::-1] & neighbours._MAX_DOC_NUMBER
    ).tolist() == expected.tolist()
    assert sum(n_scored) < 0.8 * 50 * 600


@pytest.mark.parametrize("depth", [1, 4])
def test_top_k_prunes_high_weight_off_topic_documents_without_losing_hits(
    monkeypatch, depth
):
    monkeypatch.setattr(neighbours, "_DOCUMENTS_AT_ONCE", 301)
    rng = np.random.default_rng(7)
    texts = [np.sort(rng.permutation(30)[:20]) + n % 60 * 30 for n in range(3000)]
    terms = np.concatenate(texts).astype(np.uint16)
    statistics = CorpusStatistics(3000, 20.0, np.bincount(terms))
    weights = rng.integers(4000, 5000, len(terms), np.uint16)
    offsets = lengths_to_offsets([20] * 3000)
    batch = bm25.QueryBatch(texts[:200], statistics)
    original_scores = bm25.QueryBatch.scores
    n_scored = []
    expected = np.argsort(-batch.scores(terms, weights, offsets), kind="stable")[
        :, :depth
    ]

    def spy_scores(*args):
        scores = original_scores(*args)
        n_scored.append(scores.size)
        return scores

    monkeypatch.setattr(bm25.QueryBatch, "scores", spy_scores)
    columns = [
        np.arange(3000),
        binary_array(terms, offsets),
        binary_array(weights, offsets),
    ]
    rows = pa.record_batch(columns, ["number", "terms", "weights"])
    top_hits = neighbours._update_top_hits(
        np.zeros((200, 0), np.uint64), depth, batch, rows, terms.dtype
    )
    assert (
        ~np.sort(top_hits)[:, ::-1] & neighbours._MAX_DOC_NUMBER
    ).tolist() == expected.tolist()
    assert sum(n_scored) < 0.3 * 200 * 3000


@pytest.mark.parametrize("heaviest", [0, 3, 5000, 2**16 - 1])
@pytest.mark.parametrize("n_documents", [1, 400, 901])
def test_prefilter_retains_all_pairs_meeting_score_threshold(heaviest, n_documents):
    distinct_terms, statistics, _ = build_trilingual_index(901)
    query_terms = distinct_terms[-500:]
    doc_terms = distinct_terms[:n_documents]
    terms = np.concatenate(doc_terms)
    offsets = lengths_to_offsets([*map(len, doc_terms)])
    weights = np.random.default_rng(8).integers(
        0, heaviest, len(terms), np.uint16, endpoint=True
    )
    matched_weights = np.array(
        [np.isin(terms, query) * weights.astype(int) for query in query_terms]
    )
    scores = np.add.reduceat(matched_weights, offsets[:-1], axis=1)
    prefilter = bm25.QueryBatch(query_terms, statistics).screen
    thresholds = scores.max(axis=1)
    unfiltered_mask, query, document = prefilter.sift(
        terms, weights, offsets, thresholds
    )
    actual = prefilter.pair_scores(terms, weights, offsets, query, document)
    assert actual.tolist() == scores[query, document].tolist()
    candidate_counts = np.repeat(
        unfiltered_mask[:, None].astype(int), n_documents, axis=1
    )
    np.add.at(candidate_counts, (query, document), 1)
    assert (candidate_counts[scores == thresholds[:, None]] == 1).all()


def test_token_ids_are_materialized_only_once(spark, monkeypatch):
    original_stored = packing.stored
    stored_columns = []

    def spy_stored(df):
        stored_columns.extend(df.columns)
        return original_stored(df)

    monkeypatch.setattr(packing, "stored", spy_stored)
    docs_df = documents(spark, [(n, "a b c") for n in range(4)])
    assert sequence_lengths(
        pack_documents(docs_df, TOKENIZER, 2, window=8, shard_tokens=8).collect()
    ) == [8, 8]
    assert stored_columns.count("ids") == 1


def test_packing_with_duplicate_doc_ids_is_independent_of_input_order(spark):
    rows = [(n // 2, "a b" if n % 2 else "b a") for n in range(40)]
    forward_pieces, reversed_pieces = (
        sorted(
            pack_documents(
                documents(spark, input_rows), TOKENIZER, 2, 60, shard_tokens=100
            ).collect()
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward_pieces == reversed_pieces and sequence_lengths(forward_pieces) == [
        60,
        60,
    ]


def test_clustered_queries_give_same_scores_with_fewer_multiplications(monkeypatch):
    distinct_terms, statistics, _ = build_trilingual_index(900)
    cluster_ids = bm25.TextClusters(distinct_terms, statistics).of_queries
    query_terms = [distinct_terms[i] for i in np.argsort(cluster_ids)]
    terms = np.concatenate(distinct_terms[::3])
    offsets = lengths_to_offsets([*map(len, distinct_terms[::3])])
    weights = np.random.default_rng(5).integers(1, 5000, len(terms), np.uint16)
    original_matmul, n_products = np.matmul, []

    def spy_matmul(left, right, out):
        n_products.append(out.size * len(right))
        return original_matmul(left, right, out=out)

    monkeypatch.setattr(np, "matmul", spy_matmul)
    expected = [
        np.add.reduceat(np.isin(terms, query) * weights, offsets[:-1])
        for query in query_terms
    ]
    clustered_batch = bm25.QueryBatch(
        query_terms, statistics, np.sort(cluster_ids)
    ).suited_to(terms, offsets)
    for batch in (bm25.QueryBatch(query_terms, statistics), clustered_batch):
        assert np.array_equal(batch.scores(terms, weights, offsets), expected)
    assert sum(n_products[1:]) < n_products[0] / 3
    filtered_batch = clustered_batch.among(np.arange(900) >= 700)
    assert np.array_equal(
        filtered_batch.scores(terms, weights, offsets), expected[700:]
    )


@pytest.mark.parametrize("n_queries", [255, 256, 3000])
def test_dropping_query_does_not_copy_matrices_of_other_clusters(n_queries):
    rng = np.random.default_rng(6)
    query_terms = [
        np.append(np.arange(500), rng.integers(500, 900)) for _ in range(n_queries)
    ]
    statistics = CorpusStatistics(
        n_queries, 501.0, np.bincount(np.concatenate(query_terms))
    )
    batch = bm25.QueryBatch(query_terms, statistics, np.arange(n_queries) >= 10)
    tracemalloc.start()
    filtered_batch = batch.among(np.arange(n_queries) > 0)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 500 * n_queries
    scores = filtered_batch.scores(
        query_terms[-1], np.ones(501, np.uint16), np.array([0, 501])
    )
    assert scores[:, 0].tolist() == [
        np.isin(query, query_terms[-1]).sum() for query in query_terms[1:]
    ]


def test_filtered_index_contains_only_unused_documents_and_ranks_them_exactly(
    spark, monkeypatch
):
    monkeypatch.setattr(
        neighbours, "_HITS_AT_ONCE", 4000 * spark.sparkContext.defaultParallelism
    )
    distinct_terms, statistics, index = build_trilingual_index(3000)
    terms, weights, offsets = index.weighted_terms()
    doc_numbers = np.arange(3000)
    columns = [
        doc_numbers,
        index.lengths,
        binary_array(terms, offsets),
        binary_array(weights, offsets),
    ]
    index_df = spark.createDataFrame(
        pa.table(columns, ["number", "doc_tokens", "terms", "weights"])
    )
    full_index = neighbours.CorpusIndex(
        index_df.repartition(2), statistics, terms.dtype
    )
    unused_mask = (doc_numbers % 5 > 0) & (doc_numbers % 7 > 0)
    with full_index.narrowed(doc_numbers % 5 > 0) as filtered_index:
        assert filtered_index.documents.count() == 2400
        rankings = list(filtered_index.rankings(distinct_terms[:400], unused_mask))
    assert not filtered_index.documents.is_cached
    for query, ranking in zip(distinct_terms[:400], rankings, strict=True):
        scores = np.add.reduceat(
            np.isin(terms, query) * weights.astype(int), offsets[:-1]
        )
        expected = np.argsort(-scores, kind="stable")
        assert len(ranking) >= 10
        assert (
            ranking.tolist() == expected[unused_mask[expected]][: len(ranking)].tolist()
        )


@pytest.mark.parametrize("doc_ids", [range(1000), [7] * 1000, [None] * 1000])
def test_duplicate_texts_are_distributed_across_shards_regardless_of_doc_id(
    spark, doc_ids
):
    duplicates_df = documents(
        spark, [(doc_id, "one and the same text") for doc_id in doc_ids]
    )
    pieces = pack_documents(duplicates_df, TOKENIZER, 2, shard_tokens=600).collect()
    assert Counter(piece.doc_id for piece in pieces) == Counter(doc_ids)
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 150


def test_shards_in_same_partition_keep_separate_sequences(spark):
    n_shards = 4 * spark.sparkContext.defaultParallelism
    docs_df = documents(spark, [(n, "a b c") for n in range(2 * n_shards)])
    packed_df = pack_documents(docs_df, TOKENIZER, 2, window=8, shard_tokens=8)
    pieces = packed_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert sequence_lengths(pieces) == [8] * n_shards
    assert {piece.sequence_id >> 32 for piece in pieces} == set(range(n_shards))
    assert len({piece.task for piece in pieces}) == n_shards // 4


def test_training_sequences_concatenate_pieces_in_order_and_pad(spark):
    pieces_df = pack_documents(
        documents(spark, [(1, "a b c"), (2, "d")]), TOKENIZER, 2, window=4
    )
    sequences = (
        build_training_sequences(pieces_df, pad_id=7, window=4)
        .orderBy("sequence_id")
        .collect()
    )
    first, second = encode_texts(["a b c", "d"])
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        first,
        second + [7, 7],
    ]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, []), TOKENIZER, 2).isEmpty()


def test_sample_is_packed_with_correct_checksums_and_minimal_padding(
    spark, sample, sample_dir
):
    doc_ids, texts = zip(*sample.sql("SELECT doc_id, text FROM documents").fetchall())
    ids_by_doc = dict(zip(doc_ids, encode_texts(texts)))
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        piece_ids = ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(piece_ids, "<u4"))
    sizes = sequence_lengths(pieces)
    assert sum(sizes) == sum(map(len, ids_by_doc.values())) > 0.99 * 4096 * len(sizes)
