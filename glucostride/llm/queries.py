"""Run the corpus operators with production settings on the tables in a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url,
html) and `benchmark` (item_id, text), each stored as `<name>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucostride.llm import language_id, lm_scoring, url_filter
from glucostride.llm.decontamination import find_contamination
from glucostride.llm.html_extraction import extract_main_text
from glucostride.llm.lattice import PieceModel
from glucostride.llm.packing import pack_documents
from glucostride.llm.simhash import near_duplicate_groups
from glucostride.llm.substring_dedup import remove_repeated_passages
from glucostride.llm.url_filter import ALLOW, BLOCK, Rule
from glucostride.sources.datasets import table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
SCORING_TOKENIZER = "piece_bpe_32k.model"
EOD_TOKEN_ID = 2

CRAWL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int) -> Column:
    """Return a predicate for one of five deterministic folds. A null `doc_id` matches no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and checksum."""
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    pieces_df = pack_documents(
        read(spark, data_dir, "documents"), tokenizer_path, EOD_TOKEN_ID
    )
    return with_checksums(pieces_df).drop("ids")


def with_checksums(pieces_df: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each piece's token IDs so that a data loader can verify them."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` fold."""
    docs_df = read(spark, data_dir, "documents")
    is_held_out = in_fold(0)
    model = language_id.train_language_model(docs_df.filter(~is_held_out))
    predictions_df = language_id.identify_languages(docs_df, model)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum ID in its near-duplicate group."""
    groups_df = near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its character count."""
    texts_df = extract_main_text(read(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return texts_df.select("page_id", "url", "text", n_chars, *texts_df.columns[3:])


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return per-document word counts and the remaining text's SHA-256."""
    deduplicated_df = remove_repeated_passages(read(spark, data_dir, "documents"))
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under models trained without the `held_out` fold."""
    docs_df = read(spark, data_dir, "documents")
    is_held_out = in_fold(1)
    piece_model = PieceModel.load(tokenizer_file(SCORING_TOKENIZER, tokenizer_dir))
    model = lm_scoring.train_corpus_model(docs_df.filter(~is_held_out), piece_model)
    return lm_scoring.score_documents(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing at least half of a benchmark item, listing items and locations."""
    docs_df, benchmark_df = (
        read(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs_df, benchmark_df)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify page URLs as allowed or blocked using the crawl rules, falling back to the model."""
    pages_df = read(spark, data_dir, "pages")
    model = url_filter.train_url_model(url_filter.label_by_host_words(pages_df))
    return url_filter.classify_urls(pages_df, model, CRAWL_RULES)
