"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the data directory. All stages except the last preserve the columns of `docs`. Malformed rows are
handled by each stage's operator, and empty input produces empty output.

The stages limit the session's Arrow batch size unless a limit is already configured. The setting
does not affect results and must persist after the call, because the caller executes the plan.
`run` restores the original session configuration.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucostride.llm import language_id, queries, secret_scan
from glucostride.llm.decontamination import drop_contaminated
from glucostride.llm.frames import SMALL_ARROW_BATCHES, stored
from glucostride.llm.packing import pack_documents
from glucostride.llm.simhash import drop_near_duplicates
from glucostride.session import apply_defaults, temporary_defaults

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_small_arrow_batches(stage: Stage) -> Stage:
    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        apply_defaults(spark, SMALL_ARROW_BATCHES)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_arrow_batches
def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or isn't mostly one labelled language."""
    return language_id.keep_identified(docs, language_id.train_language_model(docs))


@_with_small_arrow_batches
def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance <= 3), keeping the lowest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


@_with_small_arrow_batches
def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any benchmark item in `sf_dir`."""
    return drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


@_with_small_arrow_batches
def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars`."""
    formats = secret_scan.infer_formats(secret_scan.label_tokens(docs))
    redacted = secret_scan.redact_secrets(docs, formats)
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


@_with_small_arrow_batches
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return their token ids as segments of 4096-token sequences."""
    tokenizer = queries.tokenizer_file(queries.PACKING_TOKENIZER)
    return queries.with_checksums(pack_documents(docs, tokenizer, queries.EOD_TOKEN_ID))


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to the shared directory."""
    docs = queries.read(spark, sf_dir, "documents")
    with temporary_defaults(spark, SMALL_ARROW_BATCHES):
        for _, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir))
    return docs
