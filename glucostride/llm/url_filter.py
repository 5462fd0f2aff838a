"""Allow or block URLs by rule, falling back to boosted trees on lexical features.

Features, training and scoring are all DataFrame operations, so no Python runs on the executors.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucostride.llm.boosting import BoostedTrees, fit_boosted_trees
from glucostride.llm.frames import bounded_sample, stored
from glucostride.llm.urls import host_of, path_of, query_of

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult content, pill sales, spam or tracking.
SUSPECT_WORDS = (
    *("bet", "bets", "casino", "poker", "slots"),
    *("adult", "porn", "xxx"),
    *("pharmacy", "pills", "viagra"),
    *("phishing", "spam", "warez"),
    *("ads", "adserver", "tracker"),
)

_INPUT_COLUMNS = ["url", "host", "path", "query", "suffix"]
# Pseudo-count for smoothing each suffix's block rate toward the overall rate.
_SUFFIX_PRIOR = 20


class Rule(NamedTuple):
    """A verdict for a lowercase host and its subdomains, on paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Fitted boosted trees and the host suffix statistics of their training sample."""

    trees: BoostedTrees
    suffixes: DataFrame
    blocked_share: float


def label_by_host_words(
    urls: DataFrame, words: Sequence[str] = SUSPECT_WORDS
) -> DataFrame:
    """Weakly label a crawl: a `url` is `blocked` if its host contains a whole word in `words`."""
    pattern = f"(?<![a-z])(?:{'|'.join(map(re.escape, words))})(?![a-z])"
    return urls.select("url", host_of(F.col("url")).rlike(pattern).alias("blocked"))


def train_url_model(
    labelled: DataFrame,
    max_examples: int = 100_000,
    n_trees: int = 10,
    depth: int = 3,
    learning_rate: float = 0.5,
) -> UrlModel:
    """Train on a deterministic sample of up to `max_examples` rows of `url` and boolean `blocked`.

    Rows with nulls are dropped and duplicates count once. Unless both classes are present, no
    trees are fitted and every URL is scored with the smoothed block rate.
    """
    sample = bounded_sample(labelled.select("url", "blocked").dropna(), max_examples)
    sample = stored(_with_url_parts(sample, "blocked"))
    blocked = F.col("blocked").cast("int")
    n_rows, block_rate = sample.agg(F.count("*"), F.zeroifnull(F.avg(blocked))).first()
    smoothed_rate = (F.sum(blocked) + _SUFFIX_PRIOR * block_rate) / (
        F.count("*") + _SUFFIX_PRIOR
    )
    suffix_stats = stored(
        sample.groupBy("suffix").agg(
            (F.count("*") / max(n_rows, 1)).alias("seen"), smoothed_rate.alias("risk")
        )
    )
    features_df, feature_cols = _with_features(sample, suffix_stats, block_rate)
    trees = fit_boosted_trees(
        features_df, feature_cols, "blocked", n_trees, depth, learning_rate
    )
    return UrlModel(trees, suffix_stats, block_rate)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    max_score: float = 0.5,
) -> DataFrame:
    """Return each row's `page_id`, the `host` and `path` of its `url`, and a `verdict`.

    The longest matching `rule` sets the verdict, with ties broken by list order. If no rule
    matches, the URL is blocked when its `score` (the model's probability) exceeds `max_score`.

    A URL that is null or lacks '://' has an empty host and path, and is scored normally. Null IDs
    and duplicate rows are preserved, empty input yields empty output, and other columns are ignored.
    """
    features_df, _ = _with_features(
        _with_url_parts(pages, "page_id"), model.suffixes, model.blocked_share
    )
    scored = features_df.select(
        "page_id",
        "host",
        "path",
        _longest_matching_rule(rules).alias("fitting"),
        model.trees.probability().alias("score"),
    )
    model_verdict = F.when(F.col("score") > max_score, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("fitting.verdict", model_verdict).alias("verdict")
    return scored.select("page_id", "host", "path", "fitting.rule", verdict, "score")


def entropy(text: Column) -> Column:
    """Return the Shannon entropy of `text` in bits per character, or 0 for an empty string."""

    def add_term(acc: Column, char: Column) -> Column:
        probability = 1 - F.length(F.replace(text, char, F.lit(""))) / F.length(text)
        return acc - probability * F.log2(probability)

    bits = F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), add_term)
    return F.when(text != "", bits).otherwise(0.0)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    matches = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _with_url_parts(df: DataFrame, keep_col: str) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    suffix = F.substring_index(host_of(url), ".", -1)
    parts = (url, host_of(url), path_of(url), query_of(url), suffix)
    return df.select(
        keep_col, *(part.alias(name) for name, part in zip(_INPUT_COLUMNS, parts))
    )


def _with_features(
    url_parts: DataFrame, suffix_stats: DataFrame, block_rate: float
) -> tuple[DataFrame, list[str]]:
    """Return the rows with features added, and the feature names. Ratios are binned by rounding."""
    url, host, path, query, suffix = map(F.col, _INPUT_COLUMNS)

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return F.round(
            count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1)), 2
        )

    features = {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "url_digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "url_entropy": F.round(entropy(url), 1),
        "host_entropy": F.round(entropy(host), 1),
        "n_parameters": count_matches(query, "[^&;]+"),
        "n_escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
        "extension_length": F.length(
            F.regexp_extract(path, r"\.([A-Za-z0-9]{1,8})$", 1)
        ),
        "suffix_length": F.length(suffix),
        "suffix_frequency": F.round(F.zeroifnull("seen"), 3),
        "suffix_risk": F.round(F.coalesce("risk", F.lit(block_rate)), 2),
    }
    # Safe to broadcast: the number of suffixes is bounded by the training sample size.
    joined = url_parts.join(F.broadcast(suffix_stats), "suffix", "left")
    return joined.withColumns(features), list(features)
