"""Quality filtering on text statistics, using two fixed rules followed by an isolation forest.

Fixed thresholds on symbols, case or repetition do not transfer between corpora. The forest learns
the distribution of the given corpus, and labelled documents calibrate the anomaly threshold.
"""

import string
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, ceil, col, greatest, lit

from tabgauge.llm.batches import apply_text_udf
from tabgauge.llm.documents import KEY, text_bytes, with_key, exclude_documents
from tabgauge.llm.isolation_forest import IsolationForest, fit_isolation_forest
from tabgauge.llm.scratch import checkpoint_table
from tabgauge.llm.stop_words import STOP_WORDS

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
DEFAULT_THRESHOLD = 0.62
THRESHOLD_STEPS = 1000

STATISTICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines that have a word and equal an earlier line",
    "n_repeat_words": "words inside any three consecutive ones that occur twice or more",
    "n_capitals": "letters A-Z",
    "n_punctuation": "ASCII punctuation marks and symbols",
    "n_stop_words": "words that are stop words",
    "n_letterless": "words made only of ASCII digits and punctuation",
}

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_PUNCTUATION = string.punctuation.encode()
_NON_LETTER_BYTES = _PUNCTUATION + string.digits.encode()
# Whitespace and UTF-8 continuation bytes.
_IGNORED_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """A fitted isolation forest and the maximum anomaly score allowed for a document."""

    forest: IsolationForest
    threshold: float

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and ``kept`` to the result of ``rule_statistics``."""
        scored = statistics.withColumn(
            "anomaly_score", self.forest.score(_ratio_features())
        )
        is_inlier = col("anomaly_score") <= self.threshold
        return scored.withColumn("kept", ~col("base_failed") & is_inlier)


def rule_statistics(
    docs: DataFrame, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Add the counts listed in ``STATISTICS`` and a ``base_failed`` flag.

    A document fails the fixed rules if it has fewer than 50 words (including null and empty
    documents), or if more than half of its words belong to repeated trigrams.
    """
    counts = apply_text_udf(
        partial(
            _compute_text_statistics,
            stop_words=frozenset(word.encode() for word in stop_words),
        ),
        f"struct<{', '.join(f'{name}: long' for name in STATISTICS)}>",
        text_bytes(),
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    statistics = docs.withColumns({name: counts[name] for name in STATISTICS})
    return statistics.withColumn("base_failed", base_failed)


def compute_corpus_statistics(docs: DataFrame) -> DataFrame:
    """Compute and checkpoint the ids and rule statistics of all documents, dropping the text."""
    statistics = with_key(rule_statistics(docs))
    return checkpoint_table(
        statistics.select("doc_id", *KEY, *STATISTICS, "base_failed")
    )


def fit_quality_rules(
    statistics: DataFrame, labels: DataFrame, seed: int = 42
) -> QualityRules:
    """Fit an isolation forest on documents that pass the fixed rules, and calibrate its threshold.

    The threshold is chosen, to three decimals, to minimise the number of misclassified labelled
    documents. Ties resolve to the threshold closest to their median if there are both good and
    bad labels, and to the one closest to 0.62 otherwise.

    Args:
        statistics: The result of ``compute_corpus_statistics``.
        labels: ``doc_id`` and ``quality``, 1 for good and 0 for bad. Nulls are ignored. Multiple
            labels for a document are resolved by majority vote, with ties counted as good.
        seed: Random seed for sampling and tree splits.
    """
    candidates = checkpoint_table(statistics.filter(~col("base_failed")).distinct())
    forest = fit_isolation_forest(candidates, _ratio_features(), KEY, seed=seed)
    majority_labels = (
        labels.groupBy("doc_id").agg((avg("quality") >= 0.5).alias("good")).dropna()
    )
    score_bin = ceil(forest.score(_ratio_features()) * THRESHOLD_STEPS).alias("step")
    labelled_bins = candidates.join(majority_labels, "doc_id").select(score_bin, "good")

    good_counts, bad_counts = np.zeros((2, THRESHOLD_STEPS + 1), np.int64)
    for row in labelled_bins.groupBy("step", "good").count().collect():
        (good_counts if row.good else bad_counts)[row.step] = row["count"]
    errors = bad_counts.cumsum() + good_counts.sum() - good_counts.cumsum()
    best_thresholds = np.flatnonzero(errors == errors.min()) / THRESHOLD_STEPS
    target = (
        np.median(best_thresholds)
        if good_counts.any() and bad_counts.any()
        else DEFAULT_THRESHOLD
    )
    return QualityRules(
        forest, float(best_thresholds[np.abs(best_thresholds - target).argmin()])
    )


def evaluate_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return only the id, statistics, ``base_failed``, ``anomaly_score`` and ``kept`` for each row."""
    return _fit_and_evaluate(docs, labels).drop(*KEY)


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the rows that ``evaluate_quality`` rejects, leaving the rest unchanged."""
    return exclude_documents(docs, _fit_and_evaluate(docs, labels).filter(~col("kept")))


def _fit_and_evaluate(docs: DataFrame, labels: DataFrame) -> DataFrame:
    statistics = compute_corpus_statistics(docs)
    return fit_quality_rules(statistics, labels).judge(statistics)


def _ratio_features() -> Column:
    """Build the forest's features as ratios in [0, 1], so that length alone is not anomalous."""
    n_words, n_chars = (greatest(name, lit(1)) for name in ("n_words", "word_chars"))
    word_stats = ("n_dup_lines", "n_repeat_words", "n_stop_words", "n_letterless")
    char_stats = ("n_words", "n_symbols", "n_capitals", "n_punctuation")
    return array(
        *(col(c) / n_words for c in word_stats), *(col(c) / n_chars for c in char_stats)
    )


def _compute_text_statistics(
    data: bytes, stop_words: frozenset[bytes]
) -> tuple[int, ...]:
    def count_bytes(byte_set: bytes) -> int:
        return len(data) - len(data.translate(None, byte_set))

    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(data) - count_bytes(_IGNORED_BYTES),
        count_bytes(_SYMBOLS),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        count_bytes(_CAPITALS),
        count_bytes(_PUNCTUATION),
        sum(map(stop_words.__contains__, words)),
        len(words) - len(data.translate(None, _NON_LETTER_BYTES).split()),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(counts.__getitem__, trigrams), np.int64) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(3, np.int8))))
