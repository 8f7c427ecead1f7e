import math
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tabgauge.llm import queries, seating, word_pairs
from tabgauge.llm.pitman_yor import PitmanYor, score_documents
from tests.comparing import assert_rows_equal, collect_by_key, collect_rows
from tests.llm.made_up import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    with_conflicting_columns,
)
from tests.measuring import collect_shuffle_stats

FAST_MODEL = PitmanYor(burn_in=0, samples=1)
BASE_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]
KEYS = seating.mix_random_keys(np.arange(20_000))


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def compute_base_scores(rows: list[tuple], is_train) -> list[tuple]:
    counts = Counter(
        token for i, text in rows if is_train(i) for token in tokenize(text)
    )
    n = counts.total()
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        (
            i,
            not is_train(i),
            len(token_counts),
            sum(map(bool, token_counts)),
            n,
            sum(map(math.log10, probs)),
        )
        for i, text in rows
        for token_counts in [[counts[token] for token in tokenize(text)]]
        for probs in [[(count + 0.5) / smoothed_total for count in token_counts]]
    ]


def enumerate_seatings(n_customers: int, table_sizes: tuple = ()):
    """Yield the table sizes for each Chinese restaurant process seating of labeled customers."""
    if not n_customers:
        yield table_sizes
        return
    for i in range(len(table_sizes)):
        yield from enumerate_seatings(
            n_customers - 1,
            (*table_sizes[:i], table_sizes[i] + 1, *table_sizes[i + 1 :]),
        )
    yield from enumerate_seatings(n_customers - 1, (*table_sizes, 1))


@pytest.mark.parametrize("shape", [0.2, 1.0, 7.5, 1e9])
def test_gamma_samples_have_expected_mean_and_variance(shape):
    samples = seating.sample_gamma(np.full(len(KEYS), shape), KEYS)
    assert samples.mean() == pytest.approx(shape, abs=4 * math.sqrt(shape / len(KEYS)))
    assert samples.var() == pytest.approx(shape, rel=0.15)


def test_gibbs_sweeps_converge_to_exact_table_count_posterior():
    discount = 0.7
    strength = 2.0
    weight = 0.3
    n_customers = 6
    exact = np.zeros(n_customers + 1)
    for sizes in enumerate_seatings(n_customers):
        new_table_factor = math.prod(
            strength + discount * k for k in range(1, len(sizes))
        )
        existing_table_factor = math.prod(
            k - discount for size in sizes for k in range(1, size)
        )
        exact[len(sizes)] += (
            new_table_factor * existing_table_factor * weight ** len(sizes)
        )

    table_counts = np.ones(len(KEYS), int)
    for sweep in range(12):
        aux_gamma = seating.sample_gamma(
            strength / discount + table_counts, seating.mix_random_keys(KEYS, sweep)
        )
        rate = discount * aux_gamma * weight
        keys = seating.mix_random_keys(sweep, KEYS)
        table_counts = seating.sample_table_counts(
            np.full(len(KEYS), n_customers), rate, discount, keys
        )
    assert np.bincount(table_counts) / len(KEYS) == pytest.approx(
        exact / exact.sum(), abs=0.012
    )


@pytest.mark.parametrize("rate", [0.01, 5.0, 300.0, 1e6])
def test_large_count_approximation_is_close_to_exact_sampler(rate, monkeypatch):
    args = np.full(2000, 600), np.full(2000, rate), 0.8, KEYS[:2000]
    approximate = seating.sample_table_counts(*args)
    monkeypatch.setattr(seating, "EXACT_CUSTOMERS", 600)
    exact = seating.sample_table_counts(*args)
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.02, abs=0.2)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.15, abs=0.2)


def test_packed_batches_round_trip_and_hot_key_is_spread_across_shards():
    rng = np.random.default_rng(0)
    other_words = np.r_[
        rng.integers(-(2**63), 2**63, 5000), rng.integers(1, 1001, 5000)
    ]
    sharding = word_pairs.Sharding({b"%d" % i: i for i in range(1, 1001)}, n_shards=10)
    for pair in ((np.full(10_000, 2), other_words), (other_words, np.full(10_000, 2))):
        batches = [
            word_pairs.unpack(word_pairs.pack(*columns))
            for _, columns in sharding.parcels(*pair)
        ]
        assert max(batch.shape[1] for batch in batches) < 1400
        assert sorted(zip(*np.hstack(batches))) == sorted(zip(*pair))
    assert word_pairs.unpack(word_pairs.pack([], [])).shape == (2, 0)


def test_scores_match_manual_calculation_for_deterministic_seating(table):
    docs = table(DOCS_SCHEMA, [(1, "a B"), (2, "b a new")])
    prior = PitmanYor(0.5, 1.0, 0.25, 2.0, burn_in=0, samples=2)
    result = collect_by_key(score_documents(docs, col("doc_id") == 1, prior), "doc_id")
    p_unknown = (2 + 0.25 * 3) / 4 / (2 + 3)
    p_known = 0.75 / (2 + 3) + p_unknown
    backoff = (1 + 0.5) / (1 + 1)
    assert result[1].perplexity == pytest.approx(1 / (0.5 / 2 + backoff * p_known))
    assert 10 ** result[2].score == pytest.approx(
        (backoff * p_known) ** 2 * backoff * p_unknown * p_known
    )


def test_edge_case_scores_are_independent_of_sharding(table):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(0, 30_000)),
        (2, generate_text(1, 300)),
        (3, "very hot " * 9000),
    ]
    docs = with_conflicting_columns(table(DOCS_SCHEMA, rows), "train", "score")
    train = col("doc_id") != 2
    baseline = score_documents(docs, train, FAST_MODEL)
    assert_rows_equal(
        baseline.select(BASE_COLUMNS),
        compute_base_scores(rows, lambda i: i not in (2, None)),
    )
    assert_rows_equal(
        score_documents(docs.repartition(3), train, FAST_MODEL, shard_bytes=30_000),
        baseline,
    )


def test_bigrams_and_models_are_not_reshuffled(spark, table):
    docs = table(DOCS_SCHEMA, [(1, generate_text(0, 3000)), (2, generate_text(1, 300))])
    shuffles = collect_shuffle_stats(
        spark, lambda: score_documents(docs, lit(True), FAST_MODEL)
    )
    assert sum(n for columns, n in shuffles if "tokens" in columns) > 0
    assert sum(n for columns, n in shuffles if "pairs" in columns) == 0
    # Only the vocabulary counts and the sweep's new table counts and seating are shuffled by word.
    assert (
        sum("word" in columns and "shard" not in columns for columns, _ in shuffles)
        == 3
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_salting_hot_shard_preserves_scores_for_null_and_duplicate_rows(table):
    rows = [
        (1, "a b a b c " * 900),
        (1, "b a once"),
        (2, "a new b"),
        (3, None),
        (None, "a c"),
    ]
    rows += [(4, ""), (5, "c a b"), (5, "c a b")]
    docs = table(DOCS_SCHEMA, rows)
    train = col("doc_id") != 2
    prior = PitmanYor(burn_in=1, samples=2)
    salted = score_documents(docs.repartition(5), train, prior, shard_bytes=2000)
    assert_rows_equal(
        salted.select(BASE_COLUMNS),
        compute_base_scores(rows, lambda i: i not in (2, None)),
    )
    assert_rows_equal(salted, score_documents(docs, train, prior))


def test_handles_empty_training_set(table):
    assert (
        score_documents(table(DOCS_SCHEMA, []), lit(True), FAST_MODEL).collect() == []
    )
    held_out = score_documents(table(DOCS_SCHEMA, [(1, "a b")]), lit(False), FAST_MODEL)
    assert_rows_equal(held_out, [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)])


def test_query_outperforms_baselines_on_held_out_documents(spark, small):
    rows = collect_rows(
        queries.read_corpus_table(spark, small, "documents").select("doc_id", "text")
    )

    def is_train(doc_id: int) -> bool:
        return zlib.crc32(b"%d" % doc_id) % 5 != 1

    result = queries.language_model_scores(spark, small)
    assert_rows_equal(result.select(BASE_COLUMNS), compute_base_scores(rows, is_train))

    def count_bigrams(train: bool) -> Counter:
        texts = (text for i, text in rows if is_train(i) == train)
        return Counter(
            bigram for text in texts for bigram in pairwise([b"", *tokenize(text)])
        )

    # With one table per bigram the model is interpolated Kneser-Ney, which sampling should improve.
    prior = PitmanYor()
    bigram_counts = count_bigrams(True)
    context_counts = Counter(context for context, _ in bigram_counts.elements())
    table_counts, parent_counts = (Counter(words) for words in zip(*bigram_counts))
    base_mass = (prior.parent_strength + prior.parent_discount * len(parent_counts)) / (
        len(parent_counts) + 1
    )
    kneser_ney_score = 0.0
    for (u, w), n in count_bigrams(False).items():
        p = max(parent_counts[w] - prior.parent_discount, 0) + base_mass
        p /= prior.parent_strength + len(bigram_counts)
        p = (
            max(bigram_counts[u, w] - prior.discount, 0)
            + (prior.strength + prior.discount * table_counts[u]) * p
        )
        kneser_ney_score += n * math.log10(p / (prior.strength + context_counts[u]))
    score, base_score = (
        result.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert base_score < score and kneser_ney_score < score < 0.97 * kneser_ney_score
