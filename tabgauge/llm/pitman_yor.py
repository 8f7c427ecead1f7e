"""Score documents with a hierarchical Pitman-Yor bigram language model (Teh, 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
words that follow it. Each of its tables contributes a customer to a shared parent restaurant,
whose own tables draw from a uniform distribution over the vocabulary plus one unknown word.

Table counts are sampled by blocked Gibbs sweeps. Given one auxiliary Gamma variable per restaurant
and the parent's weight for each word, bigrams are conditionally independent, so each shard is
resampled locally. Only per-word table counts are shuffled between sweeps: bigrams and models stay
partitioned by shard, and the vocabulary by word. Neither the vocabulary nor the bigrams are
pruned, collected or broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from tabgauge.functions.columns import total
from tabgauge.llm.batches import iter_arrow_rows
from tabgauge.llm.documents import KEY, text, with_key
from tabgauge.llm.scratch import checkpoint_table
from tabgauge.llm.seating import sample_gamma, mix_random_keys, sample_table_counts
from tabgauge.llm.word_pairs import (
    BOUNDARY_ID,
    SHARD_BYTES,
    Sharding,
    blocks,
    count_block,
    merge_counts,
    pack,
    plan_sharding,
    unpack,
)
from tabgauge.operators.reshape import alias_columns, union_all
from tabgauge.scale.joins import join_lookup

BASE_SMOOTHING = 0.5
BYTES_PER_TOKEN = 4
# Documents are scored in this many rounds, each releasing its shuffle data before the next.
SCORING_ROUNDS = 3
SCORE_MERGE_BATCH_SIZE = 256

_CONTEXT, _PARENT, _DISH, _PARENT_RATE, _PARENT_DISH = range(5)
# Per-word sampler state: the table count of its restaurant, and its customer and table counts in
# the parent. Each is a vocabulary column, suffixed with the sweep number.
_SEATING_COLUMNS = ("tables", "parent_customers", "parent_tables")
# Metrics summed over a document's tokens. "copies" counts end tokens, one per duplicate row.
_SUM_COLUMNS = ("n_tokens", "copies", "n_known", "base_score", "score")


@dataclass(frozen=True)
class PitmanYor:
    """Prior hyperparameters for both levels of the model, and Gibbs sampler settings."""

    discount: float = 0.8
    strength: float = 10.0
    parent_discount: float = 0.6
    parent_strength: float = 10.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("Discounts must lie strictly between 0 and 1")
        if (
            min(self.strength, self.parent_strength, self.samples) <= 0
            or self.burn_in < 0
        ):
            raise ValueError(
                "Strengths and samples must be positive, and burn_in not negative"
            )

    @property
    def kept_sweeps(self) -> range:
        return range(self.burn_in + 1, self.burn_in + self.samples + 1)


def score_documents(
    docs: DataFrame,
    is_train: Column,
    prior: PitmanYor = PitmanYor(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Fit the model on the documents where ``is_train`` is true, then score all documents.

    A-Z are lower-cased, text is split on ASCII whitespace, and an end token is appended. A null or
    empty text yields only the end token. Duplicate rows all count in training. Without any
    training rows, every token maps to the unknown word and has probability one.

    Args:
        docs: Input documents.
        is_train: Predicate selecting the training rows; null is treated as false.
        prior: Model hyperparameters and sampler settings.
        shard_bytes: Bytes of text per shard. Bounds task memory without affecting the result.

    Returns:
        One row per input row, with only these columns: ``doc_id``; ``held_out``; ``n_tokens``;
        ``n_known``, the number of those tokens seen in training; ``train_tokens``; ``base_score``,
        the log10 probability under an add-half unigram baseline; ``score``, the log10
        probability with each token's prediction averaged over the samples; and ``perplexity``.
    """
    flagged_docs = docs.select(
        "doc_id", "text", coalesce(is_train, lit(False)).alias("train")
    )
    texts = with_key(flagged_docs).withColumn("text", text())
    sharding = plan_sharding(texts, shard_bytes)
    shards = checkpoint_table(
        _count_pairs(texts.select("text", "train"), sharding), keep_layout=True
    )
    models, chain = _fit(shards, prior)

    # A very frequent bigram skews its shard, so salt that shard's tokens across several tasks.
    n_salts = ceil(col("n_tokens") / max(shard_bytes // BYTES_PER_TOKEN, 1))
    skewed_shards = checkpoint_table(
        shards.select("shard", n_salts.alias("salts")).where("salts > 1")
    )
    models = _replicate_skewed_shards(models, skewed_shards, sharding)

    scoring_round = pmod(xxhash64(KEY[0]), SCORING_ROUNDS)
    scores = union_all(
        checkpoint_table(
            _score_texts(
                texts.where(scoring_round == round_id),
                models,
                skewed_shards,
                chain,
                sharding,
            )
        )
        for round_id in range(SCORING_ROUNDS)
    )
    scored_docs = texts.select("doc_id", "train", *KEY).join(scores, KEY)
    return scored_docs.select(
        "doc_id",
        (~col("train")).alias("held_out"),
        col("n_tokens").cast("long"),
        col("n_known").cast("long"),
        lit(chain.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


@dataclass
class _Chain:
    """Gibbs sampler that tracks the parent's total customer and table counts after each sweep."""

    prior: PitmanYor
    n_words: int
    n_tokens: int
    parent_totals: list[tuple[int, int]] = field(default_factory=list)

    @property
    def word_columns(self) -> list[str]:
        """Names of the per-word columns required for prediction."""
        return [
            "count",
            *(
                name
                for sweep in self.prior.kept_sweeps
                for name in _sweep_columns(sweep)
            ),
        ]

    def parent_weights(
        self, words: pd.DataFrame, sweep: int, drawn: bool
    ) -> np.ndarray:
        """Return each word's parent predictive probability, or a sample around it if ``drawn``."""
        prior, (customers, tables) = self.prior, self.parent_totals[sweep]
        word_mass = words[f"parent_customers_{sweep}"].to_numpy()
        word_mass = (
            word_mass
            - prior.parent_discount * words[f"parent_tables_{sweep}"].to_numpy()
        )
        if drawn:
            word_mass = sample_gamma(
                word_mass, mix_random_keys(prior.seed, sweep, _PARENT, words.index)
            )
        base_mass = (prior.parent_strength + prior.parent_discount * tables) / (
            self.n_words + 1
        )
        return (word_mass + base_mass) / (prior.parent_strength + customers)

    def reseat(self, pairs: np.ndarray, words: pd.DataFrame, sweep: int) -> np.ndarray:
        """Sample table counts for (context, word, count) bigrams, given the previous sweep."""
        prior, (context, word, customers) = self.prior, pairs
        (context_idx, context_ids), (word_idx, word_ids) = pd.factorize(
            context
        ), pd.factorize(word)
        shape = (
            prior.strength / prior.discount
            + words.loc[context_ids, f"tables_{sweep - 1}"]
        )
        aux_gamma = sample_gamma(
            shape.to_numpy(), mix_random_keys(prior.seed, sweep, _CONTEXT, context_ids)
        )
        weights = self.parent_weights(words.loc[word_ids], sweep - 1, drawn=True)
        rate = prior.discount * aux_gamma[context_idx] * weights[word_idx]
        keys = mix_random_keys(prior.seed, sweep, _DISH, context, word)
        return sample_table_counts(customers, rate, prior.discount, keys)

    def reseat_parent(
        self, word: np.ndarray, customers: np.ndarray, sweep: int
    ) -> np.ndarray:
        """Sample the parent's table count per word, given its total from the previous sweep."""
        prior = self.prior
        discount = self.prior.parent_discount
        shape = np.array(
            [prior.parent_strength / discount + self.parent_totals[sweep - 1][1]]
        )
        aux_gamma = sample_gamma(
            shape, mix_random_keys(prior.seed, sweep, _PARENT_RATE)
        )
        rate = np.repeat(discount * aux_gamma / (self.n_words + 1), len(word))
        keys = mix_random_keys(prior.seed, sweep, _PARENT_DISH, word)
        return sample_table_counts(customers, rate, discount, keys)


def _fit(shards: DataFrame, prior: PitmanYor) -> tuple[DataFrame, _Chain]:
    """Run the Gibbs sampler and return the samples (one row per shard) and the chain."""
    pairs = shards.select("shard", "pairs")
    word_stats = _shard_word_stats(shards)
    aggregations = (
        F.sum(name).alias(name) for name in ("count", "followers", "leaders")
    )
    train_words = word_stats.groupBy("word").agg(*aggregations).where("count > 0")
    vocabulary = checkpoint_table(train_words, keep_layout=True)
    n_words, n_tokens, n_pairs = vocabulary.agg(
        F.count("*"), total("count"), total("leaders")
    ).first()
    chain = _Chain(prior, n_words, n_tokens, [(n_pairs, n_words)])

    # Initialise each restaurant with one table per word. A singleton word can never have more.
    initial_state = dict(
        zip(_sweep_columns(0), (col("followers"), col("leaders"), lit(1).cast("long")))
    )
    repeated_words = _checkpoint_by_word(vocabulary.where("count > 1"))
    states = [repeated_words.select("word", *alias_columns(initial_state))]
    n_singletons = n_words - repeated_words.count()
    words_to_resample = _checkpoint_by_word(
        word_stats.where("repeats > 0").select("shard", "word")
    )
    for sweep in range(1, prior.kept_sweeps.stop):
        shard_words = words_to_resample.join(states[-1], "word")
        state = _checkpoint_by_word(
            _run_sweep(chain, sweep, repeated_words, pairs, shard_words)
        )
        states = [*states, state] if sweep > prior.burn_in else [state]
        customers, tables = state.agg(*map(total, _sweep_columns(sweep)[1:])).first()
        chain.parent_totals.append((customers + n_singletons, tables + n_singletons))

    words = vocabulary.select("word", "count")
    for state in states:
        words = words.join(state, "word", "left").fillna(1, state.drop("word").columns)
    shard_words = word_stats.select("shard", "word").join(words, "word")
    return (
        checkpoint_table(_gather_samples(chain, pairs, shard_words), keep_layout=True),
        chain,
    )


def _checkpoint_by_word(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that joins on ``word`` neither shuffle nor sort it."""
    return checkpoint_table(
        df.repartition("word").sortWithinPartitions("word"), keep_layout=True
    )


def _aggregate_per_shard(df: DataFrame, struct_agg: Column) -> DataFrame:
    """Aggregate by shard and flatten the struct. Keeps partitioning, unlike ``applyInArrow``."""
    return (
        df.groupBy("shard").agg(struct_agg.alias("fields")).select("shard", "fields.*")
    )


def _sweep_columns(sweep: int) -> list[str]:
    return [f"{name}_{sweep}" for name in _SEATING_COLUMNS]


def _count_pairs(texts: DataFrame, sharding: Sharding) -> DataFrame:
    """Compute each shard's bigram counts (``pairs``), word stats (``census``) and token count."""

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            partial_counts = dict(count_block(block, sharding))
            yield pa.record_batch(
                {"shard": list(partial_counts), "parcel": list(partial_counts.values())}
            )

    def count_shard(partial_counts: pa.Array) -> dict:
        ids, context, word, train_count, total_count = merge_counts(partial_counts)

        def sum_by(indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
            return np.bincount(indices, weights, len(ids))

        repeats = sum_by(context, train_count > 1) + sum_by(word, train_count > 1)
        word_stats = pack(
            ids,
            sum_by(word, train_count),
            sum_by(context, train_count > 0),
            sum_by(word, train_count > 0),
            repeats,
        )
        # Most bigrams occur only once, in training. Omit them, as a missing training bigram is
        # assumed to have a count of one.
        should_store = (train_count > 0) & (total_count > 1)
        pairs = pack(
            ids[context[should_store]],
            ids[word[should_store]],
            train_count[should_store],
        )
        return {
            "pairs": pairs,
            "census": word_stats,
            "n_tokens": int(total_count.sum()),
        }

    partial_counts = texts.mapInArrow(count_blocks, "shard long, parcel binary")
    count_udf = arrow_udf(count_shard, "pairs binary, census binary, n_tokens long")
    return _aggregate_per_shard(partial_counts, count_udf("parcel"))


def _shard_word_stats(shards: DataFrame) -> DataFrame:
    """Return occurrence, distinct neighbour and repeated bigram counts per shard and word."""
    names = ["shard", "word", "count", "followers", "leaders", "repeats"]

    def unpack_word_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, packed_stats in zip(batch["shard"], batch["census"]):
                columns = unpack(packed_stats.as_py())
                yield pa.record_batch(
                    [np.full(len(columns[0]), shard.as_py()), *columns], names
                )

    schema = ", ".join(f"{name} long" for name in names)
    return shards.select("shard", "census").mapInArrow(unpack_word_stats, schema)


def _run_sweep(
    chain: _Chain,
    sweep: int,
    repeated_words: DataFrame,
    pairs: DataFrame,
    shard_words: DataFrame,
) -> DataFrame:
    """Resample table counts for each context, then the parent, from the state in ``shard_words``.

    Returns this sweep's state columns for ``repeated_words``.
    """

    def resample_shard(shard: pa.Table, words: pa.Table) -> pa.Table:
        bigrams = unpack(shard["pairs"][0].as_py())
        bigrams, words = bigrams[:, bigrams[2] > 1], words.to_pandas().set_index("word")
        extra_tables = chain.reseat(bigrams, words, sweep) - 1
        sums = (
            np.bincount(words.index.get_indexer(ids), extra_tables, len(words))
            for ids in bigrams[:2]
        )
        columns = [
            words.index.to_numpy(),
            *(column.astype(np.int64) for column in sums),
        ]
        return pa.table(columns, ["word", "as_context", "as_dish"])

    def resample_parent(word: pa.Array, customers: pa.Array) -> pa.Array:
        return pa.array(
            chain.reseat_parent(word.to_numpy(), customers.to_numpy(), sweep)
        )

    extra_tables = _cogroup(pairs, shard_words, "shard").applyInArrow(
        resample_shard, "word long, as_context long, as_dish long"
    )
    tables_col, customers_col, parent_tables_col = _sweep_columns(sweep)
    extra_per_word = (
        extra_tables.where("as_context + as_dish > 0")
        .groupBy("word")
        .agg(*(F.sum(name).alias(name) for name in ("as_context", "as_dish")))
    )
    state = repeated_words.join(extra_per_word, "word", "left").select(
        "word",
        (col("followers") + zeroifnull("as_context")).alias(tables_col),
        (col("leaders") + zeroifnull("as_dish")).alias(customers_col),
    )
    return state.withColumn(
        parent_tables_col, arrow_udf(resample_parent, "long")("word", customers_col)
    )


def _gather_samples(
    chain: _Chain, pairs: DataFrame, shard_words: DataFrame
) -> DataFrame:
    """Build each shard's model: per-sample ``words`` state and ``pairs`` with summed table counts.

    Per-bigram table counts are not stored during fitting, so they are recomputed by sampling with
    the same random keys.
    """
    names = shard_words.drop("shard").columns

    def build_shard_model(packed_pairs: pa.Array, *columns: pa.Array) -> dict:
        bigrams = unpack(packed_pairs.drop_null()[0].as_py())
        words = pa.table(columns, names).drop_null().to_pandas().set_index("word")
        tables = np.full(bigrams.shape[1], chain.prior.samples)
        is_repeated = bigrams[2] > 1
        tables[is_repeated] = sum(
            chain.reseat(bigrams[:, is_repeated], words, sweep)
            for sweep in chain.prior.kept_sweeps
        )
        return {
            "pairs": pack(*bigrams, tables),
            "words": pack(words.index, *(words[name] for name in chain.word_columns)),
        }

    # Each shard has one row of bigrams plus one row per word. Only the word rows are shuffled.
    combined = pairs.unionByName(
        shard_words.repartition("shard"), allowMissingColumns=True
    )
    build_model_udf = arrow_udf(build_shard_model, "pairs binary, words binary")
    return _aggregate_per_shard(combined, build_model_udf("pairs", *names))


class _Predictor:
    """Compute predictive probabilities for one shard's bigrams, averaged over the samples."""

    def __init__(self, chain: _Chain, pairs: np.ndarray, words: np.ndarray) -> None:
        self.prior = prior = chain.prior
        self.ids = pd.Index(words[0])
        # The last row represents all out-of-vocabulary words.
        word_stats = pd.DataFrame(
            np.pad(words[1:].T, [(0, 1), (0, 0)]), columns=chain.word_columns
        )
        self.count = word_stats["count"].to_numpy()
        self.base_total = chain.n_tokens + BASE_SMOOTHING * (chain.n_words + 1)
        tables = word_stats[
            [f"tables_{sweep}" for sweep in prior.kept_sweeps]
        ].to_numpy()
        self.new_table = np.ascontiguousarray(prior.strength + prior.discount * tables)
        self.parent = np.column_stack(
            [
                chain.parent_weights(word_stats, sweep, drawn=False)
                for sweep in prior.kept_sweeps
            ]
        )
        self.pair_codes = pd.Index(self._locate(pairs[:2])[2])
        self.own = np.append(pairs[2] - prior.discount * pairs[3] / prior.samples, 0)

    def terms(self, tokens: np.ndarray, is_train: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the in-vocabulary flag, baseline score and model score of each (context, word)."""
        context, word, codes = self._locate(tokens)
        pair_idx = self.pair_codes.get_indexer(codes)
        discounted_count = np.where(
            (pair_idx < 0) & is_train, 1 - self.prior.discount, self.own[pair_idx]
        )
        backoff_mass = (
            np.vecdot(self.new_table[context], self.parent[word]) / self.prior.samples
        )
        probability = (discounted_count + backoff_mass) / (
            self.prior.strength + self.count[context]
        )
        count = self.count[word]
        return (
            count > 0,
            np.log10((count + BASE_SMOOTHING) / self.base_total),
            np.log10(probability),
        )

    def _locate(self, pairs: np.ndarray) -> tuple[np.ndarray, ...]:
        context, word = (
            self.ids.get_indexer(word_ids) % len(self.count) for word_ids in pairs
        )
        return context, word, context * len(self.count) + word


def _cogroup(left: DataFrame, right: DataFrame, *key: str) -> PandasCogroupedOps:
    # Both sides share lineage, so re-alias their columns to avoid ambiguous references.
    left, right = (side.toDF(*side.columns).groupBy(*key) for side in (left, right))
    return left.cogroup(right)


def _salted_shard(salt: Column, sharding: Sharding) -> Column:
    """Return the id of a salted shard replica. Salt 0 maps to the original shard."""
    return col("shard") + salt * sharding.n_shards


def _replicate_skewed_shards(
    models: DataFrame, skewed_shards: DataFrame, sharding: Sharding
) -> DataFrame:
    """Replicate each skewed shard's model once per extra salt. Only the replicas are shuffled."""
    salt = explode(sequence(lit(1), col("salts") - 1))
    replicas = join_lookup(models, skewed_shards, ["shard"]).withColumn("salt", salt)
    replicas = replicas.withColumn("shard", _salted_shard(col("salt"), sharding))
    models = models.unionByName(replicas.select(models.columns).repartition("shard"))
    return checkpoint_table(models.sortWithinPartitions("shard"), keep_layout=True)


def _score_texts(
    texts: DataFrame,
    models: DataFrame,
    skewed_shards: DataFrame,
    chain: _Chain,
    sharding: Sharding,
) -> DataFrame:
    """Shuffle each block's tokens to their shard's model and sum the scores by ``KEY``."""

    def partition_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in enumerate(blocks(batches)):
            ids, word, lengths = sharding.tokenize(block["text"])
            token_to_doc = np.repeat(np.arange(len(block), dtype=np.int32), lengths)
            doc_columns = np.array([block[name] for name in (*KEY, "train")], np.int64)
            rows = []
            for shard, (*bigrams, doc_idx) in sharding.parcels(
                ids[np.roll(word, 1)], ids[word], token_to_doc
            ):
                doc_starts = np.flatnonzero(np.diff(doc_idx, prepend=-1))
                doc_metadata = pack(
                    *doc_columns[:, doc_idx[doc_starts]],
                    np.diff(doc_starts, append=len(doc_idx)),
                )
                rows.append((shard, block_id, pack(*bigrams), doc_metadata))
            yield pa.record_batch(
                list(zip(*rows)), ["shard", "block", "tokens", "senders"]
            )

    def score_tokens(shard: pa.Table, token_batches: pa.Table) -> pa.Table:
        predictor = _Predictor(
            chain, *(unpack(shard[c][0].as_py()) for c in ("pairs", "words"))
        )
        partial_scores = []
        for token_batch in zip(token_batches["tokens"], token_batches["senders"]):
            tokens, (*_, train_flags, lengths) = (
                unpack(packed.as_py()) for packed in token_batch
            )
            terms = tokens[1] == BOUNDARY_ID, *predictor.terms(
                tokens, np.repeat(train_flags > 0, lengths)
            )
            sums = (
                np.add.reduceat(term, np.cumsum(lengths) - lengths) for term in terms
            )
            partial_scores.append(np.array([lengths, *sums], np.float64).tobytes())
        batch_metadata = token_batches.select(["origin", "block", "senders"])
        return batch_metadata.append_column(
            "sums", pa.array(partial_scores, pa.binary())
        )

    schema = "shard long, block long, tokens binary, senders binary"
    token_batches = texts.mapInArrow(partition_tokens, schema)
    # Salt by source partition rather than block, so that tokens are routed deterministically even
    # if a retried task reads its rows in a different order.
    token_batches = token_batches.withColumn("origin", spark_partition_id())
    salt = col("origin") % coalesce("salts", lit(1))
    token_batches = join_lookup(token_batches, skewed_shards, ["shard"], "left")
    token_batches = token_batches.withColumn("shard", _salted_shard(salt, sharding))
    partial_scores = _cogroup(models, token_batches, "shard").applyInArrow(
        score_tokens, "origin int, block long, senders binary, sums binary"
    )
    return _sum_partial_scores(partial_scores)


def _sum_partial_scores(partial_scores: DataFrame) -> DataFrame:
    """Co-locate each block's partial scores before unpacking them, then sum them by ``KEY``."""

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in iter_arrow_rows(batch.columns))
        for chunk in batched(rows, SCORE_MERGE_BATCH_SIZE):
            keys = np.hstack(
                [unpack(doc_metadata)[: len(KEY)] for doc_metadata, _ in chunk]
            )
            sums = np.hstack(
                [
                    np.frombuffer(packed).reshape(len(_SUM_COLUMNS), -1)
                    for _, packed in chunk
                ]
            )
            by_key = pa.table([*keys, *sums], [*KEY, *_SUM_COLUMNS]).group_by(
                KEY, use_threads=False
            )
            subtotals = by_key.aggregate([(name, "sum") for name in _SUM_COLUMNS])
            yield from subtotals.rename_columns([*KEY, *_SUM_COLUMNS]).to_batches()

    schema = ", ".join(
        [f"{name} long" for name in KEY] + [f"{name} double" for name in _SUM_COLUMNS]
    )
    by_block = partial_scores.repartition("origin").sortWithinPartitions(
        "origin", "block"
    )
    subtotals = by_block.select("senders", "sums").mapInArrow(pre_aggregate, schema)
    return subtotals.groupBy(*KEY).agg(
        *alias_columns({name: F.sum(name) / F.sum("copies") for name in _SUM_COLUMNS})
    )
