"""Benchmark contamination detection using winnowing (Schleimer et al., 2003).

The minimum of every ``w`` consecutive ``k``-gram hashes is a fingerprint. Two texts that share
``w + k - 1`` consecutive words therefore share a fingerprint, so only the few documents that match
one need an exact word comparison. Uses only built-in Spark expressions.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from tabgauge.llm.documents import (
    KEY,
    join_findings,
    null_as_empty_array,
    text,
    with_key,
    exclude_documents,
)
from tabgauge.llm.scratch import checkpoint_table
from tabgauge.operators.reshape import alias_columns
from tabgauge.scale.joins import join_lookup

WINDOW_WORDS = 10
NGRAM_WORDS = 6
CHUNK_WORDS = 256
# A word is a run of ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = NGRAM_WORDS,
) -> DataFrame:
    """Annotate each document with the word spans that match a benchmark window.

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter.
    A-Z are lowercased, and ASCII punctuation and whitespace act only as delimiters. Null and empty
    texts have no words, so they never match. Items may have duplicate ids or texts; those with a
    null id still match but are omitted from ``item_ids``.

    Args:
        docs: Training documents.
        benchmark: Test items, with columns ``item_id`` and ``text``.
        window_words: Window size. Every shared passage of at least this many words is detected.
        gram_words: Words per hashed n-gram. Smaller values give sparser fingerprints but more
            false positives to verify; the result is the same.

    Returns:
        The documents with ``n_words``, ``hit_spans`` (maximal ranges of matched words, zero-based,
        end-exclusive), ``item_ids`` (sorted) and ``contaminated``.
    """
    findings = _find_contaminated_spans(docs, benchmark, window_words, gram_words)
    with_counts = docs.withColumn(
        "n_words", regexp_count(text(), lit(WORD_PATTERN)).cast("long")
    )
    return join_findings(with_counts, findings).withColumns(
        {
            "contaminated": col("hit_spans").isNotNull(),
            "hit_spans": null_as_empty_array("hit_spans"),
            "item_ids": null_as_empty_array("item_ids"),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = NGRAM_WORDS,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` would flag, leaving other rows unchanged."""
    return exclude_documents(
        docs, _find_contaminated_spans(docs, benchmark, window_words, gram_words)
    )


def _find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return ``hit_spans`` and ``item_ids`` for each contaminated document, keyed by ``KEY``."""
    if min(window_words, gram_words) < 1:
        raise ValueError("window_words and gram_words must be positive")
    windows = checkpoint_table(_benchmark_windows(benchmark, window_words))
    lengths = sorted(
        row[0] for row in windows.select(size("words")).distinct().collect()
    )
    lengths = lengths or [window_words]
    # All windows that contain a full n-gram share one winnowing width, sized for the shortest.
    widths = {min(n, gram_words): max(1, n - gram_words + 1) for n in reversed(lengths)}

    texts = with_key(docs).select(*KEY, text().alias("text"))
    hits = _fingerprint_hits(
        texts, _window_fingerprints(windows, widths, gram_words), widths
    )
    matches = join_lookup(
        _expand_hits_to_windows(texts.join(hits, KEY)), windows, ["words"]
    )
    span = struct("start", (col("start") + size("words")).alias("end"))
    findings = matches.groupBy(*KEY).agg(
        sort_array(collect_set(span)).alias("hit_spans"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    return _merge_spans(findings)


def _tokenize(value: Column) -> Column:
    return regexp_extract_all(value, lit(WORD_PATTERN), 0)


def _tokenize_lowercase(value: Column) -> Column:
    return _tokenize(translate(value, string.ascii_uppercase, string.ascii_lowercase))


def _window_starts(array: Column | str, width: Column | int) -> Column:
    """Return the zero-based start index of every sliding window of ``width`` array elements."""
    last_start = size(array) - width
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(
        F.array().cast("array<int>")
    )


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct window as a ``words`` array, with the ``item_ids`` that contain it."""
    items = benchmark.select("item_id", _tokenize_lowercase(text()).alias("all_words"))
    length = greatest(least(size("all_words"), lit(window_words)), lit(1))
    windows = transform(
        _window_starts("all_words", length),
        lambda start: F.slice("all_words", start + 1, length),
    )
    exploded = items.select("item_id", explode(windows).alias("words"))
    return exploded.groupBy("words").agg(collect_set("item_id").alias("item_ids"))


def _word_hashes(words: Column | str) -> Column:
    # Lowercasing all letters is much cheaper than just A-Z, and can only add candidates to verify.
    return transform(words, lambda word: xxhash64(lower(word)))


def _ngram_hash(k: int, start: Column | int) -> Column:
    """Hash ``k`` consecutive elements of the ``hashes`` column, beginning at ``start``."""
    return xxhash64(*(get("hashes", start + j) for j in range(k)))


def _least(values: list[Column]) -> Column:
    return least(*values) if values[1:] else values[0]


def _window_fingerprints(
    windows: DataFrame, widths: dict[int, int], gram_words: int
) -> DataFrame:
    """Group windows by their first fingerprint and collect the distinct window lengths."""
    hashed = windows.select(
        size("words").alias("length"), _word_hashes("words").alias("hashes")
    )
    ngram_size = least("length", lit(gram_words))
    fingerprint = coalesce(
        *(
            when(ngram_size == k, _least([_ngram_hash(k, j) for j in range(w)]))
            for k, w in widths.items()
        )
    )
    grouped = hashed.groupBy(fingerprint.alias("fingerprint"))
    return checkpoint_table(grouped.agg(collect_set("length").alias("lengths")))


def _fingerprint_hits(
    texts: DataFrame, benchmark_fingerprints: DataFrame, widths: dict[int, int]
) -> DataFrame:
    """Collect candidate ``hits`` per document: first and last start index, and window length."""
    return (
        join_lookup(_winnow(texts, widths), benchmark_fingerprints, ["fingerprint"])
        .select(*KEY, "first", "last", explode("lengths").alias("length"))
        .groupBy(*KEY)
        .agg(collect_set(struct("first", "last", "length")).alias("hits"))
    )


def _winnow(texts: DataFrame, widths: dict[int, int]) -> DataFrame:
    """Compute fingerprints for each n-gram size and width, with the window starts they may cover.

    A hash is emitted when it becomes the rightmost minimum, and covers at most ``w`` starts. Words
    are exploded into rows because Spark generates code for row expressions but interprets
    higher-order array functions. Each row carries only a small chunk of its document.
    """
    i = col("i")
    overlap = max(k + w for k, w in widths.items())
    chunks = transform(
        sequence(lit(0), size("hashes"), lit(CHUNK_WORDS)),
        lambda start: F.slice("hashes", start + 1, CHUNK_WORDS + overlap),
    )
    ngrams = {
        f"gram_{k}_{j}": _ngram_hash(k, i + (j - 1))
        for k in widths
        for j in range(widths[k] + 1)
    }

    def select_fingerprint(k: int, w: int) -> Column:
        evicted_hash, *window = (col(f"gram_{k}_{j}") for j in range(w + 1))
        min_hash = _least(window)
        is_new_min = (i == 0) | (window[-1] == min_hash) | (evicted_hash < min_hash)
        last_start = col("first") + (w - 1)
        return struct(
            when(is_new_min, min_hash).alias("fingerprint"), last_start.alias("last")
        )

    return (
        texts.select(*KEY, _word_hashes(_tokenize(col("text"))).alias("hashes"))
        .select(*KEY, posexplode(chunks).alias("stretch", "hashes"))
        .select("*", posexplode(F.slice("hashes", 1, CHUNK_WORDS)).alias("i", "word"))
        .select(
            *KEY,
            i,
            (col("stretch") * CHUNK_WORDS + i).alias("first"),
            *alias_columns(ngrams),
        )
        .select(
            *KEY,
            "first",
            inline(F.array(*(select_fingerprint(k, w) for k, w in widths.items()))),
        )
        .filter(col("fingerprint").isNotNull())
    )


def _expand_hits_to_windows(candidate_docs: DataFrame) -> DataFrame:
    """Expand each hit into the windows that could have produced it, as ``start`` and ``words``."""

    def expand_hit(hit: Column) -> Column:
        return transform(
            sequence(hit["first"], hit["last"]),
            lambda start: struct(
                start.alias("start"),
                F.slice("all_words", start + 1, hit["length"]).alias("words"),
            ),
        )

    tokenized = candidate_docs.select(
        *KEY, "hits", _tokenize_lowercase(col("text")).alias("all_words")
    )
    # Referencing all_words twice stops the optimizer from re-tokenizing the text for every hit.
    in_bounds_hits = F.filter(
        "hits", lambda hit: hit["first"] + hit["length"] <= size("all_words")
    )
    return tokenized.select(
        *KEY, inline(flatten(transform(in_bounds_hits, expand_hit)))
    )


def _merge_spans(findings: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``hit_spans`` into maximal spans."""
    covered_positions = flatten(
        transform("hit_spans", lambda s: sequence(s.start, s.end - 1))
    )
    positions = col("hit")
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    spans = zip_with(
        starts, ends, lambda a, b: struct(a.alias("start"), (b + 1).alias("end"))
    )
    with_positions = findings.withColumn(
        "hit", sort_array(array_distinct(covered_positions))
    )
    return with_positions.select(*KEY, spans.alias("hit_spans"), "item_ids")
