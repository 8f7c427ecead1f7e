"""Detect each file's licence from its own notice, or else from the nearest ancestor licence file.

Passages are matched to templates by the cosine similarity of their sparse TF-IDF vectors, using a
join on terms. Inheritance is resolved by joining each directory's ancestors to the directories
that contain a licence file. Only built-in Spark expressions are used.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    forall,
    get,
    greatest,
    inline,
    lit,
    log,
    log1p,
    lower,
    max_by,
    md5,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from tabgauge.llm.documents import text
from tabgauge.llm.license_templates import FALLBACK_LICENSE, TEMPLATES
from tabgauge.llm.scratch import checkpoint_table
from tabgauge.scale.joins import is_broadcastable, join_lookup

MIN_SIMILARITY = 0.4
LICENSE_FILE = (
    r"(?i)^(?:(?:un)?licen[cs]e|copying)(?:-[\w.-]+|\.(?:md|txt|rst|lesser))?$"
)
TERM = r"[\p{L}\p{N}]+(?:\.\d+)*"
VERSION_WORD = r"^(?:version|[\d.]+)$"
# The line break between two comment lines; removing it makes a comment block one passage.
_COMMENT = r"[ \t]*(?:#|//|/?\*|--|;)"
CONTINUED_COMMENT = rf"(?md)^({_COMMENT}.*)\n(?={_COMMENT})"
BLANK_LINE = r"\n[ \t\r]*\n"
BLANK_OR_EMPTY_COMMENT = r"\n[ \t\r#/*;-]*\n"
# Block comments and docstrings have no per-line prefix. An unclosed block runs to the end of file.
DELIMITED_BLOCK_PATTERNS = [
    rf"(?s){start}.*?(?:{end}|\z)"
    for start, end in (
        (r"/\*", r"\*/"),
        ('"""', '"""'),
        ("'''", "'''"),
        ("<!--", "-->"),
    )
]
SIMILARITY_DIGITS = 9

_FILE_COLUMNS = ["repo", "path", "content"]


def default_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates and an SPDX tag per licence, as ``license`` and ``text``."""
    rows = [
        {"license": name, "text": template_text}
        for name, template_texts in TEMPLATES.items()
        for template_text in (*template_texts, f"SPDX-License-Identifier: {name}")
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the licence of every file.

    Each file is matched as a whole and by every line, paragraph, comment block and docstring, at
    any position. A file named like LICENSE or COPYING applies to its directory and all
    subdirectories, unless a nearer one overrides it. A licence file that matches no template also
    stops inheritance, so the files it covers inherit no licence. The most similar template is
    selected, with ties broken by licence name.

    A null text has no notice. A file with a null repository or path neither inherits nor
    propagates a licence. Duplicate rows get the same result.

    Args:
        files: Rows with ``repo``, ``path`` (separated by slashes) and ``text``.
        templates: Rows with ``license`` and ``text``. Defaults to ``default_templates``.
        min_similarity: Minimum cosine similarity for a match.

    Returns:
        The files with ``license``, ``similarity``, ``license_path`` (the declaring file) and
        ``license_origin``: ``own``, ``inherited`` or ``none``.
    """
    if templates is None:
        templates = default_templates(files.sparkSession)
    index, unseen_idf = _template_index(templates)
    keyed_files = files.withColumns(
        {"_content": xxhash64("path", "text"), "_folder": _folder()}
    )
    passages = keyed_files.select(
        "repo",
        "path",
        col("_content").alias("content"),
        explode(_candidate_passages()).alias("passage"),
    )
    # Keep each licence file's empty passage, since even an unmatched file stops inheritance.
    is_marker = (col("passage") == "") & _is_license_file()
    passages = passages.filter(
        is_marker | _may_match(index, unseen_idf, min_similarity)
    )
    passages = checkpoint_table(passages.withColumn("id", unhex(md5("passage"))))
    # Deduplicate passages so that a header shared by many files is matched only once.
    unique_passages = passages.select("id", "passage").distinct()
    # Drop bare versions like "1.0" or "version 3", which resemble licence names but are ambiguous.
    unique_passages = unique_passages.filter(
        ~forall(_tokenize(), lambda word: word.rlike(VERSION_WORD))
    )
    matches = _best_matches(unique_passages, index, unseen_idf, min_similarity)
    passage_matches = join_lookup(
        passages.drop("passage"), checkpoint_table(matches), ["id"], "left"
    )
    file_matches = passage_matches.groupBy(*_FILE_COLUMNS).agg(
        F.min("match").alias("match")
    )
    file_matches = checkpoint_table(
        file_matches.filter(col("match").isNotNull() | _is_license_file())
    )

    inherited = _inherit_folder_licenses(
        keyed_files.select("repo", "_folder").dropna().distinct(), file_matches
    )
    notices = file_matches.groupBy(col("content").alias("_content")).agg(
        F.min("match").alias("_own")
    )
    joined = join_lookup(
        keyed_files.drop("_own", "_above"), notices.dropna(), ["_content"], "left"
    )
    joined = join_lookup(
        joined, checkpoint_table(inherited), ["repo", "_folder"], "left"
    )

    has_notice = col("_own").isNotNull()
    match = coalesce("_own", "_above.match")
    origin = (
        when(has_notice, "own").when(match.isNotNull(), "inherited").otherwise("none")
    )
    return joined.withColumns(
        {
            "license": match["license"],
            "similarity": -match["dissimilarity"],
            "license_path": when(has_notice, col("path")).otherwise(col("_above.path")),
            "license_origin": origin,
        }
    ).drop("_content", "_folder", "_own", "_above")


def _path_segments() -> Column:
    return F.filter(split("path", "/"), lambda segment: ~segment.isin("", "."))


def _folder() -> Column:
    """Return the path segments of a file's parent directory."""
    return F.slice(_path_segments(), 1, greatest(size(_path_segments()) - 1, lit(0)))


def _is_license_file() -> Column:
    return substring_index("path", "/", -1).rlike(LICENSE_FILE)


def _candidate_passages() -> Column:
    """Extract the distinct passages that may be a notice, always including the empty string."""
    passages = concat(
        array(lit(""), text()),
        split(text(), "\n"),
        split(text(), BLANK_LINE),
        split(text(), BLANK_OR_EMPTY_COMMENT),
        split(regexp_replace(text(), CONTINUED_COMMENT, "$1 "), "\n"),
        *(
            regexp_extract_all(text(), lit(pattern), 0)
            for pattern in DELIMITED_BLOCK_PATTERNS
        ),
    )
    return array_distinct(passages)


def _tokenize() -> Column:
    # Strip the SPDX prefix: all licences share it, so unknown ones would resemble known ones.
    normalised = replace(lower("passage"), lit("spdx-license-identifier"))
    return regexp_extract_all(normalised, lit(TERM), 0)


def _bigram(words: Column, i: Column) -> Column:
    """Return the bigram starting at position ``i``, or null for the last word."""
    return concat(get(words, i), lit(" "), get(words, i + 1))


def _term_frequencies(passages: DataFrame, key: list[str]) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each unigram and bigram in ``passage``."""
    words = col("words")
    bigrams = transform(words, lambda _, i: _bigram(words, i))
    terms = passages.select(*key, _tokenize().alias("words"))
    terms = terms.select(
        *key, explode(concat(words, array_compact(bigrams))).alias("term")
    )
    return terms.groupBy(*key, "term").agg((1 + log(count("*"))).alias("tf"))


def _template_index(templates: DataFrame) -> tuple[DataFrame, float]:
    """Return the TF-IDF index of the templates and the IDF for out-of-vocabulary terms.

    The index holds each template's terms with their ``idf`` and L2-normalised ``unit`` weight.
    IDF is computed over licences, so a match does not depend on the other scanned files.
    """
    templates = templates.select("license", text().alias("passage")).dropna().distinct()
    n_licenses = templates.select("license").distinct().count()
    unseen_idf = 1 + math.log(1 + n_licenses)
    terms = _term_frequencies(
        templates.withColumn("template", xxhash64("passage")), ["license", "template"]
    )
    doc_frequency = size(collect_set("license").over(Window.partitionBy("term")))
    weight = col("tf") * col("idf")
    norm = sqrt(F.sum(weight**2).over(Window.partitionBy("license", "template")))
    terms = terms.withColumn("idf", unseen_idf - log1p(doc_frequency))
    return (
        checkpoint_table(terms.withColumn("unit", weight / norm).drop("tf")),
        unseen_idf,
    )


def _may_match(index: DataFrame, unseen_idf: float, min_similarity: float) -> Column:
    """Build a pre-shuffle filter that rejects only passages unable to reach ``min_similarity``.

    By the Cauchy-Schwarz inequality, cosine similarity is at most the norm of the passage's
    in-vocabulary terms divided by the norm of all its terms. The numerator is computed exactly,
    and the denominator is replaced with a lower bound.
    """
    vocabulary = index.select("term", "idf").distinct()
    if not is_broadcastable(vocabulary):
        return lit(True)
    terms_by_idf = sorted(vocabulary.groupBy("idf").agg(collect_list("term")).collect())
    vocab_terms = [term for _, terms in terms_by_idf for term in terms]
    vocab_unigrams = [term for term in vocab_terms if " " not in term]
    vocab_bigrams = [term for term in vocab_terms if " " in term]
    min_similarity_sq = max(min_similarity - 10**-SIMILARITY_DIGITS, 0) ** 2

    def lookup_idf(term: Column) -> Column:
        cases = (when(term.isin(terms), idf) for idf, terms in terms_by_idf)
        return coalesce(*cases, lit(unseen_idf))

    def squared_norm(sorted_terms: Column) -> Column:
        def mark_run_end(term: Column, i: Column) -> Column:
            return when(~term.eqNullSafe(get(sorted_terms, i + 1)), i)

        def add_run(acc: Column, end: Column) -> Column:
            weight = (1 + log(end - acc["end"])) * lookup_idf(sorted_terms[end])
            return struct(end.alias("end"), (acc["total"] + weight**2).alias("total"))

        initial = struct(lit(-1).alias("end"), lit(0.0).alias("total"))
        return aggregate(
            array_compact(transform(sorted_terms, mark_run_end)), initial, add_run
        )["total"]

    def can_reach_threshold(words: Column, positions: Column) -> Column:
        known_words = transform(positions, lambda i: words[i])
        bigrams = transform(positions, lambda i: _bigram(words, i))
        bigrams = F.filter(bigrams, lambda bigram: bigram.isin(vocab_bigrams))
        known_norm_sq = transform(
            array(sort_array(concat(known_words, bigrams))), squared_norm
        )[0]
        # Each unknown word also starts an unknown bigram, unless it ends the passage.
        n_unknown = greatest(2 * size(array_except(words, known_words)) - 1, lit(0))
        return (
            known_norm_sq * (1 - min_similarity_sq)
            >= min_similarity_sq * unseen_idf**2 * n_unknown
        )

    def is_candidate(words: Column) -> Column:
        positions = array_compact(
            transform(words, lambda w, i: when(w.isin(vocab_unigrams), i))
        )
        return exists(
            array(positions),
            lambda indices: (size(indices) > 0) & can_reach_threshold(words, indices),
        )

    # Wrapping an expression in a one-element array evaluates it once, however often it is used.
    return exists(array(_tokenize()), is_candidate)


def _best_matches(
    passages: DataFrame, index: DataFrame, unseen_idf: float, min_similarity: float
) -> DataFrame:
    """Return the best ``match`` per matched passage ``id``. Better matches sort first."""
    weight = col("tf") * coalesce("idf", lit(unseen_idf))
    terms = checkpoint_table(_term_frequencies(passages, ["id"]))
    norms = (
        join_lookup(terms, index.select("term", "idf").distinct(), ["term"], "left")
        .groupBy("id")
        .agg(sqrt(F.sum(weight**2)).alias("norm"))
    )
    postings = index.groupBy("term", "idf").agg(
        collect_list(struct("license", "template", "unit")).alias("postings")
    )
    dot_products = (
        join_lookup(terms, postings, ["term"])
        .select("id", weight.alias("weight"), inline("postings"))
        .groupBy("id", "license", "template")
        .agg(
            F.sum(col("weight") * col("unit")).alias("product"),
            count("*").alias("n_terms"),
        )
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    similarity = F.round(col("product") / col("norm"), SIMILARITY_DIGITS)
    match = struct(
        (col("license") == FALLBACK_LICENSE).alias("is_fallback"),
        (-similarity).alias("dissimilarity"),
        "license",
    )
    candidates = dot_products.join(norms, "id").filter(similarity >= min_similarity)
    candidates = candidates.join(passages, "id").filter(
        (col("n_terms") > 1) | _is_license_mention()
    )
    return candidates.groupBy("id").agg(F.min(match).alias("match"))


def _is_license_mention() -> Column:
    """Check whether a ``passage`` sharing only one word with a template refers to the ``license``.

    True for "MIT" and "license: mit", but false for the German "Komm mit".
    """
    spellings = concat_ws(" ", "license", upper("license"))
    passage_tokens, name_tokens = (
        regexp_extract_all(c, lit(TERM), 0) for c in ("passage", spellings)
    )
    return arrays_overlap(passage_tokens, name_tokens) | col("passage").rlike(
        "(?i)licen[cs]e"
    )


def _inherit_folder_licenses(folders: DataFrame, own: DataFrame) -> DataFrame:
    """Return the nearest licence file's match and path as ``_above`` for each covered folder."""
    declaration = struct(col("match").isNull().alias("unknown"), "match", "path")
    folder_licenses = (
        own.filter(_is_license_file())
        .groupBy("repo", _folder().alias("ancestor"))
        .agg(F.min(declaration).alias("declaration"))
    )
    depths = explode(sequence(lit(0), size("_folder")))
    ancestors = folders.withColumn("depth", depths)
    ancestors = ancestors.withColumn("ancestor", F.slice("_folder", 1, col("depth")))
    ancestor_licenses = join_lookup(
        ancestors, checkpoint_table(folder_licenses), ["repo", "ancestor"]
    )
    return ancestor_licenses.groupBy("repo", "_folder").agg(
        max_by("declaration", "depth").alias("_above")
    )
