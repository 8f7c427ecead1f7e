"""Extract the main text of web pages with two-pass block classification (Pomikálek, 2011).

The first pass classifies each block independently: prose is long, with high stop word density and
low link density. These features cannot distinguish headings and one-line paragraphs from UI labels,
so the second pass classifies them from their nearest good or bad neighbours. Each page is processed
within its own row, so no shuffle is needed.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_prepend,
    array_repeat,
    col,
    exists,
    flatten,
    get,
    greatest,
    lit,
    lower,
    make_valid_utf8,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tabgauge.llm.batches import apply_text_udf
from tabgauge.llm.html_blocks import (
    ARTICLE,
    BLOCK_TYPE,
    FURNITURE,
    HEADING_TAGS,
    PAGE,
    split_blocks,
)
from tabgauge.llm.stop_words import STOP_WORDS

GOOD = "good"
BAD = "bad"
PLAUSIBLE = "plausible"
SHORT = "short"
PROSE_TAGS = [
    *HEADING_TAGS,
    "p",
    "li",
    "blockquote",
    "pre",
    "dd",
    "dt",
    "td",
    "th",
    "figcaption",
]


@dataclass(frozen=True)
class BlockRules:
    """First-pass classification thresholds. Lengths are in characters; densities are fractions."""

    max_link_density: float = 0.5
    short_length: int = 70
    long_length: int = 160
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    stop_words: Collection[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add the main ``text`` and its source ``blocks``, extracted from the ``html`` column.

    Character references are decoded, whitespace within a block is collapsed, and retained blocks
    are joined with a space. ``blocks`` holds each block's ``text``, first-pass ``label`` and final
    ``kept`` flag. Pages that are null, empty or have no main text yield an empty string.
    Rows are processed independently, so other columns and duplicate rows do not affect the result.
    """
    parsed_blocks = apply_text_udf(
        split_blocks, f"array<{BLOCK_TYPE}>", make_valid_utf8("html")
    )
    blocks = col("blocks")
    classified_df = pages.withColumn("blocks", parsed_blocks).withColumn(
        "blocks", _let(_label_blocks(blocks, rules), _classify_by_context)
    )
    main_text = array_join(F.filter(blocks, lambda block: block["kept"])["text"], " ")
    return classified_df.withColumn("text", main_text)


def _label_blocks(blocks: Column, rules: BlockRules) -> Column:
    """Add each block's ``label``. Non-article blocks are bad if an article holds the main text."""

    def add_label(block: Column) -> Column:
        label = when(_is_boilerplate(block), BAD).otherwise(
            _classify_block(block, rules)
        )
        return block.withField("label", label)

    return _let(transform(blocks, add_label), _validate_article_markup)


def _validate_article_markup(blocks: Column) -> Column:
    """Check article markup against the block labels, and adjust labels or zones accordingly.

    If one article is at least as long as all non-article prose, and no non-article block has a
    better label than the best article block, all non-article blocks are labelled bad. If every
    article is shorter and good blocks occur only outside them, the articles are treated as cards
    and reassigned to the page zone. Otherwise the blocks are unchanged.
    """

    def filter_blocks(zone: str, *labels: str) -> Column:
        return F.filter(
            blocks, lambda b: (b["zone"] == zone) & b["label"].isin(*labels)
        )

    def occurs_only_outside(*labels: str) -> Column:
        return (F.size(filter_blocks(PAGE, *labels)) > 0) & (
            F.size(filter_blocks(ARTICLE, *labels)) == 0
        )

    def reclassify_block(block: Column, flags: Column) -> Column:
        in_article = block["zone"] == ARTICLE
        return (
            when(flags["are_main"] & ~in_article, block.withField("label", lit(BAD)))
            .when(flags["are_cards"] & in_article, block.withField("zone", lit(PAGE)))
            .otherwise(block)
        )

    def classify_articles(is_long: Column) -> Column:
        has_best_label = ~occurs_only_outside(GOOD) & ~occurs_only_outside(
            GOOD, PLAUSIBLE
        )
        return struct(
            (array_contains(blocks["zone"], ARTICLE) & is_long & has_best_label).alias(
                "are_main"
            ),
            (~is_long & occurs_only_outside(GOOD)).alias("are_cards"),
        )

    page_chars = F.length(array_join(filter_blocks(PAGE, GOOD, PLAUSIBLE)["text"], ""))
    return _let(
        _let(
            _max_article_length(filter_blocks(ARTICLE, GOOD, PLAUSIBLE, SHORT))
            >= page_chars,
            classify_articles,
        ),
        lambda flags: transform(blocks, lambda block: reclassify_block(block, flags)),
    )


def _max_article_length(blocks: Column) -> Column:
    """Return the character count of the longest article in ``blocks``."""

    def build_accumulator(article: Column, length: Column, longest: Column) -> Column:
        longest = greatest(longest, length)
        return struct(
            article.alias("article"), length.alias("length"), longest.alias("longest")
        )

    def to_length_struct(block: Column) -> Column:
        return struct(
            block["article"].alias("article"), F.length(block["text"]).alias("length")
        )

    def accumulate(acc: Column, block: Column) -> Column:
        running_length = when(
            block["article"] == acc["article"], acc["length"]
        ).otherwise(0)
        return build_accumulator(
            block["article"], running_length + block["length"], acc["longest"]
        )

    by_article = sort_array(transform(blocks, to_length_struct))
    return aggregate(by_article, build_accumulator(lit(0), lit(0), lit(0)), accumulate)[
        "longest"
    ]


def _classify_block(block: Column, rules: BlockRules) -> Column:
    length = F.length(block["text"])
    has_content_markup = _is_prose(block) | (block["zone"] == ARTICLE)

    def get_stop_density(words: Column) -> Column:
        return F.size(
            F.filter(words, lambda w: w.isin(sorted(rules.stop_words)))
        ) / F.size(words)

    def label_by_density(density: Column) -> Column:
        return (
            when(
                (density >= rules.high_stop_density) & (length >= rules.long_length),
                GOOD,
            )
            .when((density >= rules.low_stop_density) | has_content_markup, PLAUSIBLE)
            .otherwise(BAD)
        )

    return (
        when(block["link_chars"] > rules.max_link_density * length, BAD)
        .when(length < rules.short_length, SHORT)
        .otherwise(
            _let(
                _let(split(lower(block["text"]), " "), get_stop_density),
                label_by_density,
            )
        )
    )


def _classify_by_context(blocks: Column) -> Column:
    """Classify blocks by context, returning each one's ``text``, ``label`` and ``kept`` flag.

    Neighbour lookup skips boilerplate, so an ad does not separate a short line from its article.
    """

    def is_context_block(block: Column) -> Column:
        return block["label"].isin(GOOD, BAD) & ~_is_boilerplate(block)

    def classify(block: Column, i: Column, ctx: Column) -> Column:
        neighbours = (
            get(ctx["voters"], ctx["n_before"][i] + offset) for offset in (-1, 0)
        )
        prev_good, next_good = (
            when(neighbour["label"] == GOOD, neighbour) for neighbour in neighbours
        )
        label = block["label"]
        kept_by_context = _is_kept_by_context(
            block, prev_good, next_good, ctx["has_good"]
        )
        is_kept = when(label.isin(GOOD, BAD), label == GOOD).otherwise(kept_by_context)
        return struct(
            block["text"].alias("text"), label.alias("label"), is_kept.alias("kept")
        )

    context_indexes = array_compact(
        transform(blocks, lambda block, i: when(is_context_block(block), i))
    )
    page_context = struct(
        F.filter(blocks, is_context_block).alias("voters"),
        _let(
            context_indexes, lambda indexes: _counts_before(indexes, F.size(blocks))
        ).alias("n_before"),
        exists(blocks, lambda block: block["label"] == GOOD).alias("has_good"),
    )
    return _let(
        page_context,
        lambda ctx: transform(blocks, lambda block, i: classify(block, i, ctx)),
    )


def _is_kept_by_context(
    block: Column, prev_good: Column, next_good: Column, page_has_good: Column
) -> Column:
    """Return whether to keep a short or plausible block. Pass bad or missing neighbours as null.

    A block between two good neighbours is always kept. With one good neighbour, it is kept if the
    two are related, such as prose in the same container or a heading and its text. With none, it
    must be marked up as article prose, or be a fallback candidate on a page with no good blocks.
    """
    label = block["label"]
    in_article = block["zone"] == ARTICLE
    is_prose = _is_prose(block)

    def is_related_to(neighbour: Column) -> Column:
        is_similar = is_prose | (label == PLAUSIBLE) & (
            block["tag"] == neighbour["tag"]
        )
        return neighbour.isNotNull() & (
            in_article | is_similar & (block["container"] == neighbour["container"])
        )

    return (
        prev_good.isNotNull() & next_good.isNotNull()
        | is_related_to(prev_good)
        | is_related_to(next_good)
        | next_good.isNotNull() & block["tag"].isin(HEADING_TAGS)
        | in_article & (is_prose | ~page_has_good)
        | ~page_has_good & ((label == PLAUSIBLE) | block["tag"].isin("p", "h1"))
    )


def _is_prose(block: Column) -> Column:
    return block["tag"].isin(PROSE_TAGS)


def _is_boilerplate(block: Column) -> Column:
    return block["zone"] == FURNITURE


def _counts_before(indexes: Column, size: Column) -> Column:
    """For each position below ``size``, count the smaller ``indexes`` (sorted ascending)."""
    ends = array_append(indexes, size - 1)
    gaps = zip_with(ends, array_prepend(indexes, -1), lambda end, start: end - start)
    return flatten(transform(gaps, lambda gap, count: array_repeat(count, gap)))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]
