"""Synthetic test documents: random syllables mixed with stop words to resemble prose."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCS_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va wé zö".split()
STOP_WORDS = "the of and to in is that for with".split()

# Null IDs and texts, blank texts, a duplicate row, and a duplicate ID with different texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (None, None),
    (None, "no id"),
    (9004, "Said twice"),
    (9004, "Said twice"),
    (9005, "one İd"),
    (9005, "two texts 🌸"),
]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(STOP_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
        )
        for _ in range(n_words)
    )


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal or output columns."""
    default_names = (
        "_document",
        "_version",
        "start",
        "end",
        "count",
        "bucket",
        "words",
        "a.b",
    )
    return docs.withColumns(dict.fromkeys((*default_names, *names), lit("in the way")))
