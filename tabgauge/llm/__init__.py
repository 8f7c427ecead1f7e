"""Corpus preparation for language-model training: cleaning, deduplication, scoring, batching.

The operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, they return every input row with additional columns and follow these rules:

- Null text is treated as an empty string.
- Ids may be null or duplicated. Each row is a document, so a repeated row is an exact duplicate.
- Other columns pass through, unless overwritten by an added column of the same name.
"""

from tabgauge.scale.workers import register_pickle_by_value

register_pickle_by_value(__name__)
