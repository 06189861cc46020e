"""Toxicity scoring and filtering with a weighted lexicon. Document text is never shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.corpus import coalesce_empty
from starledger.llm.lexicon import Lexicon, Matcher, normalize_text

THRESHOLD = 0.3
# Limit the lexicon size because it is serialized with every task.
MAX_LEXICON_CHARS = 4_000_000


def toxicity(text: Column | str, lexicon: Lexicon) -> Column:
    """Score the full text for toxicity, from 0 to 1. Null, empty and unmatched texts score 0."""
    if sum(map(len, [*lexicon.terms, *lexicon.exceptions])) > MAX_LEXICON_CHARS:
        raise ValueError(f"A lexicon may hold at most {MAX_LEXICON_CHARS} characters.")

    @F.arrow_udf("double")
    def lexicon_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(lexicon)
        for batch in batches:
            yield pa.array(
                [matcher.score(normalize_text(value.as_py())) for value in batch],
                pa.float64(),
            )

    return lexicon_score(coalesce_empty(text))


def score_toxicity(
    documents: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace ``score`` and a ``toxic`` flag that is true when ``score >= threshold``.

    Only ``text`` is read. Every row is scored, including duplicates and rows with nulls.
    """
    scored_df = documents.withColumn("score", toxicity("text", lexicon))
    return scored_df.withColumn("toxic", F.col("score") >= threshold)


def drop_toxic(
    documents: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` would flag, leaving all columns unchanged."""
    return documents.filter(toxicity("text", lexicon) < threshold)
