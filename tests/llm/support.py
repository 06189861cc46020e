"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.frames import create_local_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their own output and intermediate columns.
CLASHING_COLUMNS = (
    "count row rank score kept keep_id fingerprint component_id node size copies target stratum "
    "spans start route host path rule verdict token_ids toxic shard block kind seq _salt"
).split()


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create one document per text, with sequential IDs starting at 0."""
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_local_table(spark, rows, DOCUMENT_SCHEMA)


def docs_with_edge_case_ids(spark: SparkSession) -> DataFrame:
    """Create rows that deduplicate to three documents: 1 and 2 are "b c", and 3 is all nulls."""
    rows = [
        (None, "b c", "en", "web", 3),
        (1, "a", "en", "web", 1),
        (1, "b c", "en", "web", 3),
        (2, "b c", "en", "web", 3),
        (2, "b c", "en", "web", 3),
        (3, None, None, None, None),
    ]
    return with_clashing_columns(create_local_table(spark, rows, DOCUMENT_SCHEMA))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def prose(seed: int, n_words: int) -> str:
    """Generate seeded random text in which word sequences are very unlikely to repeat."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("bcdfgmnpqr", k=5)) for _ in range(n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
