"""Document normalization and word tokenization helpers shared by all corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII whitespace, matching exactly the characters that ``bytes.split`` splits on.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table_name}.parquet")


def coalesce_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    return F.regexp_count(coalesce_empty(text), F.lit(WORD_PATTERN)).cast("long")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space. Null is treated as an empty string."""
    return F.regexp_replace(coalesce_empty(text), WHITESPACE_PATTERN, " ")


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per id, for operators whose output references rows by id.

    Rows with a null id are dropped. For duplicate ids, the row with the greatest ``content_col``
    value is kept. Only ids are shuffled unless duplicates exist.
    """
    df = df.filter(F.col(id_col).isNotNull())
    if df.groupBy(id_col).count().filter(F.col("count") > 1).isEmpty():
        return df
    row = F.struct("*")
    ranked = df.select(
        id_col,
        row.alias("row"),
        F.struct(content_col, row.cast("string")).alias("rank"),
    )
    return (
        ranked.groupBy(id_col).agg(F.max_by("row", "rank").alias("row")).select("row.*")
    )


def get_document_texts(documents: DataFrame) -> DataFrame:
    """Return ``doc_id, text`` deduplicated by id, with null text replaced by an empty string."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return deduplicate_by_id(
        documents.select(doc_id, coalesce_empty("text").alias("text"))
    )
