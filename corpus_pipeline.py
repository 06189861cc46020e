"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Every stage takes the Spark session, the output of the previous stage and the source table
directory. Each result is materialized to shared storage, so losing an executor requires
recomputing at most part of one stage.

All stages treat null text as empty, process long texts without truncation, pass extra columns
through unchanged, and return empty output for empty input. The three middle stages use ``doc_id``
as the key: they drop rows with a null id and, for duplicate ids, keep the row whose text sorts
last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.llm.corpus import read_table
from starledger.llm.exact_dedup import drop_exact_duplicates
from starledger.llm.jobs import plan_standard_mix, train_lexicon
from starledger.llm.mixing import apply_mix
from starledger.llm.piece_encoding import encode_documents, read_model
from starledger.llm.simhash import drop_near_duplicates
from starledger.llm.toxicity import drop_toxic
from starledger.storage.scratch import discard_materialized, materialize, scratch_scope


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents scoring 0.3 or higher with a lexicon trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, train_lexicon(spark, sf_dir), threshold=0.3)


def drop_exact_duplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def drop_near_duplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest id in each connected component."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target, emitting every document zero, one or two times."""
    return apply_mix(docs, plan_standard_mix(docs))


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the ``text`` column with ``token_ids``, ``n_tokens`` and ``lossless``."""
    return encode_documents(docs, read_model()).drop("text")


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("exact_dedup", drop_exact_duplicate_documents),
    ("simhash_near_dedup", drop_near_duplicate_documents),
    ("source_mixing", mixed),
    ("sentencepiece", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, keeping only the final result."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        with scratch_scope() as intermediates:
            docs = materialize(stage(spark, docs, sf_dir))
            intermediates.remove(docs)
        discard_materialized(*previous_outputs)
        previous_outputs = [docs]
    return docs
