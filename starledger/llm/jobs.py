"""Predefined corpus jobs that take a SparkSession and a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.corpus import read_table, normalize_whitespace, get_document_texts
from starledger.llm.exact_dedup import find_exact_duplicates
from starledger.llm.html_extraction import extract_main_text
from starledger.llm.lexicon import Lexicon
from starledger.llm.lexicon_learning import learn_lexicon
from starledger.llm.mixing import plan_mix
from starledger.llm.piece_encoding import encode_documents, read_model
from starledger.llm.search import quantize_embeddings, top_k_inner_products
from starledger.llm.simhash import find_near_duplicates
from starledger.llm.substring_dedup import remove_repeated_passages
from starledger.llm.toxicity import score_toxicity
from starledger.llm.url_filter import Rule, classify_urls
from starledger.storage.scratch import materialize

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def classify_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to the host link graph."""
    return classify_urls(read_table(spark, folder, "pages"), URL_RULES)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and SHA-256 of whitespace-normalized text."""
    documents = read_table(spark, folder, "documents")
    digest = F.sha2(normalize_whitespace("text"), 256).alias("text_sha256")
    return find_exact_duplicates(documents).join(
        get_document_texts(documents).select("doc_id", digest), "doc_id"
    )


def plan_standard_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix of 1.5 times the corpus size, capped at two epochs per source."""
    return plan_mix(documents, weights=(3, 1, 2), scale=1.5, max_epochs=2)


def compute_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled from each document by the standard mix, including repeats."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = plan_standard_mix(read_table(spark, folder, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages of at least 35 words.

    Returns each document's total and removed word counts, and a digest of the remaining text.
    """
    cleaned = remove_repeated_passages(
        read_table(spark, folder, "documents"), min_words=35
    )
    digest = F.sha2(F.trim(normalize_whitespace("text")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def detect_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its connected component.

    Documents are connected when their fingerprints are within a Hamming distance of 3.
    """
    documents = read_table(spark, folder, "documents")
    components = find_near_duplicates(documents, shingle_words=3, max_distance=3)
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def encode_sentencepiece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether the encoding round-trips losslessly."""
    encoded = encode_documents(read_table(spark, folder, "documents"), read_model())
    return encoded.select("doc_id", "token_ids", "n_tokens", "lossless")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 matches by inner product for each embedding whose id is divisible by 50."""
    vectors = materialize(
        quantize_embeddings(read_table(spark, folder, "embeddings"), scale=256)
    )
    return top_k_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing its site's template."""
    return extract_main_text(read_table(spark, folder, "pages"))


def held_out() -> Column:
    """Return a predicate selecting the 25% of documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """Train a toxicity lexicon on the folder's labels, excluding the holdout set."""
    labels = read_table(spark, folder, "labels").filter(~held_out())
    return learn_lexicon(read_table(spark, folder, "documents"), labels)


def compute_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and its predicted label at a threshold of 0.3."""
    documents = read_table(spark, folder, "documents")
    scored = score_toxicity(documents, train_lexicon(spark, folder), threshold=0.3)
    predicted = F.col("toxic").cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)
