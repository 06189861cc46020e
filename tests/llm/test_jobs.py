"""Tests for the built-in corpus jobs, run against the sample tables."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from urllib.parse import urlsplit

import pytest
from sentencepiece import SentencePieceProcessor

from starledger.llm import expected, jobs
from starledger.llm.piece_encoding import read_model
from tests.llm.test_simhash import brute_force_components, reference_simhash
from tests.support import (
    assert_matches_statement,
    connect_duckdb,
    sort_rows,
    collect_sorted,
)


@pytest.fixture(scope="module")
def samples(data_dir):
    return str(data_dir / "sf0.01")


def query_duckdb(folder, sql):
    with connect_duckdb(folder) as connection:
        return sort_rows(connection.sql(sql).fetchall())


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.exact_copies, expected.EXACT_DUPLICATES_SQL),
        (jobs.repeated_passages, expected.REPEATED_PASSAGES_SQL),
        (jobs.nearest_vectors, expected.NEAREST_VECTORS_SQL),
    ],
    ids=["exact_copies", "repeated_passages", "nearest_vectors"],
)
def test_job_matches_reference_sql(spark, samples, job, sql):
    assert_matches_statement(job(spark, samples), sql, samples)


def test_url_verdict_uses_longest_matching_rule(spark, samples):
    urls = dict(query_duckdb(samples, "SELECT page_id, url FROM pages"))
    rows = jobs.classify_page_urls(spark, samples).collect()
    assert len(rows) == len(urls)
    for row in rows:
        _, host, path, *_ = urlsplit(urls[row.page_id])
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in jobs.URL_RULES
            if host.endswith(f".{rule.host}") and path.startswith(rule.path)
        }
        longest_match = max(matching_rules, key=len, default=None)
        assert (row.host, row.path, row.rule) == (host, path, longest_match)
        graph_verdict = "block" if row.distrust > max(0.5, row.trust) else "allow"
        assert row.verdict == matching_rules.get(longest_match, graph_verdict)


def test_near_duplicates_match_brute_force_comparison(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    texts = query_duckdb(folder, "SELECT doc_id, text FROM documents")
    components = brute_force_components([reference_simhash(text) for _, text in texts])
    expected_rows = [
        (doc_id, f"{simhash % 2**64:016x}", component_id)
        for doc_id, simhash, component_id in components
    ]
    assert collect_sorted(jobs.detect_near_duplicates(spark, folder)) == expected_rows


def test_source_mix_is_within_one_document_of_each_target(spark, samples):
    rows_by_source = defaultdict(list)
    for row in jobs.compute_source_mix(spark, samples).collect():
        rows_by_source[row.source].append(row)
    first_rows = [rows[0] for rows in rows_by_source.values()]
    assert sum(r.target for r in first_rows) == pytest.approx(
        1.5 * sum(r.source_size for r in first_rows)
    )
    for rows in rows_by_source.values():
        assert abs(sum(row.taken for row in rows) - rows[0].target) < max(
            row.size for row in rows
        )
        assert all(row.taken <= 2 * row.size for row in rows)


def test_token_ids_match_sentencepiece_library(spark, samples):
    encode = SentencePieceProcessor(model_proto=read_model()).encode
    texts = query_duckdb(samples, "SELECT doc_id, text FROM documents")
    actual = collect_sorted(
        jobs.encode_sentencepiece_ids(spark, samples), "doc_id", "token_ids", "lossless"
    )
    assert actual == [(doc_id, encode(text), True) for doc_id, text in texts]


def test_extracted_text_matches_article_element_blocks(spark, samples):
    def extract_article_text(page):
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )

    pages = query_duckdb(samples, "SELECT page_id, html FROM pages")
    actual = collect_sorted(jobs.extract_articles(spark, samples), "page_id", "text")
    assert actual == [(page_id, extract_article_text(page)) for page_id, page in pages]


@pytest.mark.parametrize("scale, least_f1", [("sf0.01", 0.85), ("sf0.1", 0.97)])
def test_toxicity_classifier_meets_min_f1_on_held_out_documents(
    spark, data_dir, scale, least_f1
):
    folder = str(data_dir / scale)
    labels = dict(query_duckdb(folder, "SELECT doc_id, toxic FROM labels"))
    rows = jobs.compute_toxicity_scores(spark, folder).collect()
    pairs = [
        (r.predicted, labels[r.doc_id])
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= least_f1
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
