"""Learn a toxicity lexicon, its exception phrases and its scale from labelled documents."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from starledger.llm.batches import flat_map
from starledger.llm.corpus import coalesce_empty
from starledger.llm.lexicon import STEM_WILDCARD, Lexicon, Matcher, normalize_text
from starledger.llm.toxicity import THRESHOLD
from starledger.operators.frames import union_all
from starledger.storage.scratch import discard_materialized, materialize

EXAMPLES_PER_LABEL = 5_000
MAX_TERMS = 5_000
STEM_LENGTHS = range(3, 9)
SHINGLE_WORDS = 5
# A term must be this many times more frequent in toxic text than in clean text.
MIN_LIFT = 15
# Minimum coverage gain, in toxic documents, for a term that is not statistically significant.
MIN_GAIN = 1.0
# Prune a stem when a single longer term accounts for this share of its toxic occurrences.
DOMINANT_SHARE = 0.8
MIN_EXCEPTION_USES = 3


class _Candidate(NamedTuple):
    term: str
    weight: float
    significant: bool
    uses: dict[int, int]


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_label: int = EXAMPLES_PER_LABEL,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Fit a lexicon that separates ``doc_id, toxic`` labels at a score of ``THRESHOLD``.

    Trains on at most ``examples_per_label`` documents per class, sampled by id hash. The result has
    at most ``max_terms`` terms and ``max_terms`` exceptions. Exact and near duplicates count once.
    Null labels and ids are ignored, and a document with conflicting labels is treated as toxic. If
    either class has no examples, the lexicon is empty and scores every text 0.
    """
    examples = _sample_examples(documents, labels, examples_per_label)
    lexicon = Lexicon(
        _select_terms(_prune_redundant_stems(_find_candidates(examples, max_terms)))
    )
    if lexicon.terms:
        lexicon = lexicon._replace(
            exceptions=_learn_exceptions(examples, Matcher(lexicon), max_terms)
        )
        lexicon = lexicon._replace(scale=_scale(examples, Matcher(lexicon)))
    discard_materialized(examples)
    return lexicon


def _label_counts() -> list[Column]:
    return [
        F.count_if("toxic").alias("n_toxic"),
        F.count_if(~F.col("toxic")).alias("n_clean"),
    ]


def _sample_examples(
    documents: DataFrame, labels: DataFrame, per_label: int
) -> DataFrame:
    """Sample training examples and deduplicate them by label and MinHash.

    Returns materialized ``toxic, sketch, folded`` rows: the label, MinHash and normalized text.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.bool_or("toxic").alias("toxic"))
    sample = union_all(
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(per_label)
        for label in (True, False)
    )

    def normalize_and_minhash(toxic: bool, text: str) -> Iterator[tuple]:
        normalized = normalize_text(text)
        words = normalized.encode().split()
        starts = range(max(1, len(words) - SHINGLE_WORDS + 1))
        shingles = (b" ".join(words[start : start + SHINGLE_WORDS]) for start in starts)
        yield toxic, min(map(xxh32_intdigest, shingles)), normalized

    texts = documents.select("doc_id", coalesce_empty("text").alias("text"))
    labelled = texts.join(F.broadcast(sample), "doc_id").select("toxic", "text")
    hashed = flat_map(
        labelled, normalize_and_minhash, "toxic boolean, sketch long, folded string"
    )
    return materialize(
        hashed.groupBy("toxic", "sketch").agg(F.min("folded").alias("folded"))
    )


def _expand_with_stems(words: Column) -> Column:
    """Return an array of the words followed by all their ``stem*`` prefixes."""

    def build_stems(length: int) -> Column:
        eligible = F.filter(words, lambda word: F.length(word) >= length)
        return F.transform(
            eligible, lambda w: F.concat(w.substr(1, length), F.lit(STEM_WILDCARD))
        )

    return F.concat(words, *map(build_stems, STEM_LENGTHS))


def _find_candidates(examples: DataFrame, limit: int) -> list[_Candidate]:
    """Return the terms most associated with toxicity, with their counts in each toxic example.

    Term frequency counts each distinct word once per example, so repetition does not inflate it.
    """
    tokenized = examples.withColumn("words", F.array_remove(F.split("folded", " "), ""))
    distinct_words = tokenized.select("toxic", F.array_distinct("words").alias("words"))
    terms = distinct_words.select(
        "toxic", F.explode(_expand_with_stems(F.col("words"))).alias("term")
    )
    counts = materialize(terms.groupBy("term").agg(*_label_counts()))
    toxic, clean = F.col("n_toxic"), F.col("n_clean")
    n_terms, n_toxic, n_clean = counts.agg(
        F.count("*"), F.sum(toxic), F.sum(clean)
    ).first()
    if not n_toxic or not n_clean:
        return []

    # Compare each term's observed label counts with those expected under independence.
    log_likelihood_ratio = sum(
        observed
        * F.log(
            F.greatest(observed, F.lit(1)) / (toxic + clean) * (n_toxic + n_clean) / n
        )
        for observed, n in ((toxic, n_toxic), (clean, n_clean))
    )
    high_lift_terms = counts.filter(
        (toxic > 1) & (toxic / n_toxic >= MIN_LIFT * clean / n_clean)
    )
    top_terms = high_lift_terms.orderBy(log_likelihood_ratio.desc(), "term").limit(
        limit
    )
    scored_terms = top_terms.select(
        "term",
        (toxic / (toxic + clean + 1)).alias("weight"),
        (log_likelihood_ratio > math.log(n_terms)).alias("significant"),
    )
    rows = (
        tokenized.filter("toxic")
        .select("sketch", F.explode(_expand_with_stems(F.col("words"))).alias("term"))
        .join(F.broadcast(scored_terms), "term")
        .groupBy(*scored_terms.columns, "sketch")
        .count()
        .groupBy(scored_terms.columns)
        .agg(
            F.map_from_entries(
                F.sort_array(F.collect_list(F.struct("sketch", "count")))
            )
        )
        .collect()
    )
    discard_materialized(counts)
    return [_Candidate(*row) for row in rows]


def _prune_redundant_stems(candidates: list[_Candidate]) -> list[_Candidate]:
    """Drop stems dominated by a single longer term, since they would only add false positives."""
    max_extension_counts: dict[str, int] = defaultdict(int)
    for term, _, _, occurrences in candidates:
        for stem in {term[:length] + STEM_WILDCARD for length in STEM_LENGTHS} - {term}:
            max_extension_counts[stem] = max(
                max_extension_counts[stem], sum(occurrences.values())
            )
    return [
        c
        for c in candidates
        if max_extension_counts[c.term] < DOMINANT_SHARE * sum(c.uses.values())
    ]


def _select_terms(candidates: list[_Candidate]) -> dict[str, float]:
    """Greedily select terms by their marginal coverage of the toxic examples.

    Each occurrence of a selected term halves its example's residual weight. A word that only
    co-occurs with toxic terms therefore has low gain, and is excluded unless significant by itself.
    """
    residuals: dict[int, float] = defaultdict(lambda: 1.0)

    def make_heap_entry(candidate: _Candidate) -> tuple:
        gain = math.fsum(
            residuals[example] * (1 - 0.5**n) for example, n in candidate.uses.items()
        )
        term = candidate.term
        return -gain * candidate.weight, STEM_WILDCARD in term, -len(term), candidate

    selected: list[_Candidate] = []
    heap = sorted(map(make_heap_entry, candidates))
    while heap:
        neg_gain, *_, candidate = entry = make_heap_entry(heapq.heappop(heap)[-1])
        if heap and entry > heap[0]:
            heapq.heappush(heap, entry)
        elif (candidate.significant or -neg_gain >= MIN_GAIN) and _adds_coverage(
            candidate, selected
        ):
            selected.append(candidate)
            for example, n_occurrences in candidate.uses.items():
                residuals[example] *= 0.5**n_occurrences
    return {candidate.term: candidate.weight for candidate in selected}


def _adds_coverage(candidate: _Candidate, selected: list[_Candidate]) -> bool:
    """Check if a term matches at least two examples missed by its selected stems and extensions."""

    def is_stem_of(stem: str, term: str) -> bool:
        return stem.endswith(STEM_WILDCARD) and term.startswith(stem[:-1])

    term = candidate.term
    covered = (
        c.uses for c in selected if is_stem_of(c.term, term) or is_stem_of(term, c.term)
    )
    return len(set(candidate.uses).difference(*covered)) > 1


def _learn_exceptions(examples: DataFrame, matcher: Matcher, limit: int) -> list[str]:
    """Return bigrams containing a term that occur in several clean examples and no toxic ones."""

    def extract_bigrams(toxic: bool, normalized: str) -> set[tuple]:
        phrases = set()
        for match in matcher.matches(normalized):
            end = normalized.index(" ", match.end - 1)
            before = normalized.rfind(" ", 0, match.start)
            after = normalized.find(" ", end + 1)
            phrases |= {
                normalized[before + 1 : end].strip(),
                normalized[match.start : after].strip(),
            }
        return {(toxic, phrase) for phrase in phrases if " " in phrase}

    bigrams = flat_map(
        examples.select("toxic", "folded"),
        extract_bigrams,
        "toxic boolean, phrase string",
    )
    counts = bigrams.groupBy("phrase").agg(*_label_counts())
    clean_only = counts.filter(
        (F.col("n_clean") >= MIN_EXCEPTION_USES) & (F.col("n_toxic") == 0)
    )
    return [
        row.phrase
        for row in clean_only.orderBy(F.desc("n_clean"), "phrase").take(limit)
    ]


def _scale(examples: DataFrame, matcher: Matcher) -> float:
    """Calibrate the scale so that the threshold falls at the density minimizing training errors.

    The cutoff is placed low in the margin between the classes because the terms fit the training
    data better than unseen text. A lower bound keeps one match from flagging a long document.
    """
    labelled_densities = flat_map(
        examples.select("toxic", "folded"),
        lambda toxic, normalized: [(matcher.density(normalized), toxic)],
        "density double, toxic boolean",
    )
    densities, toxic = np.array(labelled_densities.collect()).T
    unique_densities, inverse_indices = np.unique(densities, return_inverse=True)
    best_split = np.argmin(np.cumsum(np.bincount(inverse_indices, 2 * toxic - 1)))
    margin = unique_densities[best_split : best_split + 2]
    median_toxic_density = np.median(densities[(toxic == 1) & (densities > 0)])
    cutoff = max(margin[0] + (margin[-1] - margin[0]) / 3, median_toxic_density / 5)
    return float(cutoff / -math.log(1 - THRESHOLD))
