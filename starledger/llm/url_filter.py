"""Rule-based URL classification, falling back to host reputation when no rule matches.

Trust propagates forward along links from trusted hosts, as personalised PageRank (Gyongyi,
Garcia-Molina and Pedersen, "Combating Web Spam with TrustRank", 2004). Distrust propagates backward
from blocked hosts to those that link to them (Krishnan and Raj, "Web Spam Detection with
Anti-Trust Rank", 2006). Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.urls import ascii_lower, extract_host, extract_path
from starledger.operators.frames import case_when, sum_by, union_all
from starledger.operators.skew import ManyToOne, salted_join
from starledger.storage.scratch import discard_materialized, materialize

DAMPING = 0.85
TOLERANCE = 0.001
THRESHOLD = 0.5

_LINK_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)
_NODE_KEY = ["host", "verdict"]


class Rule(NamedTuple):
    """Matches URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    threshold: float = THRESHOLD,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Classify each ``page_id, url, html`` row as allowed or blocked.

    Returns ``page_id, host, path, rule, verdict, trust, distrust``.

    The longest matching rule applies, and block rules win ties. An unmatched page is blocked if
    its host's distrust exceeds both ``threshold`` and its trust. A host's seed scores are the
    fractions of its pages that rules allow and block, plus its ``host, verdict, score`` rows in
    ``seeds``.

    A null URL, or one without ``://``, has an empty host and path, no reputation and is allowed.
    Null or empty HTML has no links. Every row is classified, even with a null or duplicate id.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict is 'allow' or 'block'.")
    linked_hosts = F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK_PATTERN)))
    parsed_df = pages.select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        linked_hosts.alias("linked"),
    )
    labeled_df = materialize(parsed_df.withColumns(_match_longest_rule(rules)))
    with_host_df = labeled_df.filter(F.col("host") != "")
    links = with_host_df.select("host", F.explode("linked").alias("target"))
    rule_seeds = _compute_verdict_shares(with_host_df)
    reputation_df = compute_host_reputation(
        links.select("host", ascii_lower("target")),
        (
            rule_seeds
            if seeds is None
            else rule_seeds.unionByName(seeds.select(*_NODE_KEY, "score"))
        ),
        damping,
        tolerance,
    )

    scored_df = salted_join(
        labeled_df.drop("linked"), reputation_df, "host", ["page_id", "path"], "left"
    )
    is_distrusted = F.col("distrust") > F.greatest("trust", F.lit(threshold))
    verdict = F.coalesce("verdict", F.when(is_distrusted, "block").otherwise("allow"))
    return scored_df.fillna(0.0, ["trust", "distrust"]).select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )


def compute_host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return materialized ``host, trust, distrust`` rows for every host reachable from a seed.

    ``links`` has two columns, the source and target host. Duplicate links count once, and
    self-loops are ignored. ``seeds`` has ``host, verdict, score`` rows.

    Scores solve ``score = seed + damping * inflow``, where a host splits its score equally among
    its outgoing edges. This is personalised PageRank in units of one seed instead of probabilities,
    so thresholds are independent of graph size. Each iteration propagates the previous iteration's
    score deltas, until the residual from any one seed, and at any one host, is below ``tolerance``.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive.")
    edges = _build_weighted_edges(links)
    edge_joiner = ManyToOne(edges, _NODE_KEY, row_id="next")
    contribution = F.col("score") * F.col("share") * damping
    deltas = [
        materialize(
            sum_by(seeds.dropna(), _NODE_KEY, {"score": F.col("score").cast("double")})
        )
    ]
    while not _has_converged(deltas[-1], damping ** (len(deltas) - 1), tolerance):
        propagated_df = edge_joiner.join(edges, deltas[-1]).withColumn(
            "host", F.col("next")
        )
        deltas.append(
            materialize(sum_by(propagated_df, _NODE_KEY, {"score": contribution}))
        )

    def score_for_verdict(verdict: str) -> Column:
        return F.when(F.col("verdict") == verdict, F.col("score")).otherwise(0.0)

    score_columns = {
        "trust": score_for_verdict("allow"),
        "distrust": score_for_verdict("block"),
    }
    reputation_df = materialize(sum_by(union_all(deltas), ["host"], score_columns))
    discard_materialized(edges, *deltas)
    return reputation_df


def _has_converged(
    delta_df: DataFrame, residual_fraction: float, tolerance: float
) -> bool:
    """Check whether the latest score deltas are within ``tolerance``.

    Small per-host deltas are not sufficient: one host may sum thousands in the next iteration.
    """
    total_delta, max_delta = delta_df.agg(F.sum("score"), F.max("score")).first()
    return (
        total_delta is None
        or total_delta < tolerance
        or max(residual_fraction, max_delta) < tolerance
    )


def _match_longest_rule(rules: Sequence[Rule]) -> dict[str, Column]:
    """Return ``rule`` and ``verdict`` for the longest match on ``host`` and ``path``, or nulls."""
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    dotted_host = F.concat(F.lit("."), "host")
    conditions = {
        r: dotted_host.endswith(f".{r.host}") & F.col("path").startswith(r.path)
        for r in sorted_rules
    }
    default_case = (F.lit(True), F.lit(None).cast("string"))
    return {
        "rule": case_when(
            [*((cond, r.host + r.path) for r, cond in conditions.items()), default_case]
        ),
        "verdict": case_when(
            [*((cond, r.verdict) for r, cond in conditions.items()), default_case]
        ),
    }


def _compute_verdict_shares(labeled_df: DataFrame) -> DataFrame:
    verdicts = ["allow", "block"]
    shares_df = labeled_df.groupBy("host").agg(
        *((F.count_if(F.col("verdict") == v) / F.count("*")).alias(v) for v in verdicts)
    )
    return shares_df.unpivot("host", verdicts, "verdict", "score").filter(
        F.col("score") > 0
    )


def _build_weighted_edges(links: DataFrame) -> DataFrame:
    """Materialize ``host, verdict, next, share`` edges: forward for trust, reverse for distrust."""
    cross_host_links = links.toDF("source", "target").filter(
        F.col("source") != F.col("target")
    )
    edge_pair = F.array(
        _edge("source", "allow", "target"), _edge("target", "block", "source")
    )
    edges = materialize(cross_host_links.distinct().select(F.inline(edge_pair)))
    weights_df = edges.groupBy(_NODE_KEY).agg((1 / F.count("*")).alias("share"))
    weighted_edges = materialize(salted_join(edges, weights_df, _NODE_KEY, "next"))
    discard_materialized(edges)
    return weighted_edges


def _edge(src_col: str, verdict: str, dst_col: str) -> Column:
    return F.struct(
        F.col(src_col).alias("host"),
        F.lit(verdict).alias("verdict"),
        F.col(dst_col).alias("next"),
    )
