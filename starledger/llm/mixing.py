"""Mix sources to target weights using systematic sampling.

Each document's expected copy count is ``target / source_size``. The cumulative sum of these counts,
shifted by one random offset per source, assigns each document an interval. A document is emitted
once per integer in its interval, so its copy count is the expected count rounded up or down.

Documents are sorted by size so that adjacent documents have similar sizes and their rounding errors
cancel out. Each source deviates from its target by less than the size of its largest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.corpus import deduplicate_by_id, word_count
from starledger.operators.frames import create_local_table
from starledger.operators.numbering import add_row_numbers
from starledger.operators.skew import salted_join
from starledger.storage.scratch import discard_materialized, materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Sums of decimals are exact, so the sample does not depend on how the rows are partitioned.
_EXACT_DECIMAL = "decimal(18,10)"


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, copies`` for each document.

    Sizes are word counts. A budget of ``scale`` times the corpus size is allocated to sources by
    weight. Each source is capped at ``max_epochs`` times its own size, and the excess is
    redistributed to the others. ``weights`` is either a mapping from source to weight (default 0),
    or a list assigned round-robin to the sources in code point order.

    Null is treated as a separate source and sorts last. Null and empty texts have size 0, and a
    source with no words gets no copies. Ties in size are broken by a seeded hash of the id. Rows
    with a null ``doc_id`` are dropped, and duplicate ids keep the row whose text sorts last. Other
    columns are ignored, and empty input produces empty output.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, scale, max_epochs) < 0:
        raise ValueError(
            "Give at least one weight, and no negative weight, scale or epochs."
        )
    doc_sizes = materialize(
        deduplicate_by_id(documents).select(
            "doc_id", _stratum_key(), word_count("text").alias("size")
        )
    )
    totals = doc_sizes.groupBy("stratum").agg(F.sum("size").alias("source_size"))
    sources = _with_targets(
        materialize(_with_weights(totals, weights)), scale, max_epochs
    )
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        _EXACT_DECIMAL
    )
    joined = salted_join(
        doc_sizes, sources.withColumn("expected", expected), "stratum", "doc_id"
    )
    cumulative = _with_prefix_sums(
        joined, ["size", F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    )
    discard_materialized(doc_sizes)

    offset = (
        F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.lit(10**9)) / 10**9
    ).cast(_EXACT_DECIMAL)
    end = F.col("prefix") + offset
    return cumulative.select(
        "doc_id",
        F.when(F.col("stratum") != "1", F.substr("stratum", F.lit(2))).alias("source"),
        "size",
        "source_size",
        "target",
        (F.floor(end) - F.floor(end - F.col("expected"))).cast("int").alias("copies"),
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document by its ``plan_mix`` copy count, leaving all columns unchanged."""
    rows = deduplicate_by_id(documents).select("doc_id", F.struct("*").alias("row"))
    # The plan grows with the corpus, so avoid broadcasting it even if its compressed size is small.
    selected = plan.filter(F.col("copies") > 0).select("doc_id", "copies").hint("merge")
    return rows.join(selected, "doc_id").select(
        F.inline(F.array_repeat("row", "copies"))
    )


def _stratum_key() -> Column:
    """Encode the source as a non-null key that sorts null sources last."""
    return F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias("stratum")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        lookup = create_local_table(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        weighted = sources.join(
            lookup.select(_stratum_key(), "weight"), "stratum", "left"
        )
        return weighted.fillna({"weight": 0.0})
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    weight = F.get(F.lit([float(w) for w in weights]), weight_index)
    return (
        add_row_numbers(sources, {"place": ["stratum"]})
        .withColumn("weight", weight)
        .drop("place")
    )


def _with_targets(sources: DataFrame, scale: float, max_epochs: float) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Increases the words allocated per unit of weight until no additional source reaches its cap.
    """
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        n_capped, remaining_words, remaining_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * float(scale)
            - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not remaining_weight:
            target = F.least(cap, F.col("weight") * words_per_weight).alias("target")
            return sources.select("stratum", "source_size", target)
        words_per_weight = max(words_per_weight, remaining_words / remaining_weight)
        prev_n_capped = n_capped


def _with_prefix_sums(df: DataFrame, order_by: list[Column | str]) -> DataFrame:
    """Add ``prefix``, the running sum of ``expected`` per stratum, using range partitioning."""
    # Each job resamples the range boundaries, so materialize the partitions before reading twice.
    partitioned = materialize(
        df.repartitionByRange("stratum", *order_by).withColumn(
            "range", F.spark_partition_id()
        )
    )
    partition_keys = ["stratum", "range"]
    totals = partitioned.groupBy(partition_keys).agg(F.sum("expected").alias("total"))
    stratum_window = Window.partitionBy("stratum").orderBy("range")
    preceding_ranges = stratum_window.rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("total").over(preceding_ranges), F.lit(0)).cast(
        "decimal(28,10)"
    )
    local_sum = F.sum("expected").over(
        Window.partitionBy(partition_keys).orderBy(*order_by)
    )
    return (
        partitioned.withColumn("within", local_sum)
        .join(totals.select(*partition_keys, offset.alias("before")), partition_keys)
        .withColumn("prefix", F.col("before") + F.col("within"))
    )
