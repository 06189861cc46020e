"""Infer each host's page template from token equivalence classes.

Implements Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003). A token's
*occurrence vector* holds its count on every page of its host. Tokens generated by the same template
fragment share a vector, so a large, frequent class of tokens with equal vectors identifies a
fragment, provided it is *valid*: its token order is consistent, and it is nested in a single slot
of a single parent class. The nested valid classes form the template, and the content between their
tokens is data.

Vectors are represented as sums of page hashes, which allows partial aggregation, so no task needs
all of a host's pages. A template has at most ``1 / min_share`` times the tokens of an average page.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.batches import flat_map
from starledger.llm.html_tokens import Page
from starledger.operators.skew import salted_join
from starledger.storage.scratch import discard_materialized, materialize

MIN_PAGES = 3
MIN_SHARE = 0.2
# Below 1 so that a few malformed pages do not invalidate a class.
MIN_AGREEMENT = 0.9

_CLASS_KEY = ["host", "class"]
_ROOT_CLASS = -1


def infer_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Infer a template per host from ``host, html`` rows.

    Returns materialized ``host, tokens, classes, prose, linked`` rows. The four parallel arrays
    hold each template token, its class and, for a start tag, the mean number of prose and link
    characters in the slot it opens. A class must occur on at least ``min_pages`` of the host's
    distinct pages and on at least ``min_share`` of them. Pages without a host are skipped.
    """
    tokenized = flat_map(
        pages.filter(F.col("host") != "").select("host", "html"),
        _tokenize_page,
        "host string, tokens array<long>, prose array<int>, linked array<int>",
    )
    distinct_pages = materialize(
        tokenized.withColumn("page", F.xxhash64("tokens")).dropDuplicates(
            ["host", "page"]
        )
    )
    classes = materialize(_find_frequent_classes(distinct_pages, min_pages, min_share))
    valid = classes.join(_filter_valid_classes(distinct_pages, classes), _CLASS_KEY)
    per_host = valid.groupBy("host").agg(
        F.collect_list(F.struct("class", "parent", "members"))
    )
    array_fields = (
        "tokens array<long>, classes array<long>, prose array<int>, linked array<int>"
    )
    ddl = f"host string, {array_fields}"
    templates = materialize(
        flat_map(per_host.toDF("host", "classes"), _assemble_template, ddl)
    )
    discard_materialized(distinct_pages, classes)
    return templates


def find_class_placements(
    tokens: list[int], class_by_token: dict[int, int]
) -> dict[int, tuple[int, int] | None]:
    """Map each class on a page to its parent class and a hash of its slot and token order.

    A class maps to ``None`` if its order or slot is inconsistent, or if it overlaps another class.
    """
    class_tokens = defaultdict(list)
    for token in dict.fromkeys(filter(class_by_token.__contains__, tokens)):
        class_tokens[class_by_token[token]].append(token)
    slots = defaultdict(set)
    invalid = set()
    positions = {_ROOT_CLASS: 0}
    for token in filter(class_by_token.__contains__, tokens):
        class_id = class_by_token[token]
        if class_id not in positions:
            slots[class_id].add(next(reversed(positions.items())))
            positions[class_id] = 0
        while next(reversed(positions)) != class_id:
            invalid.add(positions.popitem()[0])
        if class_tokens[class_id][positions[class_id]] != token:
            invalid.add(class_id)
        positions[class_id] += 1
        if positions[class_id] == len(class_tokens[class_id]):
            del positions[class_id]
    return {
        class_id: (
            None
            if class_id in invalid or other_slots
            else (parent, hash((slot, *class_tokens[class_id])))
        )
        for class_id, ((parent, slot), *other_slots) in slots.items()
    }


def _tokenize_page(host: str, html: str | None) -> Iterator[tuple]:
    page = Page(html or "")
    elements = iter(page.elements)
    text_tokens = {block.token for block in page.blocks}
    start_elements = [
        None if token % 2 or token in text_tokens else next(elements)
        for token in page.tokens
    ]
    if page.blocks:
        prose_chars = [element.prose if element else 0 for element in start_elements]
        yield host, page.tokens, prose_chars, [
            element.linked if element else 0 for element in start_elements
        ]


def _find_frequent_classes(
    pages: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Group frequent tokens by occurrence vector and return ``host, class, members``."""
    occurrences = pages.select(
        "host", "page", F.inline(F.arrays_zip("tokens", "prose", "linked"))
    )
    distinct_page_tokens = pages.select(
        "host", F.explode(F.array_distinct("tokens")).alias("tokens")
    )
    token_stats = (
        occurrences.unionByName(distinct_page_tokens, allowMissingColumns=True)
        .groupBy("host", F.col("tokens").alias("token"))
        .agg(
            F.sum(F.col("page").cast("decimal(20,0)")).alias("vector"),
            F.count_if(F.col("page").isNull()).alias("support"),
            *(
                F.avg(column).cast("int").alias(column)
                for column in ("prose", "linked")
            ),
        )
    )
    frequent_tokens = materialize(token_stats.filter(F.col("support") >= min_pages))
    with_page_counts = salted_join(
        frequent_tokens, pages.groupBy("host").count(), "host", "token"
    )
    members = F.collect_list(F.struct("token", "prose", "linked")).alias("members")
    return (
        with_page_counts.filter(F.col("support") >= min_share * F.col("count"))
        .groupBy("host", "vector")
        .agg(F.min("token").alias("class"), members)
        .filter(F.size("members") > 1)
        .drop("vector")
    )


def _filter_valid_classes(pages: DataFrame, classes: DataFrame) -> DataFrame:
    """Return ``host, class, parent`` for classes whose order and slot match on nearly all pages."""

    def build_placement_rows(
        host: str, tokens: list[int], members: list[int], class_ids: list[int]
    ) -> list[tuple]:
        by_class = find_class_placements(
            tokens, dict(zip(members, class_ids, strict=True))
        )
        return [
            (host, class_id, *(placement or (None, None)))
            for class_id, placement in by_class.items()
        ]

    members = classes.select(*_CLASS_KEY, F.explode("members.token").alias("member"))
    lookup = materialize(
        members.groupBy("host").agg(
            F.collect_list(F.struct("member", "class")).alias("known")
        )
    )
    joined = salted_join(pages, lookup, "host", "page")
    placements = flat_map(
        joined.select("host", "tokens", "known.member", "known.class"),
        build_placement_rows,
        "host string, class long, parent long, layout long",
    )
    placement_counts = placements.groupBy(placements.columns).count()
    is_consistent = F.max("count") >= MIN_AGREEMENT * F.sum("count")
    parent = F.when(is_consistent, F.max_by("parent", "count")).alias("parent")
    return placement_counts.groupBy(_CLASS_KEY).agg(parent).dropna()


def _assemble_template(host: str, classes: list[dict]) -> Iterator[tuple]:
    """Build a host's template by traversing the class tree breadth-first from the root."""
    children_by_parent = defaultdict(list)
    for token_class in classes:
        children_by_parent[token_class["parent"]].append(token_class)
    reachable = children_by_parent.pop(_ROOT_CLASS, [])
    for token_class in reachable:
        reachable += children_by_parent.pop(token_class["class"], [])
    entries = [
        (member["token"], token_class["class"], member["prose"], member["linked"])
        for token_class in reachable
        for member in token_class["members"]
    ]
    if entries:
        yield host, *zip(*entries, strict=True)
