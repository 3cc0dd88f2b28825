"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with the same shingle set are collapsed into one point in a metric space. Points that are
provably far from all others are pruned, and :mod:`radiocov.llm.voronoi` runs a similarity join on
the rest. The join is exact, with no estimation or sampling, and groups of duplicates are never
expanded into pairs.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id, struct

from radiocov.functions.sql import named_exprs
from radiocov.llm.arrays import to_list_array
from radiocov.llm.frames import (
    id_column,
    join_stored,
    row_key,
    string_column,
    unwrap_columns,
    with_arrow_columns,
    wrap_columns,
)
from radiocov.llm.shingle_index import count_unique_shingles, build_shingle_sets
from radiocov.llm.voronoi import metric_join
from radiocov.operators.graph import connected_components
from radiocov.partitioning import salted_join
from radiocov.sources.scratch import Scratch, materialize, temporary_scratch

_SET = ["digest", "digest_check"]


def _select_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        id_column(id_col).alias("id"),
        row_key(id_col, text_col).alias("row"),
        string_column(text_col).alias("text"),
    )


def _build_candidate_nodes(
    texts: DataFrame, rows: DataFrame, shingle_words: int, radius: Fraction
) -> DataFrame:
    """Return distinct sets with duplicates or possible neighbours. The latter get a ``node`` id."""
    # Unique shingles are counted per ``digest``, which is only half of a set's key, so the count
    # cannot be used for pruning if two sets collide on it.
    is_isolated = f"""count(*) OVER (PARTITION BY digest) = 1
        AND coalesce(own, 0) * {radius.denominator} > size * {radius.numerator}"""
    return (
        rows.filter("size > 0")
        .groupBy(*_SET, "size")
        .agg(*named_exprs(copies="count(*)", first_id="min(id)", row="min(row)"))
        .join(count_unique_shingles(texts, shingle_words, radius), "digest", "left")
        .select("*", *named_exprs(is_lonely=is_isolated))
        .filter("copies > 1 OR NOT is_lonely")
        .select(
            "*", *named_exprs(node="IF(is_lonely, NULL, monotonically_increasing_id())")
        )
        .drop("own", "is_lonely")
    )


def _with_shingles(nodes: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each node with its ``shingles``, computed from one representative text."""

    def compute_shingles(texts: pa.Array) -> tuple:
        shingle_sets = build_shingle_sets(texts, shingle_words)
        return (
            to_list_array(shingle_sets.hashes, shingle_sets.bounds),
            shingle_sets.digests,
        )

    node_texts = join_stored(texts, nodes, ["row"], spread_by=["id"])
    node_texts = node_texts.select(
        "node", "size", "copies", "digest", "text"
    ).distinct()
    return (
        with_arrow_columns(
            node_texts, compute_shingles, "shingles array<bigint>, found bigint", "text"
        )
        .filter("found = digest")
        .select("node", "size", "copies", "shingles")
    )


def _cluster_texts(
    texts: DataFrame,
    scratch: Scratch,
    shingle_words: int,
    threshold: float,
    block_size: int,
) -> DataFrame:
    """Return each row's clustering result, plus ``members_of``, a cluster key independent of ids."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    radius = 1 - Fraction(threshold).limit_denominator(1_000_000)

    def compute_digests(texts: pa.Array) -> tuple:
        shingle_sets = build_shingle_sets(texts, shingle_words)
        return shingle_sets.digests, shingle_sets.checks, np.diff(shingle_sets.bounds)

    rows = with_arrow_columns(
        texts,
        compute_digests,
        "digest bigint, digest_check bigint, size bigint",
        "text",
    )
    rows = scratch.keep(rows.drop("text"))
    points = scratch.keep(_build_candidate_nodes(texts, rows, shingle_words, radius))
    nodes = points.filter("node IS NOT NULL")
    node_shingles = scratch.keep(_with_shingles(nodes, texts, shingle_words))
    edges = scratch.keep(metric_join(node_shingles, radius, block_size, scratch))

    components = connected_components(edges.selectExpr("node AS src", "peer AS dst"))
    degrees = edges.groupBy("node").agg(*named_exprs(links="sum(links)"))
    linked = scratch.keep(nodes.join(degrees, "node").join(components, "node"))
    min_ids = linked.groupBy("component").agg(
        *named_exprs(count="count(*)", lowest_id="min(first_id)")
    )
    linked = salted_join(
        linked, min_ids, ["component"], spread_by=["node"], counts=min_ids
    )
    labels = points.join(
        linked.select(*_SET, "component", "lowest_id", "links"), _SET, "left"
    )
    return salted_join(
        rows, labels.drop("row", "size"), _SET, "left", spread_by=["row"]
    ).select(
        "id",
        "row",
        "size",
        *named_exprs(
            component_id="coalesce(lowest_id, first_id, id)",
            n_links="coalesce(links, 0) + coalesce(copies, 1) - 1",
            members_of="IF(component IS NULL, array(digest, digest_check), array(component))",
        ),
    )


def find_jaccard_clusters(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_size: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``n_links`` of every row.

    Texts are split on ASCII whitespace and ASCII-lowercased. A text's shingle set contains all its
    n-grams of ``shingle_words`` words, as 62-bit hashes; a shorter text has a single shingle. Two
    rows are linked if their exact Jaccard similarity is at least ``threshold``. ``component_id`` is
    the smallest id in the row's connected component, and ``n_links`` counts the directly linked
    rows. ``block_size`` only controls how many sets a task compares at a time.

    Null, empty and blank texts have no shingles and no links. Identical rows are linked like any
    other duplicates. Rows with a null id are clustered, but are ignored when choosing the
    ``component_id``. Other columns are ignored, and empty input returns no rows.
    """
    with temporary_scratch(docs.sparkSession) as scratch:
        texts = _select_texts(docs, id_col, text_col)
        clusters = _cluster_texts(texts, scratch, shingle_words, threshold, block_size)
        result = clusters.select("id", "size", "component_id", "n_links")
        return materialize(result).toDF(id_col, "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_size: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, from each cluster of :func:`find_jaccard_clusters`.

    The row with the smallest id is kept, with nulls sorting last, and only one if several rows
    share that id. Rows without words belong to no cluster, so they are all kept.
    """
    with temporary_scratch(docs.sparkSession) as scratch:
        texts = _select_texts(docs, id_col, text_col)
        clusters = _cluster_texts(texts, scratch, shingle_words, threshold, block_size)
        members = scratch.keep(
            clusters.filter("n_links > 0").select("members_of", "id", "row")
        )
        first_rows = members.groupBy("members_of").agg(
            *named_exprs(
                count="count(*)", first_row="min(struct(id IS NULL, id, row)).row"
            )
        )
        duplicates = materialize(
            salted_join(
                members,
                first_rows,
                ["members_of"],
                spread_by=["row"],
                counts=first_rows,
            )
            .groupBy(*named_exprs(which="struct(id, row)", stays="row = first_row"))
            .count()
            .filter("NOT stays OR count > 1")
        )
    join_key = struct(
        id_column(id_col).alias("id"), row_key(id_col, text_col).alias("row")
    )
    # Salt by partition id: identical rows differ only in position, and the id is stable on task retry.
    keyed_docs = wrap_columns(docs, which=join_key, task=spark_partition_id())
    flagged = join_stored(keyed_docs, duplicates, ["which"], "left", spread_by=["task"])
    deduplicated = flagged.filter("stays IS NULL")
    if not duplicates.filter("stays").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter("stays").dropDuplicates(["which"])
        )
    return unwrap_columns(deduplicated)
