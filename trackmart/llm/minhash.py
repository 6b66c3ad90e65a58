"""Near-duplicate document clustering using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

1. Each text is sketched into half keys, and texts with equal shingle sets are deduplicated to one representative.
2. Each pair of a text's half keys forms an LSH bucket key. The smallest id in a bucket is its leader, and all
   buckets with the same leader form a neighbourhood.
3. Only texts in a neighbourhood are shuffled. They are compared in tiles, each of which includes the leader.
4. If a neighbourhood spans several tiles, texts outside its largest cluster are also compared with the other
   tiles, unless too few of their shingles occur in another cluster. Every candidate pair is therefore compared,
   transitively connected or pruned by an exact bound, without materializing the pairs.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from trackmart.llm.batches import (
    batch_by_size,
    rows_of,
    iter_text_chunks,
    use_small_batches,
)
from trackmart.llm.classes import assign_components
from trackmart.llm.frames import prepare_lookup_table, utf8_bytes, with_struct_fields
from trackmart.llm.shingles import (
    MinHashConfig,
    MinHashSketcher,
    find_verified_edges,
    shingle_hashes,
)
from trackmart.operators.components import component_stars
from trackmart.operators.joins import skew_join
from trackmart.operators.pairs import get_task_count
from trackmart.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

# Target number of texts per tile. Tiles hold fewer if texts average more than `SHINGLES_PER_TEXT` shingles.
TEXTS_PER_TILE = 256
SHINGLES_PER_TEXT = 1024
_TEXTS_PER_TASK = 1024
_SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "halves": pa.list_(pa.int64())}
)


def cluster_near_duplicates(
    docs: DataFrame,
    rule: MinHashConfig = MinHashConfig(),
    tile_texts: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    `component_id` is the smallest id in the document's connected component. Text is tokenized on ASCII whitespace,
    with A-Z lowercased. A text shorter than one shingle is treated as a single shingle. Every edge is verified;
    `rule.miss_chance` gives the false negative probability.

    Texts that are null or have no words never match. Neither do rows with a null id, which get a null component
    and are kept. Rows with the same id belong to one cluster. No other columns are read or returned.
    """
    use_small_batches(docs.sparkSession)
    docs = docs.select(
        col("doc_id").cast("long"),
        utf8_bytes().alias("text"),
        xxhash64("text").alias("version"),
    )
    sketches = materialize(_compute_sketches(docs, rule))
    return assign_components(
        sketches.select("doc_id", "n_shingles"),
        "doc_id",
        _build_star_edges(docs, sketches, rule, tile_texts),
    )


@scratch_scope(keep_last=True)
def _build_star_edges(
    docs: DataFrame, sketches: DataFrame, rule: MinHashConfig, tile_texts: int
) -> DataFrame:
    """Return edges to each cluster's smallest id from every other document in that cluster."""
    eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    digest_groups = eligible.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    eligible = skew_join(
        eligible,
        prepare_lookup_table(digest_groups.filter("first < last")),
        ["digest"],
        "left",
    )
    duplicate_edges = eligible.filter("doc_id > first").selectExpr(
        "doc_id AS high", "first AS low"
    )
    representatives = eligible.filter("first IS NULL OR doc_id = first").drop(
        "digest", "first", "last"
    )

    members, metrics = materialize_with_metrics(
        _build_neighbourhoods(representatives, tile_texts),
        rows=count("*"),
        tiles=F.max("tiles"),
    )
    candidates = representatives.join(
        members.select("doc_id").distinct(), "doc_id"
    ).distinct()
    texts = skew_join(
        docs,
        prepare_lookup_table(candidates, lit(8 * rule.halves)),
        ["doc_id", "version"],
    )
    tile_ids = when(
        col("doc_id") == col("leader"), _all_tile_indices("tiles")
    ).otherwise(array(_hash_tile_index("tiles")))
    assignments = members.select(
        xxhash64("leader").alias("block"), explode(tile_ids).alias("tile"), "doc_id"
    )
    edges = _linked(
        assignments.withColumn("class", col("doc_id")), metrics["rows"], texts, rule
    )
    if (metrics["tiles"] or 0) > 1:
        edges = component_stars(edges)
        groups = materialize(
            _filter_linkable_members(
                _find_unresolved_groups(members.filter("tiles > 1"), edges), texts, rule
            )
        )
        assignments, metrics = materialize_with_metrics(
            _assign_non_core_tiles(groups), rows=count("*")
        )
        edges = (
            edges.unionByName(_linked(assignments, metrics["rows"], texts, rule))
            if metrics["rows"]
            else edges
        )
    return component_stars(edges.unionByName(duplicate_edges))


def _compute_sketches(docs: DataFrame, rule: MinHashConfig) -> DataFrame:
    @arrow_udf("n_shingles long, digest binary, halves array<long>")
    def sketch_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sketcher = MinHashSketcher(rule)
        for texts in iter_text_chunks(batches):
            yield pa.array([sketcher(text) for text in texts], _SKETCH_TYPE)

    return with_struct_fields(docs, sketch_texts("text")).drop("text")


def _build_neighbourhoods(representatives: DataFrame, tile_texts: int) -> DataFrame:
    """Return each neighbourhood's members (`doc_id`), including its `leader`, and its tile count (`tiles`).

    Two texts share a bucket key only if they share both of its half keys, so keys are built only from
    half keys that occur more than once.
    """
    half_keys = representatives.select(
        "doc_id", "version", "n_shingles", explode("halves").alias("half")
    )
    shared_half_keys = (
        half_keys.groupBy("half").count().filter("count > 1").select("half")
    )
    bucket_keys = (
        skew_join(half_keys, prepare_lookup_table(shared_half_keys), ["half"])
        .groupBy("doc_id", "version", "n_shingles")
        .agg(sort_array(collect_set("half")).alias("halves"))
        .selectExpr(
            "doc_id", "n_shingles", "halves", "posexplode(halves) AS (at, half)"
        )
        .selectExpr(
            "doc_id", "n_shingles", "half", "explode(slice(halves, 1, at)) AS other"
        )
        .select("doc_id", "n_shingles", xxhash64("half", "other").alias("key"))
    )
    buckets = bucket_keys.groupBy("key").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    members = skew_join(bucket_keys, buckets.filter("leader < last"), ["key"]).select(
        "leader", "doc_id", "n_shingles"
    )
    members = members.distinct()
    load = greatest(count("*"), F.sum("n_shingles") / SHINGLES_PER_TEXT)
    tile_counts = members.groupBy("leader").agg(
        least(ceil(load / tile_texts), count("*") - 1).alias("tiles")
    )
    return skew_join(members, tile_counts, ["leader"]).drop("n_shingles")


def _find_unresolved_groups(members: DataFrame, star_edges: DataFrame) -> DataFrame:
    """Return members of multi-cluster neighbourhoods, with their cluster (`class`) and fraction of a tile (`share`).

    A large group of similar texts has many leaders, so neighbourhoods with the same largest cluster (`core`)
    are merged.
    """
    members = skew_join(members, star_edges.toDF("doc_id", "class"), ["doc_id"], "left")
    members = members.withColumn("class", coalesce("class", "doc_id"))
    cores = (
        members.groupBy("leader", "class")
        .count()
        .groupBy("leader")
        .agg(
            expr("max_by(class, struct(count, class)) AS core"),
            F.sum("count").alias("size"),
            count("*").alias("classes"),
        )
        .filter("classes > 1")
    )
    return (
        skew_join(members, cores, ["leader"])
        .groupBy("core", "doc_id", "class")
        .agg(F.max(col("tiles") / col("size")).alias("share"))
    )


def _filter_linkable_members(
    groups: DataFrame, texts: DataFrame, rule: MinHashConfig
) -> DataFrame:
    """Keep only members that could still match another cluster. This prunes most templated pages.

    A text's overlap with such a match is at most `reach`, the number of its shingles that occur in another
    cluster, which bounds the size of the match. The smaller text of a matching pair must therefore be able to
    match a text of its own size, and the larger one must be able to match the smallest such text.
    """

    @arrow_udf("array<long>")
    def hash_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_text_chunks(batches):
            yield pa.array(
                [
                    shingle_hashes(text, rule.shingle_words).view(np.int64)
                    for text in chunk
                ]
            )

    with_texts = skew_join(texts, prepare_lookup_table(groups), ["doc_id"])
    shingle_sets = materialize(
        with_texts.withColumn("shingles", hash_shingles("text")).drop("text", "halves")
    )
    shingles = shingle_sets.withColumn("shingle", explode("shingles")).drop("shingles")
    shared = (
        shingles.groupBy("core", "shingle")
        .agg(expr("min(class) < max(class) AS is_shared"))
        .filter("is_shared")
    )
    candidates = materialize(
        skew_join(shingles, shared, ["core", "shingle"])
        .groupBy(*groups.columns, "version", "n_shingles")
        .agg(count("*").alias("reach"))
        .filter(f"100 * reach >= {rule.percent} * n_shingles")
        .withColumn(
            "largest_partner",
            expr(f"reach * {100 + rule.percent} DIV {rule.percent} - n_shingles"),
        )
    )
    min_sizes = (
        candidates.filter("n_shingles <= largest_partner")
        .groupBy("core")
        .agg(F.min("n_shingles").alias("smallest"))
    )
    linkable = skew_join(candidates, min_sizes, ["core"]).filter(
        "smallest <= largest_partner"
    )
    return linkable.select(groups.columns)


def _assign_non_core_tiles(groups: DataFrame) -> DataFrame:
    """Assign tiles so that each member outside its group's core cluster shares a tile with every other member."""
    grid_sizes = groups.groupBy("core").agg(
        ceil(F.sum("share")).alias("columns"),
        expr("ceil(sum(IF(class = core, 0, share))) AS rows"),
    )
    column_tiles = transform(
        _all_tile_indices("rows"),
        lambda row: row * col("columns") + _hash_tile_index("columns"),
    )
    row_tiles = transform(
        _all_tile_indices("columns"),
        lambda column: _hash_tile_index("rows", 1) * col("columns") + column,
    )
    tile_ids = when(col("class") == col("core"), column_tiles).otherwise(
        array_union(column_tiles, row_tiles)
    )
    with_grid = skew_join(groups, grid_sizes.filter("rows > 0"), ["core"])
    return with_grid.select(
        col("core").alias("block"), explode(tile_ids).alias("tile"), "doc_id", "class"
    )


def _all_tile_indices(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _hash_tile_index(count_col: str, salt: int = 0) -> Column:
    return pmod(xxhash64("doc_id", lit(salt)), col(count_col))


def _linked(
    seats: DataFrame, seat_count: int, texts: DataFrame, rule: MinHashConfig
) -> DataFrame:
    """Compare texts in the same `block` and `tile`, and return verified edges (`high`, `low`) between their clusters.

    `seats` holds the tile assignments; `seat_count`, their approximate row count, determines the task count.
    """

    def iter_edges(rows: Iterator[dict]) -> Iterator[tuple[int, int]]:
        for _, tile_rows in groupby(rows, lambda row: (row["block"], row["tile"])):
            half_keys = {
                (row["class"], row["text"]): row["halves"] for row in tile_rows
            }
            cluster_ids, tile_texts = zip(*half_keys)
            yield from find_verified_edges(
                tile_texts,
                np.array(list(half_keys.values())),
                np.array(cluster_ids),
                rule,
            )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in batch_by_size(
            iter_edges(rows_of(batches, "text")), lambda _: 1, _TEXTS_PER_TASK
        ):
            yield pa.record_batch(list(np.array(edges).T), ["high", "low"])

    with_texts = skew_join(seats, texts.select("doc_id", "halves", "text"), ["doc_id"])
    num_tasks = get_task_count(seats.sparkSession, seat_count / _TEXTS_PER_TASK)
    tiles = with_texts.repartition(num_tasks, "block", "tile").sortWithinPartitions(
        "block", "tile", "doc_id"
    )
    return tiles.mapInArrow(compare_tiles, "high long, low long")
