"""Cluster near-duplicate embeddings using exact, PCA-ordered tile comparisons.

Identical vectors are deduplicated first. Each label is then bucketed (`slab`) along the first principal axis. The
bucket width is the maximum distance between linked unit vectors, so only the same or adjacent buckets are compared.
Buckets are split into bounded-size tiles, and each task compares two tiles at a time. Tasks return link counts and
a spanning forest rather than all matching pairs.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    expr,
    first,
    greatest,
    least,
    mode,
    size,
)

from trackmart.llm.classes import assign_components
from trackmart.llm.cosine_tiles import (
    COSINE_TOLERANCE,
    find_similar_pairs,
    union_components,
    normalize_rows,
)
from trackmart.llm.frames import share
from trackmart.operators.components import component_stars
from trackmart.operators.joins import skew_join
from trackmart.operators.pairs import get_task_count
from trackmart.sources.scratch import materialize, materialize_with_metrics, release

# Approximate number of elements per tile, e.g. 8,192 vectors of 64 dimensions.
ELEMENTS_PER_TILE = 2**19

_VALID_VECTOR_CONDITION = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
_FINGERPRINT_COLUMNS = ["hash", "second_hash"]
_MATCH_SCHEMA = "hash long, second_hash long, first long, partners long, low long"


def find_embedding_components(
    vectors: DataFrame, threshold: float = 0.98, tile_numbers: int = ELEMENTS_PER_TILE
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`, `label`) row.

    Rows are linked if they have the same label and dimension and a double-precision cosine similarity of at least
    `threshold`. `n_links` counts a row's direct neighbours. `component_id` is the smallest id in the connected
    component, and the row with that id is kept. The search is exact, so no links are missed.

    A row has no links if its label or id is null, or if its vector is null, empty, all zeros or contains a null
    or non-finite element. Rows with the same id count as separate vectors but belong to one component. No other
    columns are read or returned.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    hashed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "label",
        "embedding",
        f"IF({_VALID_VECTOR_CONDITION}, xxhash64(label, embedding), NULL) AS hash",
        "xxhash64(embedding, label, size(embedding)) AS second_hash",
    )
    distinct_df = materialize(
        hashed_df.filter("hash IS NOT NULL")
        .groupBy(*_FINGERPRINT_COLUMNS, "label", size("embedding").alias("length"))
        .agg(
            F.min("vec_id").alias("first"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
    )
    load_axes = share(vectors.sparkSession, _compute_principal_axes(distinct_df))
    bucketed_df = materialize(
        _assign_projection_buckets(
            distinct_df, load_axes, math.sqrt(2 - 2 * threshold + COSINE_TOLERANCE)
        ),
        replacing=distinct_df,
    )
    matches_df = materialize(
        _compare_tiles(bucketed_df, load_axes, threshold, tile_numbers)
    )

    match_counts_df = matches_df.groupBy(*_FINGERPRINT_COLUMNS).agg(
        F.sum("partners").alias("partners")
    )
    totals_df = bucketed_df.join(match_counts_df, _FINGERPRINT_COLUMNS, "left")
    totals_df = totals_df.selectExpr(
        *_FINGERPRINT_COLUMNS, "first", "copies - 1 + coalesce(partners, 0) AS n_links"
    )
    link_counts_df = skew_join(
        hashed_df.select("vec_id", *_FINGERPRINT_COLUMNS),
        totals_df,
        _FINGERPRINT_COLUMNS,
        "left",
    )
    link_counts_df = materialize(
        link_counts_df.selectExpr("vec_id", "first", "coalesce(n_links, 0) AS n_links"),
        replacing=bucketed_df,
    )
    edges_df = (
        matches_df.selectExpr("first AS high", "low")
        .union(link_counts_df.select("vec_id", "first"))
        .filter("high > low")
    )
    components_df = assign_components(
        link_counts_df.drop("first"), "vec_id", component_stars(edges_df)
    )
    release(matches_df)
    return components_df


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(embeddings).to_numpy().reshape(len(embeddings), -1)


def _compute_principal_axes(distinct_df: DataFrame) -> dict[int, np.ndarray]:
    """Return the principal axes of the normalized vectors with the most common dimension, keyed by that dimension.

    Vectors of other dimensions are compared in their original coordinates, which is still exact but prunes less.
    """
    dim = distinct_df.agg(mode("length", deterministic=True)).first()[0]
    if dim is None:
        return {}

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            augmented = np.pad(
                normalize_rows(_to_matrix(batch["embedding"])),
                ((0, 0), (0, 1)),
                constant_values=1,
            )
            moments += augmented.T @ augmented
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "moment": moments.ravel()}
        )

    embeddings_df = distinct_df.filter(col("length") == dim).select("embedding")
    moments_df = (
        embeddings_df.mapInArrow(compute_moments, "cell long, moment double")
        .groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
    )
    moments = (
        moments_df.toArrow()
        .sort_by("cell")["moment"]
        .to_numpy()
        .reshape(dim + 1, dim + 1)
    )
    scatter = (
        moments[:-1, :-1]
        - np.outer(moments[-1, :-1], moments[-1, :-1]) / moments[-1, -1]
    )
    return {dim: np.linalg.eigh(scatter).eigenvectors[:, ::-1].copy()}


def _assign_projection_buckets(
    distinct_df: DataFrame, load_axes: Callable[[], dict], bucket_width: float
) -> DataFrame:
    @arrow_udf("long")
    def compute_bucket(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        axes = load_axes()
        for embeddings in batches:
            dims = pc.list_value_length(embeddings).to_numpy()
            projections = np.zeros(len(embeddings))
            for dim in np.unique(dims):
                unit_vectors = normalize_rows(
                    _to_matrix(embeddings.filter(dims == dim))
                )
                projections[dims == dim] = (
                    unit_vectors @ axes[dim][:, 0]
                    if dim in axes
                    else unit_vectors[:, 0]
                )
            yield pa.array(np.floor(projections / bucket_width).astype(np.int64))

    return distinct_df.withColumn("slab", compute_bucket("embedding"))


def _compare_tiles(
    bucketed_df: DataFrame,
    load_axes: Callable[[], dict],
    threshold: float,
    tile_numbers: int,
) -> DataFrame:
    """Return the link count (`partners`) and smallest reachable id (`low`) of each linked vector, per tile pair.

    Each label's tiles are numbered in bucket order, so a tile is compared with tiles `lowest` through `highest`.
    """

    def compare_tile_pair(tile_pair: pa.Table) -> pa.Table:
        tile_pair = tile_pair.sort_by("first")
        matrix = _to_matrix(tile_pair["embedding"])
        copies = tile_pair["copies"].to_numpy()
        is_left = pc.equal(tile_pair["tile"], tile_pair["left"]).to_numpy()
        left_indices = np.flatnonzero(is_left)
        right_indices = np.flatnonzero(~is_left)
        link_counts = np.zeros(len(tile_pair), np.int64)
        components = np.arange(len(tile_pair))
        is_same_tile = tile_pair["left"][0] == tile_pair["right"][0]
        if is_same_tile or (len(left_indices) and len(right_indices)):
            axes = load_axes().get(matrix.shape[1])
            for rows, columns in find_similar_pairs(
                matrix[left_indices],
                None if is_same_tile else matrix[right_indices],
                axes,
                threshold,
            ):
                src = left_indices[rows]
                dst = (left_indices if is_same_tile else right_indices)[columns]
                np.add.at(link_counts, src, copies[dst])
                np.add.at(link_counts, dst, copies[src])
                union_components(components, src, dst)
        result = tile_pair.select([*_FINGERPRINT_COLUMNS, "first"]).append_column(
            "partners", pa.array(link_counts)
        )
        return result.append_column("low", tile_pair["first"].take(components)).filter(
            link_counts > 0
        )

    bucket_keys = ["label", "length", "slab"]
    bucket_window = Window.partitionBy("label", "length").orderBy("slab")
    tile_ranges_df, metrics = materialize_with_metrics(
        bucketed_df.groupBy(*bucket_keys)
        .agg(ceil(F.sum("length") / tile_numbers).alias("tiles"))
        .withColumn("base", F.sum("tiles").over(bucket_window) - col("tiles"))
        .withColumn("lowest", F.min("base").over(bucket_window.rangeBetween(-1, 0)))
        .withColumn(
            "highest",
            F.max(col("base") + col("tiles") - 1).over(
                bucket_window.rangeBetween(0, 1)
            ),
        ),
        meetings=expr("sum(tiles * (highest - lowest + 2) / 2)"),
    )
    tile_pair_keys = ["label", "length", "left", "right"]
    tile_pairs_df = (
        skew_join(bucketed_df, tile_ranges_df, bucket_keys)
        .selectExpr(
            "*",
            "base + pmod(hash, tiles) AS tile",
            "explode(sequence(lowest, highest)) AS other",
        )
        .withColumns(
            {"left": least("tile", "other"), "right": greatest("tile", "other")}
        )
        .select(
            *tile_pair_keys,
            *_FINGERPRINT_COLUMNS,
            "tile",
            "first",
            "copies",
            "embedding",
        )
        .repartition(
            get_task_count(bucketed_df.sparkSession, metrics["meetings"] or 0),
            *tile_pair_keys,
        )
    )
    return tile_pairs_df.groupBy(*tile_pair_keys).applyInArrow(
        compare_tile_pair, _MATCH_SCHEMA
    )
