"""Artist embeddings, computed by randomized subspace iteration over the artist-context graph.

An artist's *contexts* are their line-ups, genres and curators. Each artist is initialized with a
pseudo-random vector. Each iteration averages the vectors by context and then by artist, so artists with
similar neighborhoods get similar vectors. An iteration takes two joins and two aggregations. It never
generates artist pairs or collects a context's members, regardless of the context's size.
"""

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, desc, expr

from trackmart.feeds.lookups import get_latest_genres, get_latest_names, to_artist_uri
from trackmart.operators.joins import skew_join
from trackmart.operators.rows import (
    explode_comma_list,
    union_all,
    with_column_evaluated_once,
)
from trackmart.sources.scratch import materialize, materialize_with_metrics

DIMENSIONS = 32
NUM_ITERATIONS = 3
# Down-weights very small contexts, which would otherwise isolate their artists from the rest of the graph.
CONTEXT_SMOOTHING = 0.5

_AXIS_COLUMNS = [f"axis_{i}" for i in range(DIMENSIONS)]


def compute_artist_embeddings(
    tracks: DataFrame, artist_lookups: DataFrame
) -> DataFrame:
    """Return `artist_name`, `embedding`, `map_x` and `map_y` for each `artist_uri` in either input.

    Embeddings are L2-normalized, so their dot product equals their cosine similarity. The map coordinates
    are the projection onto the first two principal components.
    """
    memberships = materialize(_build_context_memberships(tracks, artist_lookups))
    init_exprs = [
        f"xxhash64(artist_uri, '{axis}') / pow(2, 63) AS {axis}"
        for axis in _AXIS_COLUMNS
    ]
    member_vectors = memberships.selectExpr("*", *init_exprs)
    for _ in range(NUM_ITERATIONS):
        context_vectors = _weighted_mean(member_vectors, "context", CONTEXT_SMOOTHING)
        artist_vectors = _weighted_mean(
            skew_join(memberships, context_vectors, ["context"]), "artist_uri", 0
        )
        member_vectors = skew_join(memberships, artist_vectors, ["artist_uri"])
    normalized = _normalize_vectors(
        artist_vectors.select("artist_uri", array(*_AXIS_COLUMNS).alias("vector"))
    )
    whitened = _whiten_vectors(normalized).selectExpr(
        "*", "round(vector[0], 4) AS map_x", "round(vector[1], 4) AS map_y"
    )
    return (
        _normalize_vectors(whitened)
        .join(get_latest_names(artist_lookups), "artist_uri", "left")
        .selectExpr(
            "artist_uri",
            "artist_name",
            "CAST(vector AS array<float>) AS embedding",
            "map_x",
            "map_y",
        )
    )


def find_nearest_artists(
    embeddings: DataFrame, artist_uri: str, k: int = 20
) -> DataFrame:
    """Return an artist's exact `k` nearest neighbors in a single scan of the stored embeddings."""
    is_query_artist = col("artist_uri") == artist_uri
    dot_product = "aggregate(zip_with(embedding, subject, (x, y) -> x * y), 0D, (total, term) -> total + term)"
    return (
        embeddings.filter(~is_query_artist)
        .withColumn(
            "subject", embeddings.filter(is_query_artist).select("embedding").scalar()
        )
        .filter("subject IS NOT NULL")
        .selectExpr("artist_uri", "artist_name", f"{dot_product} AS similarity")
        .orderBy(desc("similarity"), "artist_uri")
        .limit(k)
    )


def _build_context_memberships(
    tracks: DataFrame, artist_lookups: DataFrame
) -> DataFrame:
    """Return the weighted artist-context edges as `artist_uri`, `context` and `weight`.

    The weight decreases with the number of contexts of the same kind that the artist has. Each artist also
    gets a low-weight self-context, so that artists with no shared context still get a vector.
    """
    lineups = tracks.selectExpr("artist_uri AS lineup", "added_by")
    credits = explode_comma_list(lineups, "lineup", "artist_uri").filter(
        "artist_uri != ''"
    )
    artist_genres = get_latest_genres(artist_lookups).withColumn(
        "artist_uri", to_artist_uri("artist_id")
    )
    named_contexts = union_all(
        [
            credits.selectExpr(
                "artist_uri", "'lineup' AS kind", "lineup AS name"
            ).distinct(),
            credits.selectExpr(
                "artist_uri", "'curator' AS kind", "added_by AS name"
            ).distinct(),
            artist_genres.selectExpr(
                "artist_uri", "'genre' AS kind", "explode_outer(genres) AS name"
            ),
        ]
    )
    context_id = "IF(name IS NULL, NULL, xxhash64(kind, name))"
    contexts = materialize(
        named_contexts.selectExpr("artist_uri", "kind", f"{context_id} AS context")
    )
    shared_contexts = contexts.dropna().groupBy("context").count().filter("count > 1")
    shared_edges = skew_join(contexts, shared_contexts, ["context"], "left_semi")
    weights = shared_edges.groupBy("artist_uri", "kind").agg(
        expr("1 / sqrt(count(*)) AS weight")
    )
    self_edges = (
        contexts.select("artist_uri")
        .distinct()
        .selectExpr("*", "xxhash64(artist_uri) AS context", "0.1D AS weight")
    )
    return (
        skew_join(shared_edges, weights, ["artist_uri", "kind"])
        .drop("kind")
        .unionByName(self_edges)
    )


def _weighted_mean(df: DataFrame, key: str, smoothing: float) -> DataFrame:
    mean_exprs = ", ".join(
        f"sum({axis} * weight) / (sum(weight) + {smoothing}D) AS {axis}"
        for axis in _AXIS_COLUMNS
    )
    return (
        df.groupBy(key).agg(expr(f"struct({mean_exprs}) AS mean")).select(key, "mean.*")
    )


def _normalize_vectors(df: DataFrame) -> DataFrame:
    with_norms = df.withColumn(
        "norm", expr("sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))")
    )
    normalize_expr = (
        f"transform(vector, x -> IF(norm > 0, x / norm, 1 / sqrt({DIMENSIONS})))"
    )
    return with_norms.withColumn("vector", expr(normalize_expr)).drop("norm")


def _whiten_vectors(vectors: DataFrame) -> DataFrame:
    """Apply PCA whitening: project onto the principal components, center, and scale to near-equal variance.

    This corrects for the averaging, which lets the few broadest genres dominate the finer structure.
    """
    vectors, metrics = materialize_with_metrics(vectors, artists=count("*"))
    if metrics["artists"] < 2:
        return vectors
    points = vectors.select("artist_uri", array_to_vector("vector").alias("point"))
    model = PCA(k=DIMENSIONS, inputCol="point", outputCol="rotated").fit(points)
    center = (
        points.select(Summarizer.mean(col("point"))).first()[0].toArray()
        @ model.pc.toArray()
    )
    scale = 1 / np.sqrt(
        np.nan_to_num(model.explainedVariance.toArray()) + 0.1 / DIMENSIONS
    )
    axis_exprs = ", ".join(
        f"(rotated[{axis}] - {center[axis]}D) * {scale[axis]}D"
        for axis in range(DIMENSIONS)
    )
    rotated = with_column_evaluated_once(
        model.transform(points), "rotated", vector_to_array("rotated")
    )
    return rotated.selectExpr("artist_uri", f"array({axis_exprs}) AS vector")
