"""Infer missing artist genres from co-occurrence, and mine association rules between genres."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from trackmart.feeds.lookups import get_latest_genres, to_artist_uri
from trackmart.functions.lists import joined
from trackmart.learning.evaluation import data_split
from trackmart.operators.joins import skew_join
from trackmart.operators.partitions import spread
from trackmart.operators.rows import explode_comma_list, union_all
from trackmart.sources.scratch import materialize, materialize_with_metrics

RULE_MIN_ARTISTS = 3
RULE_INVERSE_MIN_SUPPORT = 1_000
RULE_MIN_CONFIDENCE = 0.5
# Target number of artists per salt bucket. A context's vote map is replicated once per bucket.
ARTISTS_PER_TILE = 256
# A vote entry takes 12 bytes in a vote map, and about 100 bytes during aggregation.
VOTES_DELIVERED_PER_TASK = 4_000_000
VOTES_ADDED_PER_TASK = 1_000_000

_CONTEXT_KINDS = ("track_uri", "album_uri", "added_by")
_CONTEXT_KEY = ["kind", "context"]


def split_artists(artist_lookups: DataFrame) -> DataFrame:
    """Return each artist's latest `genres` and `data_split`, which is 'unlabeled' for artists without genres."""
    split = when(size("genres") == 0, "unlabeled").otherwise(data_split("artist_id"))
    return get_latest_genres(artist_lookups).withColumns(
        {"data_split": split, "artist_uri": to_artist_uri("artist_id")}
    )


def infer_genres(artists: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return `predicted_genre` and `baseline_genre` for each non-training artist from `split_artists`.

    An artist's tracks, albums and curators are their *contexts*. Each context votes for genres in proportion to
    their share among its training artists, which avoids an artist self-join. Votes are stored as integer millionths
    so that sums do not depend on aggregation order. Artists without votes fall back to the most frequent genre.

    An active curator can vote for hundreds of genres, so votes are shuffled as one map per context (`ballot`).
    The maps are exploded only in the task that sums an artist's votes, and the task count scales with the
    number of vote entries.
    """
    # `place` ranks genres from most to least frequent and serves as the tiebreaker.
    genre_ranks = materialize(
        artists.filter("data_split = 'train'")
        .selectExpr("explode(genres) AS genre")
        .groupBy("genre")
        .count()
        .orderBy(desc("count"), "genre")
        .select("genre", monotonically_increasing_id().alias("place"))
    )
    members, metrics = materialize_with_metrics(
        _get_context_members(artists, tracks), genres=F.sum(array_size("genres"))
    )
    context_votes, metrics = materialize_with_metrics(
        _count_context_votes(
            members.filter("genres IS NOT NULL"), genre_ranks, metrics["genres"] or 0
        ),
        votes=expr("sum(receivers * size(ballot))"),
    )
    top_ranks = _select_top_genre_ranks(
        members.filter("genres IS NULL"), context_votes, metrics["votes"] or 0
    )
    top_genres = skew_join(top_ranks, genre_ranks, ["place"])
    return (
        artists.filter("data_split != 'train'")
        .join(
            top_genres.selectExpr("artist_id", "genre AS winner"), "artist_id", "left"
        )
        .withColumn(
            "baseline_genre", genre_ranks.selectExpr("min_by(genre, place)").scalar()
        )
        .filter("baseline_genre IS NOT NULL")
        .selectExpr(
            "artist_id",
            "data_split",
            "coalesce(winner, baseline_genre) AS predicted_genre",
            "baseline_genre",
        )
    )


def _get_context_members(artists: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return the artists of each context that has both training and non-training artists.

    `voters` and `receivers` hold the context's training and non-training artist counts. `genres` is set only
    for training artists, and `artist_id` only for non-training artists.
    """
    track_artists = explode_comma_list(tracks, "artist_uri", "artist_uri")
    artist_contexts = union_all(
        track_artists.selectExpr(
            "artist_uri", f"{kind_id} AS kind", f"{context_col} AS context"
        )
        .dropna()
        .distinct()
        for kind_id, context_col in enumerate(_CONTEXT_KINDS)
    )
    masked_artists = artists.selectExpr(
        "artist_uri",
        "IF(data_split = 'train', genres, NULL) AS genres",
        "IF(data_split = 'train', NULL, artist_id) AS artist_id",
    )
    members = materialize(
        skew_join(artist_contexts, masked_artists, ["artist_uri"]).drop("artist_uri")
    )
    counts = members.groupBy(*_CONTEXT_KEY).agg(
        expr("count(genres) AS voters"), expr("count(artist_id) AS receivers")
    )
    return skew_join(
        members, counts.filter("voters > 0 AND receivers > 0"), _CONTEXT_KEY
    )


def _count_context_votes(
    train_members: DataFrame, genre_ranks: DataFrame, num_genre_rows: int
) -> DataFrame:
    """Aggregate each context's votes into `ballot`, a map from genre rank to vote weight."""
    member_genres = train_members.select(
        *_CONTEXT_KEY, "voters", "receivers", explode("genres").alias("genre")
    )
    member_genre_ranks = skew_join(member_genres, genre_ranks, ["genre"]).drop("genre")
    return (
        spread(member_genre_ranks, num_genre_rows, *_CONTEXT_KEY, "place")
        .groupBy(*_CONTEXT_KEY, "voters", "receivers", "place")
        .count()
        .groupBy(*_CONTEXT_KEY, "receivers")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(place, int(count * 1000000 DIV (voters + 1))))) AS ballot"
            )
        )
    )


def _select_top_genre_ranks(
    target_members: DataFrame, context_votes: DataFrame, votes: int
) -> DataFrame:
    """Return the rank (`place`) of each artist's top-voted genre, salting the join to split large contexts across tasks."""
    num_buckets = ceil(col("receivers") / ARTISTS_PER_TILE)
    salted_key = [*_CONTEXT_KEY, "tile"]
    salted = target_members.select(
        *_CONTEXT_KEY,
        "artist_id",
        pmod(xxhash64("artist_id"), num_buckets).alias("tile"),
    )
    replicated = context_votes.select(
        *_CONTEXT_KEY,
        "ballot",
        explode(sequence(lit(0), num_buckets - 1)).alias("tile"),
    )
    salted, replicated = (
        spread(df, votes, *salted_key, rows_per_task=VOTES_DELIVERED_PER_TASK)
        for df in (salted, replicated)
    )
    artist_votes = salted.join(replicated.hint("merge"), salted_key).select(
        "artist_id", "ballot"
    )
    return (
        spread(artist_votes, votes, "artist_id", rows_per_task=VOTES_ADDED_PER_TASK)
        .selectExpr("artist_id", "explode(ballot) AS (place, votes)")
        .groupBy("artist_id", "place")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("artist_id")
        .agg(expr("min_by(place, struct(-votes, place)) AS place"))
    )


def evaluate_genre_inference(predictions: DataFrame, artists: DataFrame) -> DataFrame:
    """Compute the test-set hit rates of the predicted genre and the most-frequent-genre baseline."""
    test_predictions = predictions.filter("data_split = 'test'").join(
        artists.select("artist_id", "genres"), "artist_id"
    )
    return test_predictions.selectExpr(
        "count(*) AS test_artists",
        "avg(int(array_contains(genres, predicted_genre))) AS hit_rate",
        "avg(int(array_contains(genres, baseline_genre))) AS baseline_hit_rate",
    )


def mine_association_rules(artist_lookups: DataFrame) -> DataFrame:
    """Mine genre association rules that meet the minimum support and confidence, using parallel FP-growth."""
    transactions, metrics = materialize_with_metrics(
        get_latest_genres(artist_lookups).filter("size(genres) > 0").select("genres"),
        artists=count("*"),
    )
    num_artists = max(metrics["artists"], 1)
    min_artists = max(
        RULE_MIN_ARTISTS, math.ceil(num_artists / RULE_INVERSE_MIN_SUPPORT)
    )
    # FPGrowth rounds minSupport * count up, so subtract 0.5 to get exactly `min_artists` despite floating-point error.
    fp_growth = FPGrowth(
        itemsCol="genres",
        minSupport=min((min_artists - 0.5) / num_artists, 1.0),
        numPartitions=transactions.sparkSession.sparkContext.defaultParallelism,
    )
    itemsets = materialize(
        fp_growth.fit(transactions).freqItemsets.selectExpr(
            "sort_array(items) AS genres", "freq"
        )
    )
    genre_counts = itemsets.filter("size(genres) = 1").selectExpr(
        "genres[0] AS implied_genre", "freq AS bearers"
    )
    return (
        itemsets.filter(f"freq >= {min_artists}")
        .selectExpr(
            "genres", "explode(genres) AS implied_genre", "freq AS artist_count"
        )
        .withColumn("genres", expr("array_remove(genres, implied_genre)"))
        .join(itemsets, "genres")
        .withColumns(
            {
                "given_genres": joined("genres"),
                "confidence": expr("artist_count / freq"),
            }
        )
        .filter(col("confidence") >= RULE_MIN_CONFIDENCE)
        .join(genre_counts, "implied_genre")
        .selectExpr(
            "given_genres",
            "implied_genre",
            "artist_count",
            "confidence",
            f"confidence / (bearers / {num_artists}) AS lift",
        )
    )
