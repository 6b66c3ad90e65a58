"""Tests that genre vote aggregation is exact and keeps task sizes bounded under curator skew."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, spark_partition_id

from tests.compare import assert_rows_equal
from tests.samples import make_artist_lookups, create_input_df
from trackmart.learning import genres
from trackmart.operators.partitions import spread


@pytest.mark.parametrize("newcomers", [300, 900])
def test_skewed_curator_votes_are_aggregated_in_bounded_partitions(
    spark, monkeypatch, newcomers
):
    votes_per_partition = []

    def spread_spy(df, *args, **kwargs):
        partitioned_df = spread(df, *args, **kwargs)
        if partitioned_df.columns == ["artist_id", "ballot"]:
            votes_per_partition.extend(
                row[1]
                for row in partitioned_df.groupBy(spark_partition_id())
                .agg(F.sum(size("ballot")))
                .collect()
            )
        return partitioned_df

    monkeypatch.setattr(genres, "spread", spread_spy)
    monkeypatch.setattr(genres, "VOTES_ADDED_PER_TASK", 1500)
    labeled = {f"{i}x": [f"genre {i:02}"] for i in range(50)}
    unlabeled = {f"new{i}": [] for i in range(newcomers)}
    additions = [
        {"artist_uri": f"music:artist:{artist_id}", "added_by": "busy"}
        for artist_id in labeled | unlabeled
    ]
    duet = {"artist_uri": "music:artist:new0, music:artist:7x", "track_uri": "duet"}
    lookups = make_artist_lookups(
        labeled | unlabeled | {"absent": ["genre 30", "genre 20"]}
    )

    artists_df = genres.split_artists(create_input_df(spark, "artist_details", lookups))
    result_df = genres.infer_genres(
        artists_df, create_input_df(spark, "live_tracks", [*additions, duet])
    )
    expected = dict.fromkeys(unlabeled, "genre 20") | {"new0": "genre 07"}
    assert_rows_equal(
        result_df.select("artist_id", "predicted_genre"), expected.items()
    )
    curator_votes = newcomers * len(labeled)
    duet_votes = 1
    assert sum(votes_per_partition) == curator_votes + duet_votes
    assert max(votes_per_partition) <= 3000
