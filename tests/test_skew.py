"""Query plan tests for skew handling, column pruning and predicate pushdown."""

import pytest
from pyspark.sql.functions import expr, rand, spark_partition_id, xxhash64

from tests.samples import create_input_df, make_tracks
from trackmart.models import artists, genres, tracks
from trackmart.operators.joins import skew_join
from trackmart.operators.pairs import tiled_join
from trackmart.operators.ranking import top_per_group
from trackmart.quality import jobs as quality
from trackmart.sources.inputs import read_all_tracks, read_input

ROW_COUNT = 300_000


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with AQE thresholds scaled down so small datasets trigger skew handling."""
    session = spark.newSession()
    settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def max_partition_share(df) -> float:
    partition_counts_df = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    sizes = [row["count"] for row in partition_counts_df.collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_across_partitions(cluster, how):
    fact_df = cluster.range(0, ROW_COUNT, 1, 40).selectExpr(
        "IF(rand(1) < 1 / 3, -1, id) AS key", "md5(string(id)) AS payload"
    )
    dim_df = (
        cluster.range(-1, ROW_COUNT, 1, 4)
        .groupBy(expr("greatest(id, -1) AS key"))
        .count()
    )

    def measure_skew(joined_df):
        return max_partition_share(
            joined_df.filter(xxhash64(*joined_df.columns, rand(2)) != 0)
        )

    assert measure_skew(fact_df.join(dim_df, "key", how)) > 0.3
    assert measure_skew(skew_join(fact_df, dim_df, ["key"], how)) < 0.05


def test_tiled_join_splits_hot_key_with_default_settings(spark):
    members_df = spark.range(0, 3100, 1, 1).selectExpr(
        "IF(id < 3000, 0, id) AS key", "id"
    )
    assert (
        max_partition_share(
            tiled_join(members_df, members_df.toDF("key", "other"), ["key"])
        )
        < 0.2
    )


def test_collaborations_avoids_skew_for_track_with_many_artists(spark, monkeypatch):
    max_shares = []

    def spy_tiled_join(*args):
        pairs_df = tiled_join(*args)
        max_shares.append(max_partition_share(pairs_df.filter("artist_a < artist_b")))
        return pairs_df

    monkeypatch.setattr(artists, "tiled_join", spy_tiled_join)
    artists.collaborations(
        create_input_df(
            spark, "live_tracks", make_tracks([[f"voice {i}" for i in range(3000)]])
        )
    )
    assert len(max_shares) == 1 and max_shares[0] < 0.2


def test_top_per_group_prunes_before_shuffle(cluster, plan_of):
    df = cluster.range(0, 100, 1, 4).selectExpr("id", "id > 50 AS key")
    assert "20, Partial" in plan_of(top_per_group(df, ["key"], ["id"], 20, "place"))


def test_models_prune_columns_and_push_down_filters(spark, small_data, plan_of):
    summary_df = genres.summary(read_all_tracks(spark, small_data))
    assert (
        plan_of(summary_df).count(
            "ReadSchema: struct<popularity:int,artist_genres:string>"
        )
        == 2
    )
    assert "GreaterThan(popularity,50)" in plan_of(
        tracks.popular(read_input(spark, small_data, "live_tracks"))
    )


@pytest.mark.parametrize("job", [quality.lookup_backlog, quality.poll_completeness])
def test_each_page_is_parsed_once(spark, small_data, plan_of, job):
    assert plan_of(job(spark, small_data)).count("from_json") == 1
