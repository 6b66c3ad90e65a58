"""Skew and partitioning tests for tag features: no task should process a large share of the tracks."""

from tests.compare import assert_rows_equal
from tests.samples import create_input_df, write_inputs
from tests.test_skew import max_partition_share
from trackmart.learning import popularity
from trackmart.learning.jobs import popularity_regression
from trackmart.operators.partitions import ROWS_PER_TASK, spread
from trackmart.session import temporary_settings


def test_hot_tag_does_not_skew_effects_join(spark):
    profiles = spark.range(0, 40_000, 1, 8).selectExpr(
        "id", "IF(id % 2 = 0, -1, id) AS tag"
    )
    effects = profiles.filter("tag != 1").groupBy("tag").count().toDF("tag", "tracks")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = popularity._with_effects(profiles, effects).localCheckpoint()
    assert max_partition_share(joined.filter("tag = -1")) < 0.2
    assert_rows_equal(
        joined.groupBy("tracks").count(), [(20_000, 20_000), (1, 19_999), (None, 1)]
    )


def test_tags_rare_or_unseen_in_training_do_not_skew_effects_join(spark):
    profiles = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, id, -(id % 3)) AS tag"
    )
    effects = profiles.filter("tag != -2").selectExpr("tag", "1L AS tracks").distinct()
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = popularity._with_effects(profiles, effects).localCheckpoint()
    assert max_partition_share(joined.filter("tag = -1")) < 0.2
    assert max_partition_share(joined.filter("tag = -2")) < 0.2
    actual = (
        joined.selectExpr("least(tag, 0) AS tag", "tracks")
        .groupBy("tag", "tracks")
        .count()
    )
    assert_rows_equal(actual, [(0, 1, 20_000), (-1, 1, 20_000), (-2, None, 20_000)])


def test_rare_tag_join_partitions_scale_with_row_count(spark):
    row_count = 3 * ROWS_PER_TASK
    profiles = spark.range(row_count).selectExpr("id DIV 3 AS tag")
    effects = spark.range(0, ROWS_PER_TASK, 2).selectExpr("id AS tag", "3L AS tracks")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "2",
    }
    with temporary_settings(spark, settings):
        joined = popularity._with_effects(profiles, effects).localCheckpoint()
    assert max_partition_share(joined) * row_count < 1.1 * ROWS_PER_TASK
    assert_rows_equal(
        joined.groupBy("tracks").count(), [(3, row_count // 2), (None, row_count // 2)]
    )


def test_track_tags_and_facts_are_aggregated_in_one_shuffle(spark, capsys):
    rows = [
        {
            "track_uri": "a",
            "artist_names": "Ann, Bo",
            "artist_genres": "pop, ,pop",
            "popularity": 10,
        },
        {
            "track_uri": "a",
            "artist_names": "Bo",
            "artist_genres": "rock,pop",
            "label": " ",
            "popularity": 30,
        },
        {"track_uri": "1", "popularity": 5},
        {"artist_names": "Cy"},
    ]
    profiles = popularity.TagModel(popularity.POPULARITY, "unused").profiles(
        create_input_df(spark, "live_tracks", rows)
    )
    profiles.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    expected = [("a", kind, 30, 2) for kind in ("lead", "artist", "genre")]
    expected += [("a", "explicit", 30, 1), ("1", "explicit", None, 1)]
    assert_rows_equal(
        profiles.groupBy("track_uri", "kind", "outcome").count(), expected
    )


def test_regression_feature_partitions_scale_with_tag_count(
    spark, tmp_path, monkeypatch
):
    partition_counts = []

    def spread_into_small_partitions(df, row_count, *keys):
        repartitioned = spread(df, row_count, *keys, rows_per_task=10)
        partition_counts.append(repartitioned.rdd.getNumPartitions())
        return repartitioned

    expected_partitions = 2 * spark.sparkContext.defaultParallelism
    rows = [
        {"track_uri": f"{i}x", "label": str(i % 4), "popularity": i % 4 * 20}
        for i in range(5 * expected_partitions)
    ]
    data_dir = write_inputs(tmp_path, live_tracks=rows)
    expected = popularity_regression(spark, data_dir)
    monkeypatch.setattr(popularity, "spread", spread_into_small_partitions)
    assert_rows_equal(popularity_regression(spark, data_dir), expected)
    assert partition_counts == [expected_partitions]
