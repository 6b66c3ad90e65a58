"""Artist segmentation by k-means clustering of career profiles."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, count, inline, lit, posexplode

from trackmart.catalog import (
    count_artists_per_track,
    track_artists,
    aggregate_track_facts,
)
from trackmart.operators.joins import skew_join

NUM_SEGMENTS = 8
ARTISTS_PER_TASK = 200_000
MIN_TASKS = 4

# Feature names and their SQL expressions, before standardization.
FEATURES = {
    "log_track_count": "ln(track_count)",
    "avg_popularity": "avg_popularity",
    "avg_year": "avg_year",
    "shared_fraction": "shared_fraction",
}


def build_career_profiles(tracks: DataFrame) -> DataFrame:
    """Compute each artist's track count, mean popularity, mean release year and collaboration rate.

    Tracks with a null popularity or release year are excluded.
    """
    credits = track_artists(tracks)
    facts = (
        aggregate_track_facts(tracks)
        .dropna(subset=["popularity", "release_year"])
        .join(count_artists_per_track(credits), "track_uri")
    )
    return (
        skew_join(credits, facts, ["track_uri"])
        .groupBy("artist_name")
        .agg(
            F.expr("count(*) AS track_count"),
            F.expr("avg(popularity) AS avg_popularity"),
            F.expr("avg(release_year) AS avg_year"),
            F.expr("avg(int(lineup_size > 1)) AS shared_fraction"),
        )
    )


@dataclass(frozen=True)
class Segmentation:
    """Per-feature means and standard deviations, and the cluster centers in standardized units."""

    means: list[float]
    deviations: list[float]
    centers: list[list[float]]

    @classmethod
    def fit(cls, profiles: DataFrame) -> "Segmentation":
        """Fit the segmentation on the materialized output of `build_career_profiles`.

        Seeded k-means initialization depends on partitioning and row order. Partitioning and sorting by
        artist name makes the result independent of the file layout and the Spark cluster.
        """
        num_artists, means, stddevs = profiles.select(
            count("*"),
            array(
                *[
                    F.expr(f"round(coalesce(avg({expr}), 0), 9)")
                    for expr in FEATURES.values()
                ]
            ),
            array(
                *[
                    F.expr(f"round(coalesce(stddev_pop({expr}), 0), 9)")
                    for expr in FEATURES.values()
                ]
            ),
        ).first()
        single_segment = cls(means, stddevs, [[0.0] * len(FEATURES)])
        if num_artists < 2:
            return single_segment
        features = (
            profiles.repartition(
                max(num_artists // ARTISTS_PER_TASK, MIN_TASKS), "artist_name"
            )
            .sortWithinPartitions("artist_name")
            .select(array_to_vector(single_segment.point()).alias("features"))
        )
        # The block solver fails if there are fewer distinct points than segments.
        model = KMeans(
            k=NUM_SEGMENTS, seed=0, maxIter=100, tol=0.005, solver="row"
        ).fit(features)
        return cls(
            means, stddevs, sorted(center.tolist() for center in model.clusterCenters())
        )

    def point(self) -> Column:
        """Return an artist's standardized feature array. Zero-variance features are set to 0."""
        return array(
            *[
                F.expr(f"({expr} - {mean}D) / {stddev}D" if stddev else "0D")
                for expr, mean, stddev in zip(
                    FEATURES.values(), self.means, self.deviations
                )
            ]
        )

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add a `segment` column with the index of the nearest cluster center."""
        squared_distances = [
            F.expr(
                " + ".join(
                    f"pow(point[{axis}] - {value}D, 2)"
                    for axis, value in enumerate(center)
                )
            )
            for center in self.centers
        ]
        return (
            profiles.withColumn("point", self.point())
            .withColumn("distances", array(*squared_distances))
            .selectExpr(
                *profiles.columns,
                "int(array_position(distances, array_min(distances)) - 1) AS segment",
            )
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per segment and feature, with the standardized `center` and the scaling parameters."""
        return (
            spark.range(0, 1, 1, 1)
            .select(
                posexplode(array(*map(lit, self.centers))).alias("segment", "point")
            )
            .select(
                "segment",
                inline(
                    arrays_zip(
                        lit(list(FEATURES)),
                        "point",
                        lit(self.means),
                        lit(self.deviations),
                    )
                ),
            )
            .toDF("segment", "feature", "center", "mean", "deviation")
        )
