"""Regression and classification models that predict track popularity from metadata.

Artists, albums and labels have too high a cardinality to one-hot encode in a dense model. Each such *tag*
is instead target-encoded by joining a table of training statistics that grows with the catalog. A small
linear model then combines these tag effects with a few numeric features. The encoding is leave-one-out:
a training track's own outcome is excluded from its features, so the weights generalize to unseen tracks.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, avg, collect_set, flatten, inline

from trackmart.catalog import MAX_POPULARITY, aggregate_track_facts
from trackmart.learning.evaluation import data_split
from trackmart.operators.joins import lookup_join
from trackmart.operators.partitions import spread
from trackmart.sources import folders

_ARTISTS_EXPR = "split(coalesce(artist_uri, artist_names), ',')"
# Maps each tag kind to an expression for its values in a row. A track's tags are the union over its rows.
_TAG_EXPRS = {
    "lead": f"slice({_ARTISTS_EXPR}, 1, 1)",
    "artist": _ARTISTS_EXPR,
    "genre": "split(artist_genres, ',')",
    "album": "array(album_uri)",
    "label": "array(label)",
    "explicit": "array(coalesce(string(explicit), 'unknown'))",
}
# Each feature is an aggregate over a track's tags.
_FEATURE_EXPRS = [
    *[f"avg(effect) FILTER (WHERE kind = '{kind}')" for kind in _TAG_EXPRS],
    "ln(1 + max(others) FILTER (WHERE kind = 'lead'))",
    "double(count_if(kind = 'artist') > 1)",
    "least(greatest(coalesce(max(release_year) - 2000, 0), -100), 100) / 10",
]
# Smoothing pseudo-count: a tag's effect is shrunk as if it had this many extra tracks at the global mean.
PRIOR_TRACKS = 1
# Coarse enough to mask differences caused by nondeterministic floating-point summation order.
DECIMALS = 4
# A tag is common if it accounts for at least 1/N of all track-tag rows, so there are at most N common tags.
MAX_COMMON_TAGS = 10_000


@dataclass(frozen=True)
class Target:
    """A target column from `catalog.aggregate_track_facts`, with its distribution family and maximum value."""

    column: str
    family: str
    maximum: float


POPULARITY = Target("popularity", "gaussian", MAX_POPULARITY)
IS_POPULAR = Target("is_popular", "binomial", 1)


@dataclass(frozen=True)
class TagModel:
    """A model of `target`. Its tag effects and weights are saved under `path` when fitted and loaded on use."""

    target: Target
    path: str

    def profiles(self, tracks: DataFrame) -> DataFrame:
        """Return one row per track and tag. `outcome` is the target for training tracks and null otherwise."""
        tags = array_distinct(flatten(collect_set("tags"))).alias("tags")
        return (
            aggregate_track_facts(tracks.withColumn("tags", _tags()), tags)
            .select("track_uri", inline("tags"), self.target.column, "release_year")
            .withColumn("data_split", data_split("track_uri"))
            .withColumn(
                "outcome",
                F.expr(f"IF(data_split = 'train', int({self.target.column}), NULL)"),
            )
        )

    def fit_tag_effects(self, profiles: DataFrame) -> None:
        """Compute and save per-tag target statistics from the training tracks."""
        training = profiles.filter("outcome IS NOT NULL")
        tag_stats = training.groupBy("tag").agg(
            F.expr("count(*) AS tracks"), F.expr("sum(outcome) AS total")
        )
        global_mean = (
            training.select("track_uri", "outcome")
            .distinct()
            .select(avg("outcome"))
            .scalar()
        )
        folders.write_parquet(
            tag_stats.withColumn("mean", global_mean), f"{self.path}/tag_effects"
        )

    def features(self, profiles: DataFrame) -> DataFrame:
        """Build each track's `features` array. Missing values and unseen tags default to 0.

        To score tracks that the model was not fitted to, set their `outcome` to null.
        """
        effects = profiles.sparkSession.read.parquet(f"{self.path}/tag_effects")
        feature_exprs = ", ".join(f"coalesce({expr}, 0)" for expr in _FEATURE_EXPRS)
        group_keys = ["track_uri", "data_split", self.target.column, "outcome"]
        encoded = (
            _with_effects(profiles, effects)
            .withColumn("others", F.expr("tracks - int(outcome IS NOT NULL)"))
            .withColumn(
                "effect",
                F.expr(
                    f"(total - coalesce(outcome, 0) - others * mean) / (others + {PRIOR_TRACKS})"
                ),
            )
            .select(*group_keys, "release_year", "kind", "others", "effect")
        )
        repartitioned = spread(encoded, profiles.count(), "track_uri")
        return repartitioned.groupBy(*group_keys).agg(
            F.expr(f"array({feature_exprs}) AS features")
        )

    def fit_weights(self, features: DataFrame) -> None:
        """Fit the linear model on the training tracks' `features` and save it."""
        examples = features.filter("outcome IS NOT NULL").select("features", "outcome")
        # An all-zero example at each end of the target range keeps the fit well-defined with few or no tracks.
        synthetic_examples = features.sparkSession.range(0, 2, 1, 1).selectExpr(
            f"array_repeat(0D, {len(_FEATURE_EXPRS)}) AS features",
            f"int(id * {self.target.maximum}) AS outcome",
        )
        regression = GeneralizedLinearRegression(
            family=self.target.family, labelCol="outcome", regParam=1e-5, tol=1e-4
        )
        model = regression.fit(
            examples.union(synthetic_examples).withColumn(
                "features", array_to_vector("features")
            )
        )
        model.write().overwrite().save(f"{self.path}/weights")

    def predict(self, features: DataFrame) -> DataFrame:
        """Return each track's `data_split`, target and `prediction`."""
        model = GeneralizedLinearRegressionModel.load(f"{self.path}/weights")
        return model.transform(
            features.withColumn("features", array_to_vector("features"))
        ).selectExpr(
            "track_uri",
            "data_split",
            self.target.column,
            f"round(least(greatest(prediction, 0), {self.target.maximum}), {DECIMALS}) AS prediction",
        )


def evaluate_regression(predictions: DataFrame) -> DataFrame:
    """Compute the test-set RMSE of the model and of a baseline that always predicts the training mean."""
    training_mean = (
        predictions.filter("data_split = 'train'").select(avg("popularity")).scalar()
    )
    test = predictions.filter(
        "data_split = 'test' AND popularity IS NOT NULL"
    ).withColumn("mean", training_mean)
    return test.selectExpr(
        "count(*) AS test_tracks",
        "sqrt(avg(pow(prediction - popularity, 2))) AS rmse",
        "sqrt(avg(pow(mean - popularity, 2))) AS baseline_rmse",
    )


def evaluate_classifier(predictions: DataFrame) -> DataFrame:
    """Compute the test-set ROC AUC, mean predicted probability and observed positive rate.

    Probabilities are rounded to `DECIMALS` places, so the running-sum window covers at most 10,001 rows.
    """
    counts_by_score = (
        predictions.filter("data_split = 'test' AND is_popular IS NOT NULL")
        .groupBy("data_split", "prediction")
        .agg(
            F.expr("count_if(is_popular) AS popular"),
            F.expr("count_if(NOT is_popular) AS others"),
        )
        .withColumn(
            "others_so_far",
            F.sum("others").over(
                Window.partitionBy("data_split").orderBy("prediction")
            ),
        )
    )
    return counts_by_score.selectExpr(
        "coalesce(sum(popular + others), 0) AS test_tracks",
        "try_divide(sum(popular * (others_so_far - others / 2)), double(sum(popular)) * sum(others)) AS roc_area",
        "sum(prediction * (popular + others)) / sum(popular + others) AS mean_probability",
        "sum(popular) / sum(popular + others) AS popular_share",
    )


def _tags() -> Column:
    """Build a row's non-empty array of (`kind`, `tag`) structs, where `tag` is a hash of the kind and a value."""
    tag_arrays = ", ".join(
        f"""transform(
            filter({values_expr}, value -> trim(value) != ''),
            value -> named_struct('kind', '{kind}', 'tag', xxhash64('{kind}', trim(value))))"""
        for kind, values_expr in _TAG_EXPRS.items()
    )
    return F.expr(f"flatten(array_compact(array({tag_arrays})))")


def _with_effects(profiles: DataFrame, effects: DataFrame) -> DataFrame:
    """Left join `effects` on `tag`. Common tags are broadcast, since shuffling them would cause severe skew."""
    return lookup_join(profiles, effects, "tag", MAX_COMMON_TAGS)
