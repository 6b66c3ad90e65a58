"""Jobs that fit a model, save it with its evaluation metrics, and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from trackmart.learning import embeddings, genres, popularity, recommendations
from trackmart.learning.evaluation import save_metrics_report
from trackmart.learning.segments import Segmentation, build_career_profiles
from trackmart.sources.inputs import read_all_tracks, read_input
from trackmart.sources.scratch import materialize
from trackmart.sources.warehouse import Warehouse


def popularity_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict every track's popularity from its artists, genres, album, label and year."""
    warehouse = Warehouse(spark, output_dir)
    predictions = _fit_and_predict(
        "popularity_regression", popularity.POPULARITY, data_dir, warehouse
    )
    save_metrics_report(
        warehouse, "popularity_regression", popularity.evaluate_regression(predictions)
    )
    return predictions.withColumnRenamed("prediction", "predicted_popularity")


def popular_track_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Use track metadata to predict the probability that each track's popularity exceeds 50."""
    warehouse = Warehouse(spark, output_dir)
    predictions = _fit_and_predict(
        "popular_track_classifier", popularity.IS_POPULAR, data_dir, warehouse
    )
    save_metrics_report(
        warehouse,
        "popular_track_classifier",
        popularity.evaluate_classifier(predictions),
    )
    return predictions.withColumnRenamed("prediction", "probability")


def genre_inference(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a genre for unlabeled artists, and for test artists to evaluate the model."""
    warehouse = Warehouse(spark, output_dir)
    artists = materialize(
        genres.split_artists(read_input(spark, data_dir, "artist_details"))
    )
    predictions = genres.infer_genres(artists, read_all_tracks(spark, data_dir))
    saved_predictions = warehouse.table("genre_inference").replace(predictions)
    save_metrics_report(
        warehouse,
        "genre_inference",
        genres.evaluate_genre_inference(saved_predictions, artists),
    )
    return saved_predictions.drop("baseline_genre")


def genre_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between artist genres to suggest missing tags."""
    return genres.mine_association_rules(read_input(spark, data_dir, "artist_details"))


def artist_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster artists into eight segments by track count, popularity, release year and collaboration rate."""
    profiles = materialize(build_career_profiles(read_all_tracks(spark, data_dir)))
    segmentation = Segmentation.fit(profiles)
    Warehouse(spark, output_dir).table("artist_segment_centers").replace(
        segmentation.to_frame(spark)
    )
    return segmentation.assign(profiles)


def curator_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend 20 unseen tracks to each curator based on their history."""
    warehouse = Warehouse(spark, output_dir)
    interactions = materialize(
        recommendations.split_interactions(read_all_tracks(spark, data_dir))
    )
    candidates = materialize(recommendations.generate_candidates(interactions))
    recommended = warehouse.table("curator_recommendations").replace(
        recommendations.rank_recommendations(candidates)
    )
    save_metrics_report(
        warehouse,
        "curator_recommendations",
        recommendations.quality(interactions, candidates, recommended),
    )
    return recommended


def artist_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Learn a unit-length embedding and 2D coordinates per artist from shared collaborators, genres and curators."""
    vectors = embeddings.compute_artist_embeddings(
        read_all_tracks(spark, data_dir), read_input(spark, data_dir, "artist_details")
    )
    return Warehouse(spark, output_dir).table("artist_embeddings").replace(vectors)


def _fit_and_predict(
    model_name: str, target: popularity.Target, data_dir: str, warehouse: Warehouse
) -> DataFrame:
    model = popularity.TagModel(target, warehouse.path("models", model_name))
    profiles = materialize(model.profiles(read_all_tracks(warehouse.spark, data_dir)))
    model.fit_tag_effects(profiles)
    features = materialize(model.features(profiles))
    model.fit_weights(features)
    return warehouse.table(model_name).replace(model.predict(features))
