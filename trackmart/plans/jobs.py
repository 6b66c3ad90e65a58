"""Jobs that refresh multiple warehouse tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from trackmart.feeds.jobs import historic_load, live_load
from trackmart.models.registry import MODELS
from trackmart.plans.build import build, live_contribution, row_counts
from trackmart.plans.changes import change_counts, differences, observe_changes
from trackmart.plans.incremental import IncrementalGenreByYear
from trackmart.session import run_concurrently
from trackmart.sources.inputs import (
    read_all_tracks,
    read_validated_tracks,
    read_input,
    fingerprint_input_files,
)
from trackmart.sources.warehouse import Warehouse


def build_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Sequence[str] | None = None,
    live_table: str = "live_tracks",
    historic_table: str = "historic_tracks",
) -> DataFrame:
    """Rebuild all models, or the selected ones and their dependencies, and return each table's row count.

    The two source tables are resolved by name in the data directory, falling back to the Spark catalog.
    """
    table_names = {"live_tracks": live_table, "historic_tracks": historic_table}
    sources = {
        source: read_validated_tracks(spark, data_dir, name)
        for source, name in table_names.items()
    }
    return row_counts(
        build(sources, models or MODELS, Warehouse(spark, output_dir)), "model"
    )


def full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load both raw feeds and, if both succeed, rebuild all models. Return row counts for the 16 tables."""
    warehouse = Warehouse(spark, output_dir)
    historic_df, live_df = run_concurrently(
        spark,
        lambda: historic_load(spark, data_dir, warehouse.root),
        lambda: live_load(spark, data_dir, warehouse.root),
    )
    sources = {"historic_tracks": historic_df, "live_tracks": live_df}
    return row_counts(sources | build(sources, MODELS, warehouse), "table_name")


def hourly_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload the live table, rebuild the models that depend on it and return the genre summary.

    Each run uses the latest complete polls, so missed hours need no backfill.
    """
    warehouse = Warehouse(spark, output_dir)
    historic_df = read_validated_tracks(spark, data_dir, "historic_tracks")
    warehouse.seeded_table("live_tracks", data_dir)
    sources = {
        "historic_tracks": historic_df,
        "live_tracks": live_load(spark, data_dir, warehouse.root),
    }
    affected = [
        name for name, model in MODELS.items() if model.inputs != ("historic_tracks",)
    ]
    return MODELS["genre_summary"].presented(
        build(sources, affected, warehouse, share_work=True)["genre_summary"]
    )


def genre_by_year_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload the live table and update the genre-by-year table. Historic rows are read only if they have changed."""
    warehouse = Warehouse(spark, output_dir)
    summary = IncrementalGenreByYear(warehouse)
    historic_df = read_input(spark, data_dir, "historic_tracks")
    historic_version = fingerprint_input_files(historic_df)
    if not summary.exists():
        summary.rebuild(read_all_tracks(spark, data_dir), historic_version)
    elif not summary.reflects(historic_version):
        summary.replace_feed("historic", historic_df, historic_version)
    return summary.replace_feed(
        "live", live_load(spark, data_dir, warehouse.root), historic_version
    )


def model_change_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    live_table: str = "live_tracks",
    historic_table: str = "historic_tracks",
    candidate_table: str = "polled_tracks",
    published_set: str = "published",
    candidate_set: str = "candidate",
) -> DataFrame:
    """Report how each model would change if the latest polls replaced the live table, without publishing them.

    The two track inputs and the polled rows are written to `live_table`, `historic_table` and `candidate_table`.
    Each model is built from these as `<published_set>_<model>` and `<candidate_set>_<model>`, and its diff is
    written to `<candidate_set>_<model>_changes`.

    Both sets share the historic table, so its rows in row-wise models are identical and need no shuffle to diff.
    Row counts are observed during the writes, so no table is rescanned for the report.
    """
    table_names = [live_table, historic_table, candidate_table]
    for name in MODELS:
        table_names += [
            f"{published_set}_{name}",
            f"{candidate_set}_{name}",
            f"{candidate_set}_{name}_changes",
        ]
    if len({name.lower() for name in table_names}) < len(table_names):
        raise ValueError(
            "The tables and the model sets need different names, or one would overwrite another"
        )
    warehouse = Warehouse(spark, output_dir)
    run_concurrently(
        spark,
        lambda: warehouse.table(live_table).replace(
            read_input(spark, data_dir, "live_tracks")
        ),
        lambda: warehouse.table(historic_table).replace(
            _cluster_tracks(read_input(spark, data_dir, "historic_tracks"))
        ),
        lambda: live_load(spark, data_dir, warehouse.root, candidate_table),
    )

    observations = {
        model_set: {name: Observation() for name in MODELS}
        for model_set in (published_set, candidate_set)
    }

    def build_model_set(model_set: str, table_name: str) -> dict[str, DataFrame]:
        tables = {
            "live_tracks": warehouse.table(table_name),
            "historic_tracks": warehouse.table(historic_table),
        }
        sources = {source: table.read() for source, table in tables.items()}
        return build(
            sources,
            MODELS,
            warehouse,
            f"{model_set}_",
            share_work=True,
            sizes=observations[model_set],
        )

    published, candidate = run_concurrently(
        spark,
        partial(build_model_set, published_set, live_table),
        partial(build_model_set, candidate_set, candidate_table),
    )

    def write_changes(name: str) -> dict[str, int]:
        versions = published[name], candidate[name]
        if MODELS[name].row_wise:
            versions = [
                live_contribution(name, warehouse.table(table_name).read())
                for table_name in (live_table, candidate_table)
            ]
        changes = differences(*versions, MODELS[name].key, MODELS[name].stored_by)
        change_observation = Observation()
        warehouse.table(f"{candidate_set}_{name}_changes").replace(
            observe_changes(changes, change_observation)
        )
        return {
            "published": observations[published_set][name].get["rows"],
            "candidate": observations[candidate_set][name].get["rows"],
            **change_observation.get,
        }

    counts = run_concurrently(spark, *[partial(write_changes, name) for name in MODELS])
    return change_counts(spark, dict(zip(MODELS, counts)))


def _cluster_tracks(tracks: DataFrame) -> DataFrame:
    """Cluster rows by artist names, album and track. Skewed artists are split across multiple files.

    Clustering makes downstream tables smaller and lets each model aggregate a track's rows before its own shuffle.
    The first sort improves compression of the rebalance shuffle.
    """
    sort_keys = ["artist_names", "album_uri", "track_uri"]
    return (
        tracks.sortWithinPartitions(*sort_keys)
        .hint("rebalance", "artist_names")
        .sortWithinPartitions(*sort_keys)
    )
