"""Build models in dependency order: the fact table first, then its dependents concurrently."""

import logging
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from trackmart.models.registry import FACT_TABLE, MODELS
from trackmart.models.totals import track_totals
from trackmart.operators.rows import union_all
from trackmart.session import run_concurrently
from trackmart.sources.scratch import materialize, scratch_scope
from trackmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class BuildError(RuntimeError):
    """Raised when any model fails. Failed and skipped models keep their existing tables; all others are rebuilt."""

    def __init__(self, failures: Mapping[str, Exception], skipped: list[str]):
        super().__init__(
            f"Failed: {', '.join(failures)}. Skipped: {', '.join(skipped) or 'none'}."
        )
        self.failures = failures
        self.skipped = skipped


def build(
    sources: Mapping[str, DataFrame],
    model_names: Iterable[str],
    warehouse: Warehouse,
    prefix: str = "",
    share_work: bool = False,
    sizes: Mapping[str, Observation] | None = None,
) -> dict[str, DataFrame]:
    """Rebuild the named models, plus the fact table if any of them depends on it.

    `sources` holds `live_tracks` and `historic_tracks`. `prefix` is prepended to each table name so that multiple
    model sets can coexist. Returns the written tables, keyed by model name.

    Dependent models read the stored fact table. With `share_work`, which helps when building many models, the fact
    table is pre-aggregated once for all aggregate models, and each model receives the rebuilt table it `reuses`.
    Models with an observation in `sizes` report their row count to it as the `rows` metric during the write.
    """
    selected = set(model_names)
    if unknown := selected - MODELS.keys():
        raise ValueError(f"Unknown models: {', '.join(sorted(unknown))}")
    dependents = [
        name
        for name in MODELS
        if name in selected and FACT_TABLE in MODELS[name].inputs
    ]
    if dependents:
        selected.add(FACT_TABLE)
    roots = [name for name in MODELS if name in selected and name not in dependents]

    tables = dict(sources)
    failures: dict[str, Exception] = {}

    def build_model(name: str, *shared_inputs: DataFrame | None) -> None:
        model = MODELS[name]
        try:
            df = model.compute(
                *(shared_inputs or [tables[source] for source in model.inputs])
            )
            if sizes and name in sizes:
                df = df.observe(sizes[name], count("*").alias("rows"))
            tables[name] = warehouse.table(prefix + name).replace(df)
            log.info("Stored model %s", prefix + name)
        except Exception as error:
            log.exception("Model %s failed", name)
            failures[name] = error

    @scratch_scope()
    def build_from_totals(aggregate_models: list[str]) -> None:
        totals = _materialize_track_totals(tables[FACT_TABLE])
        deferred = [
            name for name in aggregate_models if MODELS[name].reuses in aggregate_models
        ]
        run_concurrently(
            warehouse.spark,
            *[
                partial(build_model, name, totals)
                for name in aggregate_models
                if name not in deferred
            ],
        )
        for name in deferred:
            build_model(name, totals, tables.get(MODELS[name].reuses))

    run_concurrently(warehouse.spark, *[partial(build_model, name) for name in roots])
    if FACT_TABLE not in failures:
        aggregate_models = [
            name for name in dependents if share_work and not MODELS[name].row_wise
        ]
        steps = [
            partial(build_model, name)
            for name in dependents
            if name not in aggregate_models
        ]
        if aggregate_models:
            steps.append(partial(build_from_totals, aggregate_models))
        run_concurrently(warehouse.spark, *steps)
    if failures:
        skipped = dependents if FACT_TABLE in failures else []
        raise BuildError(failures, skipped) from next(iter(failures.values()))
    return {name: tables[name] for name in roots + dependents}


def _materialize_track_totals(facts: DataFrame) -> DataFrame:
    """Materialize `track_totals`. On failure, fall back to the fact table so models succeed or fail independently."""
    try:
        return materialize(track_totals(facts))
    except Exception:
        log.exception("Summing up the fact table failed")
        return facts


def live_contribution(name: str, live_df: DataFrame) -> DataFrame:
    """Return the rows that a live table contributes to a `row_wise` model, independent of the historic table."""
    model = MODELS[name]
    sources = {"live_tracks": live_df, "historic_tracks": live_df.limit(0)}
    if not model.row_wise:
        raise ValueError(f"The rows of {name} cannot be told apart by feed")
    return model.compute(
        *[
            sources[source] if source in sources else live_contribution(source, live_df)
            for source in model.inputs
        ]
    )


def row_counts(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Return one row per stored table with its `row_count`, which Spark reads from the file footers."""
    return union_all(
        df.selectExpr(f"'{name}' AS {name_column}", "count(*) AS row_count")
        for name, df in tables.items()
    )
