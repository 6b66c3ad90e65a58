"""Train/test splitting and reporting of evaluation metrics on held-out data."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from trackmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def data_split(id_column: str) -> Column:
    """Return 'test' for IDs that end in a digit (about one in six) and 'train' otherwise."""
    return expr(f"IF(right({id_column}, 1) BETWEEN '0' AND '9', 'test', 'train')")


def save_metrics_report(
    warehouse: Warehouse, model_name: str, metrics: DataFrame
) -> None:
    """Write a single-row DataFrame of evaluation metrics to the `<model_name>_report` table and log it."""
    report = warehouse.table(f"{model_name}_report").replace(metrics)
    if log.isEnabledFor(logging.INFO):
        log.info("%s on held-out data: %s", model_name, report.first().asDict())
