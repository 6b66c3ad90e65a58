"""Split a backlog into batches in arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_arrival(
    df: DataFrame, id_column: str, num_batches: int
) -> list[DataFrame]:
    """Split `df` into exactly `num_batches` disjoint batches by equal ranges of a non-null, increasing integer ID."""
    if num_batches < 1:
        raise ValueError("There must be at least one batch")
    min_id, max_id = df.agg(F.min(id_column), F.max(id_column)).first()
    if min_id is None:
        return [df] * num_batches
    bounds = [
        min_id - 1 + (max_id - min_id + 1) * batch // num_batches
        for batch in range(num_batches + 1)
    ]
    return [
        df.filter(f"{id_column} BETWEEN {start + 1} AND {end}")
        for start, end in zip(bounds, bounds[1:])
    ]
