"""The warehouse directory where jobs store tables, staged files, quarantined records and models."""

from pyspark.sql import SparkSession

from trackmart.sources.inputs import read_input
from trackmart.sources.scratch import new_scratch_path
from trackmart.sources.tables import HourlyTable, KeyedTable, Table

DATABASE_SETTING = "spark.trackmart.database"
BUCKETS_SETTING = "spark.trackmart.tableBuckets"
DEFAULT_BUCKETS = 16


class Warehouse:
    """Named tables and directories under `root`, which defaults to a new scratch path.

    If `spark.trackmart.database` is set to a database in the Spark catalog, each `Table` is also
    registered there as a view, so that SQL users can query its current rows by name.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_scratch_path(spark, "output")
        self._database = spark.conf.get(DATABASE_SETTING, None)

    def path(self, *names: str) -> str:
        return "/".join([self.root, *names])

    def table(self, name: str) -> Table:
        return Table(*self._address(name))

    def seeded_table(
        self, name: str, data_dir: str, source: str | None = None
    ) -> Table:
        """Return a table, seeding it on first use from the input `source`, which defaults to `name`."""
        table = self.table(name)
        if not table.exists():
            table.replace(read_input(self.spark, data_dir, source or name))
        return table

    def hourly_table(self, name: str, schema: str, time_column: str) -> HourlyTable:
        return HourlyTable(*self._address(name), schema, time_column)

    def keyed_table(self, name: str, key: str) -> KeyedTable:
        """Return a table that supports upserts by key. `spark.trackmart.tableBuckets` sets a new table's bucket count."""
        return KeyedTable(
            *self._address(name),
            key,
            int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))),
        )

    def _address(self, name: str) -> tuple[SparkSession, str, str | None]:
        if not name.isidentifier():
            raise ValueError(
                f"A table name consists of letters, digits and underscores, unlike {name!r}"
            )
        return (
            self.spark,
            self.path(name),
            f"{self._database}.`{name}`" if self._database else None,
        )
