"""Readers for the six input datasets, resolved by name within a data folder.

An input is either the Parquet file or folder `<name>.parquet`, or the folder `<name>` in its native
format: CSV files for `export_lines`, newline-delimited JSON for the pages and lookups, and a stored
`Table` for the two track tables. A load's output folder can therefore be the data folder of downstream jobs.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit, xxhash64

from trackmart import schemas
from trackmart.sources.filesystem import Location
from trackmart.sources.folders import read_lines_with_location, assign_line_numbers
from trackmart.sources.tables import Table

SCHEMAS = {
    "export_lines": schemas.EXPORT_LINE,
    "playlist_pages": schemas.PLAYLIST_PAGE,
    "artist_details": schemas.ARTIST_LOOKUP,
    "album_details": schemas.ALBUM_LOOKUP,
    "historic_tracks": schemas.TRACK,
    "live_tracks": schemas.TRACK,
}
TRACK_TABLES = ("live_tracks", "historic_tracks")


def resolve_input_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return an input's path, which ends in '.parquet' unless the input is in its native format."""
    for path in (f"{data_dir}/{name}.parquet", f"{data_dir}/{name}"):
        if Location(spark, path).exists():
            return path
    raise FileNotFoundError(
        f"{data_dir} holds neither {name}.parquet nor a folder {name}"
    )


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input with its declared schema."""
    path = resolve_input_path(spark, data_dir, name)
    if path.endswith(".parquet"):
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    if name in TRACK_TABLES:
        return spark.read.schema(SCHEMAS[name]).parquet(*Table(spark, path).folders())
    if name == "export_lines":
        return assign_line_numbers(read_lines_with_location(spark, spark.read, path))
    return (
        spark.read.schema(SCHEMAS[name])
        .options(timeZone="UTC", mode="FAILFAST")
        .json(path)
    )


def read_validated_tracks(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read any track table from the data folder, falling back to the Spark catalog, and validate its 18 columns."""
    try:
        path = resolve_input_path(spark, data_dir, name)
        tracks = (
            spark.read.parquet(path)
            if path.endswith(".parquet")
            else Table(spark, path).read()
        )
    except FileNotFoundError:
        if not spark.catalog.tableExists(name):
            raise
        tracks = spark.table(name)
    schemas.require_columns(tracks.schema, schemas.TRACK, name)
    return tracks.select(*schemas.TRACK_COLUMNS)


def read_all_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both track tables, with a `feed` column set to 'live' or 'historic'."""
    live = read_input(spark, data_dir, "live_tracks").withColumn("feed", lit("live"))
    historic = read_input(spark, data_dir, "historic_tracks").withColumn(
        "feed", lit("historic")
    )
    return live.unionByName(historic)


def read_lookups(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the artist and album lookups."""
    return [
        read_input(spark, data_dir, name)
        for name in ("artist_details", "album_details")
    ]


def read_live_feed(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the polled pages, artist lookups and album lookups."""
    return [
        read_input(spark, data_dir, "playlist_pages"),
        *read_lookups(spark, data_dir),
    ]


def fingerprint_input_files(df: DataFrame) -> str:
    """Hash the paths, sizes and modification times of a DataFrame's input files without reading their contents."""
    files = df.sparkSession.read.format("binaryFile").load(
        [unquote(uri) for uri in df.inputFiles()]
    )
    return str(
        files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )
