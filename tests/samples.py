"""Helpers for building synthetic test inputs."""

import csv
import io
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from trackmart.feeds.exports import HEADERS
from trackmart.sources.inputs import SCHEMAS
from trackmart.sources.scratch import get_scratch_dir

START_TIME = datetime(2025, 4, 30, 18, tzinfo=UTC)


def timestamp_at(hours: float) -> datetime:
    return START_TIME + timedelta(hours=hours)


def item(uri: str, popularity: int | None = None, **track) -> dict:
    return {"track": {"uri": uri, "popularity": popularity, **track}}


def page(
    page_id: int,
    hour: float,
    items: list | str | None,
    offset: int = 0,
    playlist: str = "p",
) -> dict:
    """Build a playlist API response row. `items` is either a list of items or the raw response body."""
    return {
        "page_id": page_id,
        "playlist_id": playlist,
        "polled_at": timestamp_at(hour),
        "page_offset": offset,
        "landed_at": timestamp_at(hour + 0.1),
        "body": json.dumps({"items": items}) if isinstance(items, list) else items,
    }


def make_poll_pages(
    first_page_id: int, hour: float, items: list, playlist: str = "p"
) -> list[dict]:
    """Build the two pages that make up a complete poll."""
    return [
        page(first_page_id, hour, items, 0, playlist),
        page(first_page_id + 1, hour, [], 100, playlist),
    ]


def csv_line(quote_all: bool = False, **fields: str) -> str:
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerow(
        fields.get(name, "") for name in HEADERS
    )
    return buffer.getvalue()[:-1]


def make_export_rows(*lines: str, name: str = "a.csv") -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 1)
    ]


def make_artist_lookups(genres_by_id: dict) -> list[dict]:
    return [
        {
            "lookup_id": lookup_id,
            "artist_id": artist_id,
            "fetched_at": START_TIME,
            "genres": genres,
        }
        for lookup_id, (artist_id, genres) in enumerate(genres_by_id.items())
    ]


def _arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def create_input_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input's schema. Omitted fields are null."""
    return spark.createDataFrame(_arrow_table(name, rows), SCHEMAS[name])


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Write one Parquet file per input and return the data directory. Omitted inputs are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            _arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_input_files(data_dir: Path, **tables: list[dict]) -> str:
    """Append a Parquet part file to each given input. Inputs must be stored as directories."""
    for name in SCHEMAS:
        table_dir = data_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_number = len(list(table_dir.iterdir()))
            pq.write_table(
                _arrow_table(name, tables.get(name, [])),
                table_dir / f"part-{part_number}.parquet",
            )
    return str(data_dir)


def read_rows(data_dir: str, *names: str) -> list[dict]:
    return [
        row
        for name in names
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def read_tracks(data_dir: str) -> list[dict]:
    return read_rows(data_dir, "live_tracks", "historic_tracks")


def listed(comma_list: str | None) -> list[str]:
    """Split a comma-separated string, trimming spaces and dropping empty values."""
    return [
        value.strip(" ") for value in (comma_list or "").split(",") if value.strip(" ")
    ]


def latest_genres(lookups: list[dict]) -> dict[str, set[str]]:
    sorted_lookups = sorted(
        lookups, key=lambda row: (row["fetched_at"], row["lookup_id"])
    )
    return {
        row["artist_id"]: set(row["genres"] or []) - {None} for row in sorted_lookups
    }


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Map each part file under a directory to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def scratch_folders(spark: SparkSession) -> set[Path]:
    """Return only this Spark application's scratch directories, since other applications may share the root."""
    scratch_dir = Path(get_scratch_dir(spark).removeprefix("file:"))
    return set(scratch_dir.glob(f"trackmart-step-{spark.sparkContext.applicationId}-*"))


def make_tracks(lineups: list[list[str]]) -> list[dict]:
    return [
        {"track_uri": str(i), "artist_names": ", ".join(lineup)}
        for i, lineup in enumerate(lineups)
    ]
