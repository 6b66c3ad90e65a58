"""Schema definitions for the raw feeds, lookup logs and track tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TRACK = _struct_type(
    track_name=StringType(),
    track_number=IntegerType(),
    popularity=IntegerType(),
    duration_min=DoubleType(),
    artist_names=StringType(),
    artist_uri=StringType(),
    artist_genres=StringType(),
    release_date=DateType(),
    disk_number=IntegerType(),
    explicit=BooleanType(),
    track_uri=StringType(),
    album_uri=StringType(),
    album_name=StringType(),
    label=StringType(),
    isrc=StringType(),
    copyrights=StringType(),
    added_by=StringType(),
    added_at=TimestampType(),
)
TRACK_COLUMNS = TRACK.fieldNames()

# Composite key identifying one addition of a track to a playlist.
ENTRY_KEY = ["track_uri", "added_by", "added_at"]

# An artist URI is this prefix followed by the ID used in pages and lookups.
ARTIST_URI_PREFIX = "music:artist:"
ALBUM_URI_PREFIX = "music:album:"
TRACK_URI_PREFIX = "music:track:"
LOCAL_URI_PREFIX = "music:local:"

EXPORT_LINE = _struct_type(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

PLAYLIST_PAGE = _struct_type(
    page_id=LongType(),
    playlist_id=StringType(),
    polled_at=TimestampType(),
    page_offset=IntegerType(),
    landed_at=TimestampType(),
    body=StringType(),
)

# One element of the `items` array in a page's body.
PAGE_ITEM = _struct_type(
    added_at=StringType(),
    added_by=_struct_type(id=StringType()),
    track=_struct_type(
        uri=StringType(),
        name=StringType(),
        artists=ArrayType(
            _struct_type(id=StringType(), uri=StringType(), name=StringType())
        ),
        album=_struct_type(
            id=StringType(),
            uri=StringType(),
            name=StringType(),
            release_date=StringType(),
        ),
        disc_number=IntegerType(),
        track_number=IntegerType(),
        duration_ms=LongType(),
        explicit=BooleanType(),
        popularity=IntegerType(),
        external_ids=_struct_type(isrc=StringType()),
    ),
)

ARTIST_LOOKUP = _struct_type(
    lookup_id=LongType(),
    artist_id=StringType(),
    fetched_at=TimestampType(),
    artist_name=StringType(),
    genres=ArrayType(StringType()),
)

ALBUM_LOOKUP = _struct_type(
    lookup_id=LongType(),
    album_id=StringType(),
    fetched_at=TimestampType(),
    label=StringType(),
    copyrights=ArrayType(_struct_type(type=StringType(), text=StringType())),
)


class SchemaMismatchError(ValueError):
    """Raised when a table's required columns are missing or have the wrong types."""


def require_columns(actual: StructType, expected: StructType, table_name: str) -> None:
    """Raise `SchemaMismatchError` if a column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: " + "; ".join(mismatches))


def prune_schema(schema: StructType, paths: list[str]) -> StructType:
    """Prune a nested schema to the fields selected by dotted paths such as `track.album.id`."""
    selected_fields = []
    for field in schema:
        subpaths = [
            path.partition(".")[2]
            for path in paths
            if path.startswith(field.name + ".")
        ]
        if field.name in paths:
            selected_fields.append(field)
        elif subpaths and isinstance(field.dataType, ArrayType):
            selected_fields.append(
                StructField(
                    field.name,
                    ArrayType(prune_schema(field.dataType.elementType, subpaths)),
                )
            )
        elif subpaths:
            selected_fields.append(
                StructField(field.name, prune_schema(field.dataType, subpaths))
            )
    return StructType(selected_fields)
