"""Small edge-case inputs that are far dirtier than real data. All values, including the corruption, are synthetic.

Values are sampled from short lists so that ties, duplicates, nulls and collisions are common.
"""

import json
import math
from datetime import UTC, date, datetime
from itertools import count
from random import Random

from tests.samples import timestamp_at, csv_line, make_export_rows
from trackmart.feeds.exports import HEADERS

# The last two sort differently by code point than by UTF-16 code unit.
ARTIST_NAMES = [
    "Ann",
    "ann",
    "Bo",
    "Cy",
    "Dee",
    "Ed",
    "Flo",
    "Gus",
    "Hal",
    "",
    "\tAnn",
    "Zoë",
    "Zoë",
    "Ａ",
    "🎵",
]
GENRES = ["pop", "Pop", "rock", "folk", "jazz", "soul", "", " pop", "dub\t", "Ａ", "🎵"]
TITLES = [
    None,
    "",
    " ",
    "Rain",
    "rain",
    " Rain ",
    "Sun, Pt. 2",
    'The "Hit"',
    "back\\slash",
    "🎵",
    "x" * 900,
]
LABELS = [
    None,
    "",
    "Oak",
    "OAK, Inc.",
    "oak ltd",
    "Inc.",
    "Oak Inc Ltd",
    "!!",
    " Elm",
    "Elm",
    "Élm 2",
    "Élm 2",
]
ISRC_CODES = [
    None,
    "",
    "XEZYT0745161",
    "xe-zyt-07-45161",
    "XEZYT074516",
    "XEZYT0745161\n",
    "AB1234567890",
    "AB1234567891",
]
TRACK_URIS = [None, "", " "] + [
    f"music:track:{key}"
    for key in "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQ0123456789"
]
IDS = ["", *"abcdefgAB123"]
CURATORS = [None, "", "kim", "Kim", "lee", "max"]
POPULARITY = [None, -1, 0, 0, 20, 50, 51, 51, 80, 100, 101, 950]
DATES = [
    None,
    date(1500, 3, 1),
    *(date(year, 1, 1) for year in (1989, 1990, 1991, 1999, 2024)),
    date(2024, 3, 1),
]
TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500, UTC),
    datetime(2024, 2, 29, 23, 30, tzinfo=UTC),
] + [timestamp_at(-24 * days) for days in (0, 27, 28, 55, 56)]
COPYRIGHT_NOTICES = [
    None,
    "",
    "©",
    "© 2001",
    "©2001 Oak",
    " (C)  1999  Oak ",
    "℗ © Oak",
    "(c) Oak",
    "20011 Oak",
    "0000 A\nB",
]
DATE_STRINGS = [
    "1999",
    "1999-05",
    "1999-05-06",
    "0000",
    "1500-03-01",
    "2023-02-30",
    " 1999",
    " 1999-05-06",
    "1999-5-6",
]
NUMBER_STRINGS = [
    "",
    " ",
    "7",
    "#2",
    '7"',
    "70.0",
    "-1",
    "n/a",
    "215,000",
    "1.2.3",
    ".5",
    "2147483648",
    "9" * 400,
    "٣",
]
TIMESTAMP_STRINGS = [
    "2024-01-02T03:04:05Z",
    "2024-01-02T03:04:05.123456+05:30",
    "2024-02-30T03:04:05Z",
    "soon",
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    "null",
    '{"error":{}}',
    '{"items":{}}',
    '{"items":[]} x',
    '[{"items":[]}]',
]


def generate_edge_case_inputs(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    historic_tracks = [_random_track_row(rng) for _ in range(110)]
    return {
        "export_lines": [
            row
            for name in ("a.csv", "b.csv")
            for row in make_export_rows(*_random_csv_lines(rng), name=name)
        ],
        "playlist_pages": _random_pages(rng),
        "artist_details": [
            _random_artist_lookup(rng, lookup_id) for lookup_id in range(70)
        ],
        "album_details": [
            _random_album_lookup(rng, lookup_id) for lookup_id in range(50)
        ],
        "historic_tracks": historic_tracks + rng.choices(historic_tracks, k=30),
        "live_tracks": [_random_track_row(rng) for _ in range(50)]
        + historic_tracks[:5],
    }


def _random_comma_list(rng: Random, values: list[str]) -> str | None:
    if rng.random() < 0.15:
        return None
    return rng.choice([",", ", ", " ,  "]).join(
        rng.choices(values, k=rng.choice([0, 1, 1, 1, 2, 3]))
    )


def _random_list(rng: Random, values: list) -> list | None:
    return None if rng.random() < 0.1 else rng.choices(values, k=rng.randint(0, 4))


def _random_track_row(rng: Random) -> dict:
    choice = rng.choice
    return {
        "track_uri": choice(TRACK_URIS),
        "track_name": choice(TITLES),
        "artist_uri": _random_comma_list(
            rng, ["", *(f"music:artist:{artist_id}" for artist_id in IDS)]
        ),
        "artist_names": _random_comma_list(rng, ARTIST_NAMES),
        "artist_genres": _random_comma_list(rng, GENRES),
        "album_uri": choice([None, *IDS]),
        "release_date": choice(DATES),
        "duration_min": choice(
            [None, 0.0, -1.0, 2.5, 3.25, math.nan, math.inf, -math.inf]
        ),
        "explicit": choice([None, True, False]),
        "popularity": choice(POPULARITY),
        "isrc": choice(ISRC_CODES),
        "added_by": choice(CURATORS),
        "added_at": choice(TIMESTAMPS),
        "label": choice(LABELS),
    }


def _random_csv_lines(rng: Random) -> list[str]:
    choice = rng.choice
    lines = [csv_line(**HEADERS)]
    for _ in range(120):
        line = csv_line(
            quote_all=rng.random() < 0.2,
            track_uri=choice(TRACK_URIS[:8]) or "",
            track_name=choice([*TITLES, "two\nlines"]) or "",
            release_date=choice(["", *DATE_STRINGS]),
            explicit=choice(["", "true", "false", "TRUE", "true "]),
            added_by=choice(CURATORS) or "",
            added_at=choice(
                [
                    "",
                    "",
                    " 2024-01-02 ",
                    "2024-01-02 03:04:05",
                    "2024",
                    *TIMESTAMP_STRINGS,
                ]
            ),
            copyrights=choice(COPYRIGHT_NOTICES) or "",
            **{
                name: choice(NUMBER_STRINGS)
                for name in (
                    "disk_number",
                    "track_number",
                    "duration_min",
                    "popularity",
                )
            },
        )
        truncated_line = line[: rng.randrange(len(line))]
        corrupt_variants = [
            truncated_line,
            line.replace('""', '"'),
            line + ",",
            "",
            "  ",
            "\t",
            choice(lines),
        ]
        lines += (choice(corrupt_variants) if rng.random() < 0.4 else line).split("\n")
    return lines


def _with_missing_fields(rng: Random, fields: dict) -> dict | None:
    """Randomly omit or null out a few fields, occasionally returning None for the whole object."""
    record = {
        name: value if rng.random() < 0.93 else None
        for name, value in fields.items()
        if rng.random() < 0.95
    }
    return record if rng.random() < 0.95 else None


def _random_item(rng: Random) -> dict:
    choice = rng.choice
    artists = [
        _with_missing_fields(
            rng,
            {
                "id": artist_id,
                "uri": f"music:artist:{artist_id}",
                "name": choice(ARTIST_NAMES),
            },
        )
        for artist_id in [*IDS, "z"]
    ]
    track = {
        "uri": choice(TRACK_URIS[:14]),
        "name": choice(TITLES),
        "artists": _random_list(rng, artists),
        "album": _with_missing_fields(
            rng,
            {
                "id": choice([*IDS, "z"]),
                "name": choice(TITLES),
                "release_date": choice(DATE_STRINGS),
            },
        ),
        "duration_ms": choice([0, 200_926, 2**40]),
        "explicit": choice([True, False]),
        "popularity": choice(POPULARITY),
        "external_ids": _with_missing_fields(rng, {"isrc": choice(ISRC_CODES)}),
        choice(["is_local", "URI", "a.b"]): choice(
            [True, {"items": [1]}, [None], "null"]
        ),
    }
    item_metadata = {
        "added_at": choice([None, *TIMESTAMP_STRINGS]),
        "added_by": {"id": choice(CURATORS)},
    }
    return (
        _with_missing_fields(
            rng, {**item_metadata, "track": _with_missing_fields(rng, track)}
        )
        or {}
    )


def _random_pages(rng: Random) -> list[dict]:
    valid_offsets = [[0], [0, 100], [0, 100], [0, 100], [0, 100, 200], [0, 0, 100]]
    invalid_offsets = [[100], [0, 200], [0, 50, 200], [-100, 0, 200], [0, 100, 100]]
    pages = []
    for playlist_id in "pqrstu":
        for hour in rng.sample([0, 1, 1.5, 2, 3, 4, 5.25, 6], k=6):
            offsets = rng.choice(valid_offsets * 2 + invalid_offsets)
            for page_number, offset in enumerate(offsets, 1):
                num_items = 0 if page_number == len(offsets) else rng.randint(0, 4)
                body = json.dumps(
                    {"items": [_random_item(rng) for _ in range(num_items)]},
                    ensure_ascii=rng.random() < 0.5,
                )
                if rng.random() < 0.12:
                    body = rng.choice([*MALFORMED_BODIES, body[:-1], body + "}"])
                timestamps = {
                    "polled_at": timestamp_at(hour),
                    "landed_at": timestamp_at(hour + rng.choice([0.1, 1, 1.001, 7])),
                }
                pages.append(
                    {
                        "playlist_id": playlist_id,
                        "page_offset": offset,
                        "body": body,
                        **timestamps,
                    }
                )
    rng.shuffle(pages)
    return [
        {"page_id": page_id, **response} for page_id, response in zip(count(-5), pages)
    ]


def _random_lookup(rng: Random, lookup_id: int, key_column: str) -> dict:
    hour = rng.choice([-900, -1, 0, 0.001, 0.002, 0.5, 1, 2, 2.25, 2.5, 2.75, 6.25, 9])
    return {
        "lookup_id": lookup_id,
        key_column: rng.choice(IDS),
        "fetched_at": timestamp_at(hour),
    }


def _random_artist_lookup(rng: Random, lookup_id: int) -> dict:
    genres = _random_list(rng, rng.choice([[None, *GENRES], ["pop", "rock"]]))
    return {
        **_random_lookup(rng, lookup_id, "artist_id"),
        "artist_name": rng.choice([None, *ARTIST_NAMES[:3]]),
        "genres": genres,
    }


def _random_album_lookup(rng: Random, lookup_id: int) -> dict:
    notices = [
        None,
        *(
            {"type": rng.choice([None, "", "C", "P"]), "text": text}
            for text in COPYRIGHT_NOTICES
        ),
    ]
    return {
        **_random_lookup(rng, lookup_id, "album_id"),
        "label": rng.choice(LABELS),
        "copyrights": _random_list(rng, notices),
    }
