"""Input tables sampled from a small pool of edge-case values, so that each case occurs many times.

All data is synthetic, including the malformed files and responses.
"""

import csv
import hashlib
import io
import json
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from chartmill.model import MOVEMENT_COLUMNS, UNIT_FEATURES
from tests.tables import COLUMNS

SIMILAR_TEXTS = [
    "Kappa",
    "kappa",
    " Kappa ",
    "SKA",
    "Beta",
    "Béta",
    "Be\u0301ta",
    "",
    " ",
    "NA",
    "NULL",
]
SPECIAL_CHAR_TEXTS = [
    'say "ka"',
    '"',
    '""',
    "a,b",
    "back\\slash\\",
    "two\nlines",
    "cr\rlf\r\n",
]
EDGE_CASE_TEXTS = [
    "#1",
    "50%_off",
    "\ufeffmarked",
    "日本",
    "～",
    "🌙",
    "x" * 501,
    "🌙" * 500,
]
TEXTS = [*SIMILAR_TEXTS, *SPECIAL_CHAR_TEXTS, *EDGE_CASE_TEXTS]

FREQUENT_ARTISTS = [
    "Ada",
    "ada",
    "Bo",
    "Cy",
    "Kara",
    "KAI",
    "Di,Ed",
    "Fay,",
    "\tGus",
    "Hal\u00a0",
    "Émile",
]
GUEST_ARTISTS = [f"Guest {n}" for n in range(60)]
ARTISTS = [
    *FREQUENT_ARTISTS,
    "🌙",
    'The "Q"',
    "NULL",
    "line\nbreak",
    "y" * 256,
    *GUEST_ARTISTS,
]

FREQUENT_IDS = ["hit", "Hit", "hit ", "", "z" * 23]
BLANK_ARTIST_LISTS = ["", " ", ", ", " ,  ", "\u2003, \t"]
COUNTRIES = [None, None, "GL", "IT", "US", "NA", "NA-07", "it", "", "ZZ"]
DAYS = [
    start + timedelta(days)
    for start in (
        date(2022, 12, 30),
        date(2023, 12, 30),
        date(2024, 5, 30),
        date(2024, 12, 29),
    )
    for days in range(4)
]
RULES = [
    ("direct", "rnb", "R&B"),
    ("direct", "rap", "Hip-Hop"),
    ("direct", "rap", "Pop"),
    ("tag", "metal", "Metal"),
    ("tag", "korean", "K-Pop"),
    ("tag", "hip_hop", "Hip-Hop"),
    ("tag", "dance", "Electronic"),
    ("tag", "dancehall", "Reggae"),
    ("tag", "pop", "Pop"),
    ("lookup", "korean", "K-Pop"),
    ("lookup", "metal", "Metal"),
    ("lookup", "hip hop", "Hip-Hop"),
    ("lookup", "r.b", "R&B"),
    ("lookup", "pop", "Pop"),
    ("macro", "hop", "Hip-Hop/Rap"),
    ("macro", "k-", "Pop/R&B"),
    ("macro", "metal", "Rock/Metal"),
    ("macro", "pop", "Pop/R&B"),
    ("macro", "electr", "Club"),
]
GENRE_RULES = [(10 * number, *rule) for number, rule in enumerate(RULES, 1)][::-1]
MARKETS = [
    ("GL", "Global", "Global", None, "English", "High income", None, None),
    (
        "IT",
        "Twinland",
        "Europe",
        "South",
        "Italian",
        "High income",
        59,
        Decimal("1.50"),
    ),
    ("US", "Twinland", "America", None, "English/Spanish", "N/A", 330, None),
    ("NA", 'N, "A"', "Africa", "South", "N/A", None, None, None),
    ("NA-07", "Inner", "Africa", "South", None, "Low income", 1, None),
    ("QQ", "Silent", "Ocean", None, None, None, None, None),
]


def artist_id(name: str) -> str:
    return hashlib.md5(name.encode()).hexdigest()[:22]


def make_response_body(name: str | None, genres: list | None) -> str:
    return json.dumps(
        {"artists": {"items": [{"name": name, "genres": genres}], "total": 1}}
    )


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = Random(seed)
    seq_numbers = rng.sample(range(-500, 50_000), 1500)
    return {
        "chart_feed": [
            {**_random_feed_row(rng), "row_seq": seq} for seq in seq_numbers
        ],
        "feed_files": [
            (n, f"chart_{n % 5}.csv", _random_delivery_file(rng))
            for n in range(8, 0, -1)
        ],
        "tag_catalogue": [_random_catalogue_row(rng, seq) for seq in seq_numbers[:70]],
        "lookup_responses": [
            _random_response_row(rng, seq) for seq in seq_numbers[:120]
        ]
        * 2,
        "lookup_log": [_random_log_row(rng, seq) for seq in seq_numbers[:30]],
        "market_meta": MARKETS,
        "genre_rules": GENRE_RULES,
    }


def _random_feed_row(rng: Random) -> dict:
    pick = rng.choice
    features = [
        Decimal(text)
        for text in ("0", "0.299", "0.3", "0.6", "0.7", "0.701", "1", "1.2")
    ]
    few_artists = ", ".join(rng.choices(ARTISTS, k=pick([1, 1, 1, 2, 2, 3])))
    many_artists = ", ".join(rng.sample(ARTISTS, 32))
    row = {
        "track_id": pick([pick(FREQUENT_IDS), *[f"t{int(rng.expovariate(0.03))}"] * 3]),
        "name": pick(TEXTS),
        "artists": rng.choices(
            [few_artists, pick(BLANK_ARTIST_LISTS), many_artists], [90, 8, 2]
        )[0],
        "country": pick(COUNTRIES),
        "snapshot_date": pick(DAYS),
        "daily_rank": pick([1, 1, 2, 10, 11, 11, 30, 31, 50, 50, 0, 51]),
        **{movement: pick([None, -3, 0, 5]) for movement in MOVEMENT_COLUMNS},
        "popularity": pick([None, 0, 33, 74, 75, 75, 100, 100, 101, -70_000]),
        "is_explicit": pick([True, False, None]),
        "duration_ms": pick([0, 999, 29_999, 30_000, 200_001, 900_000, 900_001]),
        "album_name": pick([None, "[Unknown Album]", *TEXTS]),
        "album_release_date": pick(
            [None, date(1500, 2, 28), date(1999, 12, 31), date(2000, 1, 1)]
        ),
        **{feature: pick(features) for feature in UNIT_FEATURES},
        "tempo": Decimal("120.125"),
        "loudness": Decimal("-6.5"),
        "key": pick([-1, 0, 5, 11, 12]),
        "mode": pick([0, 1, 1, 2]),
        "time_signature": pick([0, 4, 7, 8]),
    }
    return {
        column: None if rng.random() < 0.04 else value for column, value in row.items()
    }


def _random_delivery_file(rng: Random) -> str:
    header = [*list(COLUMNS["chart_feed"])[1 : rng.choice([14, 26])], "note"]
    rng.shuffle(header)
    buffer = io.StringIO()
    buffer.write(rng.choice(["", "\ufeff"]))
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow(header)
    for _ in range(25):
        row = _random_feed_row(rng)
        null_value = rng.choice(["", "NaN", "null", "None"])
        fields = [
            null_value if row.get(column) is None else row[column] for column in header
        ]
        writer.writerow(rng.choice([*[fields] * 12, fields[1:], [*fields, ""], []]))
    return buffer.getvalue()


def _random_catalogue_row(rng: Random, seq: int) -> tuple:
    tags = [
        None,
        " ",
        "zzz",
        "POP, metal",
        "Korean Metal",
        "x; Hip Hop",
        "dancehall",
        ",;",
    ]
    return (
        seq,
        rng.choice([None, *[f"t{rng.randrange(150)}"] * 9]),
        rng.choice([None, *ARTISTS[:12]]),
        rng.choice([None, None, None, " RnB ", "rap", "New Age"]),
        rng.choice(tags),
    )


def _random_response_row(rng: Random, seq: int) -> tuple:
    name = rng.choice(ARTISTS[:30]).strip()
    returned_name = rng.choice(
        [name, f" {name.upper()} ", f"{name} Band", "Nobody", "", None]
    )
    genres = rng.choice(
        [["Pop", "metal"], ["hip hop", None], ["rnb"], [""], [None], [], None]
    )
    body = make_response_body(returned_name, genres)
    body = rng.choice(
        [body, body, body, body[:-1], '{"artists": {"items": []}}', "<p>", None]
    )
    return seq, artist_id(name), rng.choice([200, 200, 200, 401, 429, None, 500]), body


def _random_log_row(rng: Random, seq: int) -> tuple:
    name = rng.choice([*ARTISTS[:30:3], "Stranger"]).strip()
    return (
        seq,
        artist_id(name),
        name,
        None,
        rng.choice([None, " ", "Hip-Hop ", "pop", "Other"]),
    )
