"""Constants for the chart data model: sentinel values, column groups and valid ranges."""

CHART_SIZE = 50
TOP_TEN = 10

GLOBAL_MARKET = "GL"
ALL = "ALL"
UNKNOWN = "Unknown"
UNKNOWN_ALBUM = "[Unknown Album]"
OTHER_GENRE = "Other"
NO_GENRE = "(none)"

# The key of a track within a market. Adding the snapshot date gives the key of a chart row.
TRACK_MARKET_KEY = ("track_id", "market")
GRAIN = (*TRACK_MARKET_KEY, "snapshot_date")
MARKET_WEEK_KEY = ("market", "year", "week")
MOVEMENT_COLUMNS = ("daily_movement", "weekly_movement")
MEASURES = ("daily_rank", *MOVEMENT_COLUMNS, "popularity")
ALBUM_COLUMNS = ("album_name", "album_release_date")

SOUND_FEATURES = ("danceability", "energy", "valence")
UNIT_FEATURES = (
    *SOUND_FEATURES,
    "acousticness",
    "speechiness",
    "liveness",
    "instrumentalness",
)
AUDIO_COLUMNS = (*UNIT_FEATURES, "tempo", "loudness", "key", "mode", "time_signature")

MARKET_ATTRIBUTES = (
    "country_name",
    "continent",
    "subregion",
    "language",
    "income_group",
    "population",
    "gdp_per_capita",
)

# Inclusive (min, max) bounds for each column.
VALID_RANGES = {
    "daily_rank": (1, CHART_SIZE),
    "popularity": (0, 100),
    **dict.fromkeys(UNIT_FEATURES, (0, 1)),
    "key": (0, 11),
    "mode": (0, 1),
    "time_signature": (0, 7),
}

# Tracks under 30 seconds or over 15 minutes are flagged, but kept.
TYPICAL_DURATION_RANGE_MS = (30_000, 900_000)
