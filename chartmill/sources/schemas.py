"""Explicit schemas for the raw inputs. Schema inference is never used."""

FEED_RECORD_SCHEMA = """
    track_id string, name string, artists string, country string, snapshot_date date,
    daily_rank int, daily_movement int, weekly_movement int, popularity int,
    is_explicit boolean, duration_ms int, album_name string, album_release_date date,
    danceability decimal(4,3), energy decimal(4,3), valence decimal(4,3),
    acousticness decimal(4,3), speechiness decimal(4,3), liveness decimal(4,3),
    instrumentalness decimal(4,3), tempo decimal(6,3), loudness decimal(6,3),
    key int, mode int, time_signature int
"""

CHART_FEED_SCHEMA = f"row_seq bigint, {FEED_RECORD_SCHEMA}"

FEED_FILES_SCHEMA = "file_id bigint, file_name string, content string"

TAG_CATALOGUE_SCHEMA = (
    "row_seq bigint, track_id string, artist string, genre string, tags string"
)

LOOKUP_RESPONSES_SCHEMA = (
    "response_id bigint, artist_id string, status int, body string"
)

LOOKUP_LOG_SCHEMA = (
    "log_seq bigint, artist_id string, name string, genres_raw string, genre string"
)

MARKET_META_SCHEMA = """
    country_code string, country_name string, continent string, subregion string,
    language string, income_group string, population bigint, gdp_per_capita decimal(12,2)
"""

GENRE_RULES_SCHEMA = "rule_id bigint, rule_set string, keyword string, label string"
