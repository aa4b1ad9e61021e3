"""Clean and deduplicate the raw feed, then extract tracks, artists, credits and albums."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.functions.ids import album_id, album_name, content_hash_id
from chartmill.functions.numbers import sum_or_zero
from chartmill.functions.text import has_names, split_names
from chartmill.model import (
    AUDIO_COLUMNS,
    GLOBAL_MARKET,
    GRAIN,
    MEASURES,
    TYPICAL_DURATION_RANGE_MS,
    VALID_RANGES,
)
from chartmill.operators.combining import fits_broadcast
from chartmill.operators.joining import salted_join, filter_by_keys
from chartmill.operators.ranking import keep_last
from chartmill.operators.stretches import Stretches
from chartmill.scratch import materialize, materialize_with_metrics

REQUIRED_COLUMNS = ("track_id", "name", "artists", "snapshot_date")

# Per-row broadcast overhead, excluding string data.
_ROW_BYTES = 32


def with_market(feed: DataFrame) -> DataFrame:
    """Replace `country` with `market`. A null country in the feed denotes the global chart."""
    return feed.withColumn("market", F.coalesce("country", F.lit(GLOBAL_MARKET))).drop(
        "country"
    )


def is_complete() -> Column:
    """Return whether all required columns are non-null."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in REQUIRED_COLUMNS))


def filter_complete_rows(feed: DataFrame) -> DataFrame:
    """Drop rows with nulls in required columns and derive `market`."""
    return with_market(feed.where(is_complete()))


def clean_rows(
    feed: DataFrame, columns: Sequence[Column | str] | None = None
) -> DataFrame:
    """Keep the latest complete row per track, market and day, treating duplicates as corrections.

    Pass `columns` to shuffle only those columns, plus the grain and `row_seq`.
    Duplicates are combined map-side before the shuffle, regardless of their number.
    """
    return keep_last(_select_complete_rows(feed, columns), GRAIN, "row_seq")


def clean_rows_in_place(
    feed: DataFrame, columns: Sequence[Column | str] | None = None
) -> DataFrame:
    """Deduplicate like `clean_rows`, but scan the keys first to shuffle only likely duplicates."""
    complete_rows = _select_complete_rows(feed, columns)
    duplicates = Stretches.of_stays().repeats(complete_rows)
    return duplicates.others(complete_rows).unionByName(
        keep_last(duplicates.likely(complete_rows), GRAIN, "row_seq")
    )


def _select_complete_rows(
    feed: DataFrame, columns: Sequence[Column | str] | None
) -> DataFrame:
    complete_rows = filter_complete_rows(feed)
    return (
        complete_rows
        if columns is None
        else complete_rows.select(*GRAIN, "row_seq", *columns)
    )


def out_of_range(column: str) -> Column:
    """Return whether a value is outside its column's valid range, or null if the value is null."""
    return ~F.col(column).between(*VALID_RANGES[column])


def is_chart_entry() -> Column:
    """Return whether a clean row has a valid rank and a valid or null popularity."""
    return ~out_of_range("daily_rank") & (
        F.isnull("popularity") | ~out_of_range("popularity")
    )


def has_unusual_duration() -> Column:
    """Return whether the duration is non-null and outside the typical range for a song."""
    return F.col("duration_ms").between(*TYPICAL_DURATION_RANGE_MS).eqNullSafe(False)


def explicit_or_default() -> Column:
    """Return `is_explicit`, defaulting to true for unrated tracks."""
    return F.coalesce("is_explicit", F.lit(True))


def extract_tracks(first_rows: DataFrame) -> DataFrame:
    """Build the track table from one wide row per track."""
    return first_rows.select(
        "track_id",
        "name",
        album_id().alias("album_id"),
        "duration_ms",
        explicit_or_default().alias("is_explicit"),
        *AUDIO_COLUMNS,
    )


def extract_credits(first_rows: DataFrame) -> DataFrame:
    """Explode each track's wide row into one row per artist. The lead artist has `credit_pos` 1."""
    artist_names = F.posexplode(split_names("artists")).alias("index", "artist_name")
    return first_rows.select("track_id", artist_names).select(
        "track_id",
        content_hash_id("artist_name").alias("artist_id"),
        "artist_name",
        (F.col("index") + 1).alias("credit_pos"),
    )


def extract_artists(credits: DataFrame) -> DataFrame:
    """Build the artist table. Artist names are case- and accent-sensitive."""
    return credits.select("artist_id", F.col("artist_name").alias("name")).distinct()


def extract_albums(df: DataFrame) -> DataFrame:
    """Build the album table from all rows, since a track's album can change over time."""
    albums = df.select(
        album_name().alias("album_name"), "album_release_date"
    ).distinct()
    return albums.select(
        album_id().alias("album_id"),
        F.col("album_name").alias("name"),
        F.col("album_release_date").alias("release_date"),
    )


class CleanRows(ABC):
    """Base class for sources of clean rows and the datasets derived from them."""

    @property
    @abstractmethod
    def rows(self) -> DataFrame:
        """One row per track, market and day."""

    @property
    @abstractmethod
    def first_rows(self) -> DataFrame:
        """Each track's full first clean row, which defines its attributes, including nulls."""

    def first_values(self, *columns: str) -> DataFrame:
        """Select `track_id` and the given columns from `first_rows`."""
        return self.first_rows.select("track_id", *columns)

    @property
    def entries(self) -> DataFrame:
        """The valid chart entries, with the grain and available measure columns."""
        measures = [measure for measure in MEASURES if measure in self.rows.columns]
        return self.rows.where(is_chart_entry()).select(*GRAIN, *measures)

    @cached_property
    def n_entries(self) -> int:
        """The number of `entries`."""
        return self.entries.count()

    @property
    def track_ids(self) -> DataFrame:
        """The distinct track IDs."""
        return self.first_values()

    @cached_property
    def credits(self) -> DataFrame:
        """The artist credits for all tracks."""
        return materialize(extract_credits(self.first_values("artists")))


class CleanFeed(CleanRows):
    """A feed cleaned once and shared by all downstream tables. Each dataset is built lazily.

    Deduplication excludes the wide, repeated track attributes. Its narrow output identifies each
    track's first feed row, and attributes are read from only those rows and materialized for reuse.
    `keep` lists extra columns to retain on every row.
    `attributes` lists track attributes to prefetch on the first read for downstream consumers.
    `tallied` maps metric names to conditions, counted while the clean rows are materialized.
    """

    def __init__(
        self,
        feed: DataFrame,
        keep: Sequence[str] = (),
        attributes: Sequence[str] = (),
        tallied: Mapping[str, Column] | None = None,
    ):
        self.feed = feed
        self._keep = keep
        self._tallied = {
            "rows": F.lit(True),
            "entries": is_chart_entry(),
            **(tallied or {}),
        }
        self._wanted = {"row_seq", "track_id", "name", "artists", *attributes}
        self._fetched: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        """The clean rows: grain, row_seq, daily_rank, popularity and the `keep` columns."""
        return self._cleaned[0]

    @property
    def tallies(self) -> dict[str, int]:
        """Row counts for `rows`, `entries` and each `tallied` condition."""
        return self._cleaned[1]

    @property
    def n_entries(self) -> int:
        return self.tallies["entries"]

    @property
    def credited_entries(self) -> DataFrame:
        """The entries for tracks with at least one artist, used to build the fact table."""
        first_row_index, metrics = self._firsts
        uncredited_ids = first_row_index.where(~F.col("has_artists")).select("track_id")
        if fits_broadcast(metrics["uncredited_bytes"]):
            return self.entries.join(
                F.broadcast(uncredited_ids), "track_id", "left_anti"
            )
        return salted_join(
            self.entries, uncredited_ids, "track_id", "market", "left_anti"
        )

    @property
    def track_ids(self) -> DataFrame:
        return self._firsts[0].select("track_id")

    @property
    def first_rows(self) -> DataFrame:
        return self.first_values(*self.feed.drop("track_id").columns)

    def first_values(self, *columns: str) -> DataFrame:
        """Select each track's first-row values, rescanning the feed only for uncached columns."""
        if self._fetched is None or not self._wanted.issuperset(columns):
            self._wanted.update(columns)
            projected_feed = self.feed.select(sorted(self._wanted))
            first_row_index, metrics = self._firsts
            first_rows = filter_by_keys(
                projected_feed, first_row_index.select("row_seq"), metrics["n_tracks"]
            )
            self._fetched = materialize(first_rows)
        return self._fetched.select("track_id", *columns)

    @cached_property
    def _cleaned(self) -> tuple[DataFrame, dict]:
        columns = [
            "daily_rank",
            "popularity",
            has_names("artists").alias("has_artists"),
        ]
        count_exprs = {
            name: F.count_if(condition) for name, condition in self._tallied.items()
        }
        # Without extra columns, shuffling the rows is cheaper than rescanning the feed.
        clean_fn = clean_rows_in_place if self._keep else clean_rows
        return materialize_with_metrics(
            clean_fn(self.feed, [*columns, *self._keep]), **count_exprs
        )

    @cached_property
    def _firsts(self) -> tuple[DataFrame, dict]:
        """An index of each track's first clean row, plus size metrics for broadcast decisions."""
        first_row_index = self.rows.groupBy("track_id").agg(
            F.min("row_seq").alias("row_seq"),
            F.min_by("has_artists", "row_seq").alias("has_artists"),
        )
        id_bytes = F.octet_length("track_id") + _ROW_BYTES
        return materialize_with_metrics(
            first_row_index,
            n_tracks=F.count("*"),
            uncredited_bytes=sum_or_zero(F.when(~F.col("has_artists"), id_bytes)),
        )
