"""The chart data interface shared by all analyses."""

from abc import ABC, abstractmethod
from copy import copy
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.functions.text import matches_search
from chartmill.model import GLOBAL_MARKET
from chartmill.operators.dimensions import with_market_attributes
from chartmill.operators.joining import KeySet


@dataclass(frozen=True)
class Scope:
    """Filter criteria for the fact table.

    A field set to None is not filtered on. `genre` is a case-sensitive substring match on the
    macro genre.
    """

    market: str | None = None
    continent: str | None = None
    income_group: str | None = None
    year: int | None = None
    week: int | None = None
    genre: str | None = None
    title: str | None = None

    @property
    def has_all_markets(self) -> bool:
        """True if no market, continent or income group filter is set."""
        return (
            self.market is None and self.continent is None and self.income_group is None
        )


class Charts(ABC):
    """Chart facts and their dimensions, either stored or derived from the raw inputs.

    Analyses cover all markets and periods by default; use `where` to filter the facts.
    """

    scope = Scope()

    def where(self, **filters: str | int | None) -> "Charts":
        """Return a copy with the given `Scope` fields overridden."""
        filtered = copy(self)
        filtered.scope = replace(self.scope, **filters)
        filtered._tracks_by_level = self._tracks_by_level
        return filtered

    def in_market(self, market: str) -> "Charts":
        """Return a copy filtered to one market, keeping only the non-geographic filters."""
        return self.where(market=market, continent=None, income_group=None)

    @property
    def facts(self) -> DataFrame:
        """The facts that match the current filters."""
        return self._facts_within(self._chosen_tracks())

    def facts_of(self, tracks: DataFrame) -> DataFrame:
        """Return the filtered facts for the given tracks, applying the track filter on read."""
        return self._facts_within(
            [KeySet(tracks.select("track_id")), *self._chosen_tracks()]
        )

    @property
    def local_facts(self) -> DataFrame:
        """The filtered facts, excluding the global chart."""
        return self.facts.where(F.col("market") != GLOBAL_MARKET)

    @property
    def global_facts(self) -> DataFrame:
        """The global chart's facts, with only the non-geographic filters applied."""
        return self.in_market(GLOBAL_MARKET).facts

    def with_market(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Add market attributes, such as `country_name` or `continent`, to each row."""
        return with_market_attributes(df, self.market_meta, *attributes)

    def all_facts_of(self, tracks: KeySet) -> DataFrame:
        """Filter `all_facts` to the given tracks.

        If a shuffle is needed, rows are salted by market to avoid skew from popular tracks.
        """
        return tracks.among(self.all_facts, "track_id", spread_by="market")

    def tracks_in_scope(self, *attributes: str) -> DataFrame:
        """Return `tracks` with the title filter applied, if one is set."""
        if self.scope.title is None:
            return self.tracks(*attributes)
        return self.tracks_titled(self.scope.title, *attributes)

    def tracks_titled(self, title: str, *attributes: str) -> DataFrame:
        """Return the `tracks` whose title matches exactly."""
        tracks = self.tracks(*dict.fromkeys(["title", *attributes]))
        return tracks.where(F.col("title") == title).select("track_id", *attributes)

    def tracks_matching(self, text: str, *attributes: str) -> DataFrame:
        """Return the `tracks` whose title contains `text` (case-insensitive)."""
        tracks = self.tracks(*dict.fromkeys(["title", *attributes]))
        return tracks.where(matches_search("title", text)).select(
            "track_id", *attributes
        )

    def artists_matching(self, text: str) -> DataFrame:
        """Return the `artist_names` that contain `text` (case-insensitive)."""
        return self.artist_names.where(matches_search("artist_name", text))

    @cached_property
    def _tracks_by_level(self) -> dict[tuple[str, str], KeySet]:
        """Cache of track IDs per title or genre filter, shared by all filtered copies."""
        return {}

    def _chosen_tracks(self) -> list[KeySet]:
        def get_track_keys(field: str, value: str) -> KeySet:
            if (field, value) not in self._tracks_by_level:
                if field == "title":
                    tracks = self.tracks_titled(value)
                else:
                    tracks = self.track_genres.where(
                        F.col("macro_genre").contains(value)
                    )
                self._tracks_by_level[field, value] = KeySet(tracks.select("track_id"))
            return self._tracks_by_level[field, value]

        track_filters = {"title": self.scope.title, "genre": self.scope.genre}
        return [
            get_track_keys(field, value)
            for field, value in track_filters.items()
            if value is not None
        ]

    def _facts_within(self, track_sets: list[KeySet]) -> DataFrame:
        fact_filter = self.scope
        facts = self.all_facts_of(track_sets[0]) if track_sets else self.all_facts
        for tracks in track_sets[1:]:
            facts = tracks.among(facts, "track_id", spread_by="market")
        for field in ("market", "year", "week"):
            if (value := getattr(fact_filter, field)) is not None:
                facts = facts.where(F.col(field) == value)
        for field in ("continent", "income_group"):
            if (value := getattr(fact_filter, field)) is not None:
                facts = (
                    self.with_market(facts, field)
                    .where(F.col(field) == value)
                    .drop(field)
                )
        return facts

    @property
    @abstractmethod
    def all_facts(self) -> DataFrame:
        """The unfiltered fact table, with one row per track_id, market and snapshot_date.

        Other columns: year, week, daily_rank, popularity, performance_score, days_on_chart and
        peak_rank.
        """

    @abstractmethod
    def with_reach(self, facts: DataFrame) -> DataFrame:
        """Add the `n_countries_charted` column to the given facts."""

    @abstractmethod
    def tracks(self, *attributes: str) -> DataFrame:
        """Per track_id, with facts or not, the named ones of: title, artist_names, duration_ms,
        is_explicit, danceability, energy, valence, album_name and album_release_date.
        """

    @property
    @abstractmethod
    def track_genres(self) -> DataFrame:
        """The genre and macro_genre of each track_id that has a genre."""

    @property
    @abstractmethod
    def credits(self) -> DataFrame:
        """One row per track_id and artist_name, with the artist's weight_factor for the track."""

    @property
    @abstractmethod
    def artist_names(self) -> DataFrame:
        """The distinct artist_name values."""

    @property
    @abstractmethod
    def artist_genres(self) -> DataFrame:
        """The genre and macro_genre of each artist_id that has a genre."""

    @property
    @abstractmethod
    def market_meta(self) -> DataFrame:
        """One row per listed market, with its geographic and economic attributes."""
