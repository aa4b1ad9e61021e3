"""Tables derived directly from the raw inputs, for use when no warehouse has been built.

Each table is computed lazily, so a query that needs no genres never reads the catalogue. The
operators are the same as in the jobs that persist their output, and so are the results.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.analytics.base import Charts
from chartmill.concurrency import run_concurrently
from chartmill.functions.ids import album_name
from chartmill.functions.measures import chart_points, credit_weight
from chartmill.functions.text import join_names, split_names
from chartmill.model import ALBUM_COLUMNS, MOVEMENT_COLUMNS
from chartmill.operators import cleaning, genres, lookups
from chartmill.operators.catalogue import classify_catalogue
from chartmill.operators.cleaning import CleanFeed, CleanRows
from chartmill.operators.dimensions import dim_date
from chartmill.operators.facts import (
    build_market_reach_intervals,
    stays,
    with_market_history,
    with_reach,
)
from chartmill.scratch import materialize
from chartmill.sources.inputs import Inputs


class LabelledArtists:
    """Credited artists after each genre pass. The `credits` callable supplies credits lazily."""

    def __init__(self, inputs: Inputs, credits: Callable[[], DataFrame]):
        self.inputs = inputs
        self._credits = credits

    @cached_property
    def catalogue(self) -> DataFrame:
        """The classified catalogue. Credits are computed concurrently, as all callers need both."""
        classified, _ = run_concurrently(
            self.inputs.spark,
            lambda: materialize(
                classify_catalogue(self.inputs.catalogue, self.inputs.genre_rules)
            ),
            self._credits,
        )
        return classified

    @property
    def catalogue_artists(self) -> DataFrame:
        """The artists after the catalogue pass."""
        catalogue = self.catalogue
        credits = self._credits()
        artists = genres.label_artists_from_catalogue(
            cleaning.extract_artists(credits), catalogue
        )
        return genres.fill_artists_from_tracks(artists, credits, catalogue)

    @cached_property
    def complete_log(self) -> DataFrame:
        """The lookup log, with a row appended for each missing artist."""
        log = self.inputs.lookup_log
        rules = self.inputs.genre_rules
        responses, _ = run_concurrently(
            self.inputs.spark,
            lambda: materialize(
                lookups.classify_responses(self.inputs.lookup_responses, rules)
            ),
            lambda: self.catalogue,
        )
        pending = lookups.get_pending_artists(
            cleaning.extract_artists(self._credits()), log
        )
        new_entries = lookups.match_artists(pending, responses).withColumn(
            "log_seq", F.lit(0)
        )
        return log.unionByName(new_entries, allowMissingColumns=True)

    @cached_property
    def artists(self) -> DataFrame:
        """The artists with their final genres."""
        log = self.complete_log
        return materialize(genres.label_artists_from_log(self.catalogue_artists, log))


class DerivedTables(LabelledArtists):
    """The cleaned feed, with its tracks and artists after each genre pass."""

    def __init__(self, inputs: Inputs, clean: CleanRows | None = None):
        self.clean = clean or CleanFeed(inputs.feed)
        super().__init__(inputs, lambda: self.clean.credits)

    @property
    def track_genres(self) -> DataFrame:
        """Every track_id with its final genre, its source and any artist it was inherited from."""
        return self._with_genres(self.artists, self.clean.track_ids)

    @property
    def tracks(self) -> DataFrame:
        """The track table with its final genres."""
        return self._with_genres(
            self.artists, cleaning.extract_tracks(self.clean.first_rows)
        )

    def _with_genres(self, artists: DataFrame, tracks: DataFrame) -> DataFrame:
        labelled = genres.label_tracks_from_catalogue(tracks, self.catalogue)
        return genres.fill_tracks_from_artists(labelled, self.clean.credits, artists)


def build_normalized_tables(
    inputs: Inputs, clean: CleanRows | None = None, with_genres: bool = True
) -> dict[str, DataFrame]:
    """Build the seven normalized tables without staging, running all three genre passes or none."""
    clean = clean or CleanFeed(
        inputs.feed, [*MOVEMENT_COLUMNS, *ALBUM_COLUMNS], inputs.feed.columns
    )
    if with_genres:
        derived = DerivedTables(inputs, clean)
        labelled_tracks, artists = derived.tracks, derived.artists
    else:
        labelled_tracks = cleaning.extract_tracks(clean.first_rows)
        artists = cleaning.extract_artists(clean.credits)
    market_day_key = ["market", "snapshot_date"]
    # Grouping sets find the distinct market days and the distinct albums in a single scan.
    grouped = clean.rows.groupingSets(
        [market_day_key, list(ALBUM_COLUMNS)], *market_day_key, *ALBUM_COLUMNS
    )
    dimension_members, tracks = run_concurrently(
        inputs.spark,
        lambda: materialize(grouped.agg(F.count("*").alias("n_rows"))),
        lambda: materialize(labelled_tracks),
    )
    market_days = dimension_members.where(F.isnotnull("market"))
    return {
        "calendar": dim_date(market_days),
        "markets": market_days.select("market").distinct(),
        "albums": cleaning.extract_albums(dimension_members.where(F.isnull("market"))),
        "tracks": tracks,
        "artists": artists,
        "credits": clean.credits,
        "entries": clean.entries,
    }


class FeedCharts(Charts):
    """Chart data computed directly from the raw inputs."""

    def __init__(self, inputs: Inputs):
        self._clean = CleanFeed(inputs.feed)
        self._derived = DerivedTables(inputs, self._clean)

    @cached_property
    def all_facts(self) -> DataFrame:
        derived_columns = {
            "year": F.year("snapshot_date"),
            "week": F.weekofyear("snapshot_date"),
            "performance_score": chart_points(),
        }
        return with_market_history(self._clean.credited_entries).withColumns(
            derived_columns
        )

    def with_reach(self, facts: DataFrame) -> DataFrame:
        track_ids = materialize(facts.select("track_id").distinct())
        track_stays = stays(self._clean.credited_entries).join(
            track_ids, "track_id", "left_semi"
        )
        return with_reach(facts, build_market_reach_intervals(track_stays))

    def tracks(self, *attributes: str) -> DataFrame:
        source_columns = {"title": "name", "artist_names": "artists"}
        derived_columns = {
            "title": F.col("name"),
            "artist_names": join_names(split_names("artists")),
            "is_explicit": cleaning.explicit_or_default(),
            "album_name": album_name(),
        }
        first_values = self._clean.first_values(
            *[source_columns.get(name, name) for name in attributes]
        )
        columns = [
            derived_columns.get(name, F.col(name)).alias(name) for name in attributes
        ]
        return first_values.select("track_id", *columns)

    @property
    def track_genres(self) -> DataFrame:
        return self._labelled(self._derived.track_genres, "track_id")

    @property
    def credits(self) -> DataFrame:
        track_artists = self._clean.first_values("artists").withColumn(
            "names", split_names("artists")
        )
        return track_artists.select(
            "track_id",
            F.explode("names").alias("artist_name"),
            credit_weight(F.size("names")).alias("weight_factor"),
        )

    @property
    def artist_names(self) -> DataFrame:
        return self.credits.select("artist_name").distinct()

    @property
    def artist_genres(self) -> DataFrame:
        return self._labelled(self._derived.artists, "artist_id")

    @property
    def market_meta(self) -> DataFrame:
        return self._derived.inputs.market_meta

    def _labelled(self, df: DataFrame, key_column: str) -> DataFrame:
        labelled = df.where(F.isnotnull("genre")).select(key_column, "genre")
        return genres.with_macro_genre(
            labelled, key_column, self._derived.inputs.genre_rules
        )
