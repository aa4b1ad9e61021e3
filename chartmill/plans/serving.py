"""Precomputed results for low-latency dashboard reads."""

import json
from collections.abc import Callable, Mapping
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.analytics import (
    briefs,
    cubes,
    genres,
    head_to_head,
    overlap,
    rankings,
    sound,
)
from chartmill.analytics.base import Charts
from chartmill.model import ALL, GLOBAL_MARKET, MARKET_WEEK_KEY
from chartmill.operators.combining import combine_summaries
from chartmill.operators.facts import signature
from chartmill.operators.profiling import row_count
from chartmill.operators.ranking import with_row_number
from chartmill.operators.sketches import build_overlap_summaries
from chartmill.plans.warehouse import Warehouse
from chartmill.scratch import materialize
from chartmill.sources.store import StoreSnapshot, Store

# Maps (year, week, subject market metrics, comparison market metrics) to narrative text.
Narrator = Callable[[Column, Column, Column, Column], Column]


def build_week_pick_list(calendar: DataFrame) -> DataFrame:
    """Return the weeks with chart data, numbered chronologically, with their chart day counts."""
    weeks = calendar.groupBy("year", "week").agg(F.count("*").alias("n_days"))
    return with_row_number(weeks, by=[], order=["year", "week"])


def store_extracts(warehouse: Warehouse, extracts: Store) -> StoreSnapshot:
    """Publish all extracts the dashboard loads at startup from a single warehouse snapshot."""
    markets = warehouse.tables["dim_market"].select(
        "position", "market", "country_name"
    )
    with extracts.publish() as txn:
        txn.replace_all(
            {
                "markets": markets,
                "weeks": build_week_pick_list(warehouse.tables["dim_date"]),
                "market_overlap": overlap.market_overlap(warehouse),
                "pooled_trend": overlap.overlap_trend(warehouse).where(
                    F.col("market") == ALL
                ),
                "universal_hits": rankings.universal_hits(warehouse),
                "sound_by_region": sound.profiles_by_region(warehouse),
                "sound_vs_global": sound.market_vs_global(warehouse),
                "genre_shares": genres.genre_share_by_continent(warehouse),
                "top_artist_genres": genres.top_artist_genres(warehouse),
            }
        )
    return txn


def get_headline_metrics(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the dashboard's headline metrics as a single row, using the stored extracts."""
    markets = extracts["market_overlap"]
    is_first = F.col("position") == 1
    overall_overlap = overlap.overlap_by_continent(markets).where(
        F.col("continent") == ALL
    )
    extremes = markets.agg(
        F.min_by("market", "position").alias("most_local_market"),
        F.min_by("overlap_pct", "position").alias("most_local_pct"),
        F.max_by("market", "position").alias("most_global_market"),
        F.max_by("overlap_pct", "position").alias("most_global_pct"),
    )
    return combine_summaries(
        row_count(markets, "n_markets"),
        row_count(extracts["weeks"], "n_weeks"),
        extremes,
        overall_overlap.select("avg_overlap_pct"),
        overlap.trend_verdict(extracts["pooled_trend"]).select(
            "delta_points", "verdict"
        ),
        extracts["universal_hits"]
        .where(is_first)
        .select(F.col("title").alias("widest_hit")),
        extracts["top_artist_genres"]
        .where(is_first)
        .selectExpr("genre AS top_artist_genre"),
    )


def store_weekly_cube(charts: Charts, store: Store) -> DataFrame:
    """Overwrite `weekly_cube`, partitioned by year and sorted by week to enable data skipping."""
    cube = cubes.weekly_cube(charts).sortWithinPartitions("year", "week")
    with store.publish() as txn:
        return txn.replace("weekly_cube", cube, "year")


def store_overlap_summaries(entries: DataFrame, store: Store) -> DataFrame:
    """Overwrite `overlap_summaries`, used to estimate yearly overlap for any region."""
    with store.publish() as txn:
        return txn.replace("overlap_summaries", build_overlap_summaries(entries))


def narrate_markets(
    charts: Charts,
    store: Store,
    compared_with: str = GLOBAL_MARKET,
    narrator: Narrator = briefs.commentary,
) -> DataFrame:
    """Generate narratives per market and week, standalone and against the `compared_with` market.

    Results are cached in `narratives` and the narrator runs only on cache misses, which matters
    when it is a UDF that calls a text generation service. A change in the fact signature
    invalidates the whole cache. A repeated call looks up its narratives through `editions`,
    without computing any charts or writing anything.
    """
    fact_signature = signature(charts.all_facts).first()["status_signature"]
    cache_key = json.dumps({**asdict(charts.scope), "against": compared_with})
    snapshot = store.current()
    is_cache_valid = snapshot.notes.get("narrated_signature") == fact_signature
    cached_keys = snapshot.notes.get("editions", []) if is_cache_valid else []
    if cache_key not in cached_keys:
        requests = briefs.narrative_requests(
            charts, rankings.weekly_chart(charts), compared_with
        )
        requests = materialize(
            requests.withColumn("request_id", F.md5(F.to_json(F.struct("*"))))
        )
        narrative_col = narrator(
            *map(F.col, ("year", "week", "subject", "rival"))
        ).alias("narrative")
        signature_col = F.lit(fact_signature).alias("signature")
        with store.publish() as snapshot:
            snapshot.notes.update(
                narrated_signature=fact_signature, editions=[*cached_keys, cache_key]
            )
            write = snapshot.append if is_cache_valid else snapshot.replace
            write(
                "editions",
                requests.select(F.lit(cache_key).alias("edition"), "request_id"),
            )
            if is_cache_valid:
                requests = requests.join(
                    snapshot["narratives"], "request_id", "left_anti"
                )
            narratives = requests.select(
                *MARKET_WEEK_KEY,
                "compared_with",
                narrative_col,
                signature_col,
                "request_id"
            )
            write("narratives", narratives)
    requested_ids = snapshot["editions"].where(F.col("edition") == cache_key)
    return (
        snapshot["narratives"]
        .join(requested_ids, "request_id", "left_semi")
        .drop("request_id")
    )


def narrate_genre_scenes(
    charts: Charts,
    store: Store,
    compared_with: str = GLOBAL_MARKET,
    macro_genre: str | None = None,
    narrator: Callable[[Column], Column] = head_to_head.scene_commentary,
) -> DataFrame:
    """Return the `genre_scenes` rows with `figures` replaced by a `narrative` column.

    Results are cached in `scene_narratives`, keyed by a digest of `figures`, and the narrator runs
    only on cache misses. `figures` is always recomputed because genre and title changes do not
    affect the fact signature. A change in the signature invalidates the whole cache.
    """
    fact_signature = signature(charts.all_facts).first()["status_signature"]
    scenes = head_to_head.genre_scenes(charts, compared_with, macro_genre)
    scenes = materialize(scenes.withColumn("request_id", F.md5(F.to_json("figures"))))
    snapshot, cache_misses = store.current(), scenes
    is_cache_valid = (
        snapshot.notes.get("scene_signature") == fact_signature
        and "scene_narratives" in snapshot
    )
    if is_cache_valid:
        cache_misses = scenes.join(
            snapshot["scene_narratives"], "request_id", "left_anti"
        )
    if not is_cache_valid or not cache_misses.isEmpty():
        narratives = cache_misses.select(
            "request_id", narrator(F.col("figures")).alias("narrative")
        )
        with store.publish() as snapshot:
            snapshot.notes["scene_signature"] = fact_signature
            write = snapshot.append if is_cache_valid else snapshot.replace
            write("scene_narratives", narratives)
    return scenes.join(snapshot["scene_narratives"], "request_id").drop(
        "request_id", "figures"
    )
