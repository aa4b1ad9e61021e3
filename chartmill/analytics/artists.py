"""Artist analyses: chart points, charted titles and collaboration groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.analytics.base import Charts
from chartmill.functions.dates import day_bit, day_block
from chartmill.functions.text import unjoin_names
from chartmill.operators.graph import connected_components
from chartmill.operators.joining import salted_join
from chartmill.operators.ranking import with_distributed_row_number, top_k_per_group
from chartmill.scratch import materialize


def search_artists(charts: Charts, text: str, k: int = 15) -> DataFrame:
    """Return the first k artist names containing `text` (case-insensitive), in code-point order."""
    return top_k_per_group(charts.artists_matching(text), k, ["artist_name"]).select(
        "position", "artist_name"
    )


def artist_weighted_points(charts: Charts) -> DataFrame:
    """Sum chart points per artist and year, both unweighted and weighted by credit share."""
    weighted_points = F.col("points") * F.col("weight_factor")
    return (
        charts.facts.groupBy("track_id", "year")
        .agg(F.count("*").alias("n_facts"), F.sum("performance_score").alias("points"))
        .join(charts.credits, "track_id")
        .groupBy("artist_name", "year")
        .agg(
            F.sum("n_facts").alias("n_facts"),
            F.count("*").alias("n_tracks"),
            F.sum("points").alias("full_points"),
            F.sum(weighted_points).cast("decimal(24,4)").alias("weighted_points"),
        )
    )


def artist_titles(charts: Charts, artist: str | None = None) -> DataFrame:
    """Rank each artist's titles by days on chart, descending.

    Pass `artist` to filter to a single artist. Artist names are matched case-insensitively.
    """
    lowercase_names = F.transform(
        unjoin_names("artist_names"), lambda name: F.lower(name)
    )
    tracks = charts.tracks("title", "artist_names")
    track_artists = tracks.withColumn(
        "artist", F.explode(F.array_distinct(lowercase_names))
    )
    if artist is not None:
        track_artists = track_artists.where(F.col("artist") == F.lower(F.lit(artist)))
    epoch_day = F.unix_date("snapshot_date")
    title_aggs = [
        F.min("artist_names").alias("artist_names"),
        F.min("best_rank").alias("best_rank"),
        F.max("max_popularity").alias("max_popularity"),
    ]
    title_stats = (
        charts.facts.groupBy("track_id", day_block(epoch_day).alias("block"))
        .agg(
            F.bit_or(day_bit(epoch_day)).alias("days"),
            F.min("daily_rank").alias("best_rank"),
            F.max("popularity").alias("max_popularity"),
        )
        .join(track_artists, "track_id")
        .groupBy("artist", "title", "block")
        .agg(F.bit_or("days").alias("days"), *title_aggs)
        .groupBy("artist", "title")
        .agg(F.sum(F.bit_count("days")).cast("int").alias("days_on_chart"), *title_aggs)
    )
    return with_distributed_row_number(
        title_stats, ["artist"], [F.desc("days_on_chart"), "title"]
    ).select(
        "artist",
        "title",
        "position",
        "artist_names",
        "best_rank",
        "days_on_chart",
        "max_popularity",
    )


def collaboration_groups(charts: Charts) -> DataFrame:
    """Return each artist's collaboration group and number of direct collaborators.

    A group is a connected component of the graph of artists who share a track. Adding an edge from
    each member of a lineup to its first member yields the same components as adding all pairs.
    """
    lineups = materialize(
        charts.tracks("artist_names")
        .select("artist_names")
        .distinct()
        .select(F.md5("artist_names"), unjoin_names("artist_names"))
        .toDF("line_up", "members")
    )
    edges = lineups.where(F.size("members") > 1).select(
        F.explode(F.slice("members", 2, F.size("members"))).alias("node"),
        F.get("members", 0).alias("other"),
    )
    components = connected_components(edges).toDF("artist_name", "component")
    artists = materialize(
        _count_collaborators(lineups)
        .join(components, "artist_name", "left")
        .withColumn("component", F.coalesce("component", "artist_name"))
    )
    groups = artists.groupBy("component").agg(
        F.min("artist_name").alias("group_name"), F.count("*").alias("group_size")
    )
    return salted_join(artists, groups, "component", spread_by="artist_name").select(
        "artist_name", "group_name", "group_size", "n_collaborators"
    )


def _count_collaborators(lineups: DataFrame) -> DataFrame:
    """Count each artist's distinct collaborators without generating all artist pairs.

    Artists with the same set of multi-artist lineups form an equivalence class (`career`). One
    representative replaces the class on both sides of the count. The class's largest lineup
    (`home`) contributes its size, less the artist. Every other lineup adds only the classes missing
    from the largest one; that set difference is computed once per (`home`, `line_up`) pair.
    """
    memberships = lineups.select(
        "line_up",
        F.size("members").alias("size"),
        F.explode("members").alias("artist_name"),
    )
    is_collaboration = F.col("size") > 1
    # Hash each artist's set of multi-artist lineups to 128 bits to avoid collecting it as a list.
    hashes = [
        F.when(is_collaboration, F.xxhash64(F.lit(seed), "line_up")).otherwise(0)
        for seed in (1, 2)
    ]
    artists = materialize(
        memberships.groupBy("artist_name").agg(
            F.array(*map(F.bit_xor, hashes)).alias("career"),
            F.max(F.struct("size", "line_up")).alias("largest"),
        )
    )
    artist_classes = materialize(
        artists.where("largest.size > 1")
        .groupBy(
            "career",
            F.col("largest.line_up").alias("home"),
            F.expr("largest.size home_size"),
        )
        .agg(F.min("artist_name").alias("artist_name"), F.count("*").alias("n_artists"))
    )
    class_lineups = materialize(
        salted_join(
            memberships.where(is_collaboration),
            artist_classes,
            "artist_name",
            "line_up",
        )
    )
    representatives = materialize(
        class_lineups.groupBy("line_up").agg(
            F.collect_list("artist_name").alias("cast")
        )
    )
    secondary_lineups = class_lineups.where("line_up != home").select(
        "career", "home", "line_up"
    )
    lineup_diffs = (
        secondary_lineups.select("home", "line_up")
        .distinct()
        .join(representatives, "line_up")
        .join(representatives.toDF("home", "at_home"), "home")
        .select(F.struct("home", "line_up"), F.array_except("cast", "at_home"))
        .toDF("visit", "newcomers")
    )
    secondary_lineups = secondary_lineups.select(
        "career", F.struct("home", "line_up").alias("visit")
    )
    extra_collaborators = materialize(
        salted_join(secondary_lineups, lineup_diffs, "visit", spread_by="career")
        .select("career", F.explode("newcomers").alias("artist_name"))
        .distinct()
    )
    class_sizes = artist_classes.select("artist_name", "n_artists")
    extra_counts = salted_join(
        extra_collaborators, class_sizes, "artist_name", spread_by="career"
    )
    counts_by_class = (
        artist_classes.selectExpr("career", "home_size - 1 AS n_artists")
        .union(extra_counts.select("career", "n_artists"))
        .groupBy("career")
        .agg(F.sum("n_artists").alias("n_artists"))
    )
    counts_by_artist = salted_join(
        artists, counts_by_class, "career", "artist_name", "left"
    )
    return counts_by_artist.select(
        "artist_name", F.zeroifnull("n_artists").alias("n_collaborators")
    )
