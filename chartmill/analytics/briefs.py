"""Weekly market summaries, as metrics and as generated text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.analytics.base import Charts
from chartmill.model import GLOBAL_MARKET, MARKET_WEEK_KEY

# A week is upbeat if its mean valence exceeds this, and energetic if its mean energy does.
HIGH_ENERGY_THRESHOLD = 0.6

TOP_TITLE_COLUMNS = ("first_title", "second_title", "third_title")

# Round off floating-point error, which can flip the result for a mean exactly on a threshold.
_STABLE_DECIMALS = 12


def market_briefs(weekly_chart: DataFrame) -> DataFrame:
    """Summarize `weekly_chart` per market and week: title count, mood, energy and top three titles.

    The `brief` column holds a JSON summary. Titles are weighted equally in the means, and missing
    audio features count as 0.
    """
    valence, energy = (
        F.round(name, _STABLE_DECIMALS) for name in ("avg_valence", "avg_energy")
    )
    weekly_stats = weekly_chart.groupBy(*MARKET_WEEK_KEY).agg(
        F.count("*").alias("n_titles"),
        F.avg(F.coalesce("avg_valence", F.lit(0))).alias("avg_valence"),
        F.avg(F.coalesce("avg_energy", F.lit(0))).alias("avg_energy"),
        *[
            value_at_position(position, F.col("title")).alias(name)
            for position, name in enumerate(TOP_TITLE_COLUMNS, 1)
        ],
        _top_titles().alias("top_titles"),
    )
    brief = F.struct(
        *MARKET_WEEK_KEY,
        F.round(valence, 2).alias("avg_valence"),
        F.round(energy, 2).alias("avg_energy"),
        "top_titles",
    )
    return weekly_stats.select(
        *MARKET_WEEK_KEY,
        "n_titles",
        "avg_valence",
        "avg_energy",
        (valence > HIGH_ENERGY_THRESHOLD).alias("is_upbeat"),
        (energy > HIGH_ENERGY_THRESHOLD).alias("is_energetic"),
        *TOP_TITLE_COLUMNS,
        F.to_json(brief).alias("brief"),
    )


def narrative_requests(
    charts: Charts, weekly_chart: DataFrame, compared_with: str = GLOBAL_MARKET
) -> DataFrame:
    """Build commentary inputs per market and week, both standalone and against `compared_with`.

    `subject` and `rival` hold the metrics of the market and of the comparison market. The
    `compared_with` and `rival` columns are null in standalone rows.
    """
    weekly_stats = weekly_chart.groupBy(*MARKET_WEEK_KEY).agg(
        F.lit(charts.scope.genre).cast("string").alias("genre"),
        F.count("*").alias("n_titles"),
        *audio_summary_aggregates(),
        _top_titles().alias("top_titles"),
    )
    metrics = F.struct("country_name", *weekly_stats.drop(*MARKET_WEEK_KEY).columns)
    summaries = charts.with_market(weekly_stats, "country_name").select(
        *MARKET_WEEK_KEY, metrics.alias("subject")
    )
    baseline = summaries.where(F.col("market") == compared_with).toDF(
        "compared_with", "year", "week", "rival"
    )
    comparisons = summaries.where(F.col("market") != compared_with).join(
        baseline, ["year", "week"]
    )
    return summaries.unionByName(comparisons, allowMissingColumns=True)


def audio_summary_aggregates() -> list[Column]:
    """Return the aggregate expressions used to describe a chart's audio features.

    Unlike in `market_briefs`, titles without audio features are counted separately and excluded
    from the means. Otherwise missing data would be reported as low valence.
    """
    has_audio = F.isnotnull("avg_valence") & F.isnotnull("avg_energy")
    valence, energy = (
        F.round(F.avg(F.when(has_audio, F.col(name))), _STABLE_DECIMALS)
        for name in ("avg_valence", "avg_energy")
    )
    return [
        F.count_if(~has_audio).alias("n_without_audio"),
        (valence > HIGH_ENERGY_THRESHOLD).alias("is_upbeat"),
        (energy > HIGH_ENERGY_THRESHOLD).alias("is_energetic"),
        F.round(valence, 2).alias("avg_valence"),
        F.round(energy, 2).alias("avg_energy"),
    ]


def describe_audio_summary(summary: Column) -> Column:
    """Format a sentence on mood and energy from a struct of `audio_summary_aggregates` fields."""
    return F.format_string(
        "Its mood was %s (valence %.2f) and its sound %s (energy %.2f).",
        F.when(summary["is_upbeat"], "upbeat").otherwise("reflective"),
        summary["avg_valence"],
        F.when(summary["is_energetic"], "energetic").otherwise("calm"),
        summary["avg_energy"],
    )


def commentary(year: Column, week: Column, subject: Column, rival: Column) -> Column:
    """Generate a paragraph describing a market's week, based only on the given metrics."""

    def describe_difference(
        feature: str, higher_label: str, lower_label: str
    ) -> Column:
        diff = F.round(subject[feature] - rival[feature], 2)
        direction = F.when(diff > 0, higher_label).otherwise(lower_label)
        description = F.format_string("%s by %.2f", direction, F.abs(diff))
        return F.when(diff == 0, f"neither {higher_label} nor {lower_label}").otherwise(
            description
        )

    top_titles = subject["top_titles"]
    runners_up = F.array_join(F.slice(top_titles, 2, len(TOP_TITLE_COLUMNS)), " and ")
    intro_text = F.format_string(
        "In week %d of %d the %s of %s held %d %s, led by %s%s.",
        week,
        year,
        F.concat_ws(" ", subject["genre"], F.lit("chart")),
        subject["country_name"],
        subject["n_titles"],
        F.when(subject["n_titles"] == 1, "title").otherwise("titles"),
        F.get(top_titles, 0),
        F.when(runners_up != "", F.concat(F.lit(", ahead of "), runners_up)).otherwise(
            ""
        ),
    )
    audio_text = describe_audio_summary(subject)
    n_missing = subject["n_without_audio"]
    partial_audio_text = F.format_string(
        "%s Audio features are missing for %d of the titles.", audio_text, n_missing
    )
    audio_text = (
        F.when(
            n_missing == subject["n_titles"],
            "Audio features are missing for this week.",
        )
        .when(n_missing > 0, partial_audio_text)
        .otherwise(audio_text)
    )
    audio_diff_text = F.format_string(
        "it was %s and %s",
        describe_difference("avg_valence", "brighter", "darker"),
        describe_difference("avg_energy", "livelier", "quieter"),
    )
    both_have_audio = (
        subject["avg_valence"].isNotNull() & rival["avg_valence"].isNotNull()
    )
    comparison_text = F.format_string(
        "Against the chart of %s, led by %s, %s; they share %d of their top three.",
        rival["country_name"],
        F.get(rival["top_titles"], 0),
        F.when(both_have_audio, audio_diff_text).otherwise(
            "its sound cannot be compared"
        ),
        F.size(F.array_intersect(top_titles, rival["top_titles"])),
    )
    return F.concat_ws(
        " ", intro_text, audio_text, F.when(rival.isNotNull(), comparison_text)
    )


def value_at_position(position: int, value: Column) -> Column:
    """Return an aggregate that picks `value` at a chart position, or null if there is no such row."""
    return F.max(F.when(F.col("position") == position, value))


def _top_titles() -> Column:
    title_with_artists = F.concat("title", F.lit(" by "), "artist_names")
    top_title_aggs = [
        value_at_position(position, title_with_artists)
        for position, _ in enumerate(TOP_TITLE_COLUMNS, 1)
    ]
    return F.array_compact(F.array(*top_title_aggs))
