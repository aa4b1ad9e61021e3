"""Command-line interface. Subcommands and options are generated from function signatures."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from chartmill.analytics import (
    artists,
    best_titles,
    cubes,
    genres,
    head_to_head,
    overlap,
    rankings,
    sound,
    summaries,
    titles,
)
from chartmill.analytics.base import Scope
from chartmill.commands import COMMANDS, scenes, show, sql
from chartmill.plans.warehouse import Warehouse
from chartmill.queries.definitions import get_all_queries
from chartmill.session import build_session

ANALYSES = (
    overlap.market_overlap,
    overlap.overlap_trend,
    overlap.local_exclusives,
    overlap.divergence_drilldown,
    overlap.global_hit_lag,
    overlap.similar_markets,
    overlap.market_cards,
    head_to_head.compare_markets,
    summaries.listed_overlap,
    summaries.overlap_by_continent,
    summaries.overlap_extremes,
    summaries.trend_verdict,
    summaries.market_briefs,
    rankings.weekly_chart,
    rankings.yearly_chart,
    rankings.worldwide_chart,
    rankings.weighted_chart,
    rankings.universal_hits,
    rankings.popular_tracks,
    best_titles.market_best_titles,
    best_titles.genre_week_best_titles,
    best_titles.week_best_titles,
    best_titles.income_group_best_titles,
    cubes.weekly_market_stats,
    cubes.weekly_cube,
    cubes.points_cube,
    genres.genre_share_by_continent,
    genres.top_artist_genres,
    sound.profiles_by_region,
    sound.market_vs_global,
    sound.hits_vs_all_tracks,
    sound.duration_by_tier,
    titles.search_titles,
    titles.title_page,
    titles.track_detail,
    titles.rank_history,
    titles.title_markets,
    artists.search_artists,
    artists.artist_titles,
    artists.artist_weighted_points,
    artists.collaboration_groups,
)

_FILTER_FIELD_TYPES = {field.name: get_args(field.type)[0] for field in fields(Scope)}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("chartmill").setLevel(logging.INFO)
    spark = build_session(options.pop("master"))
    function = options.pop("function")
    output_path = options.pop("save_to", None)
    if "where" in options:
        result_df = _run_analysis(spark, function, **options)
    else:
        result_df = function(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    elif result_df is not None:
        show(result_df)


def _run_analysis(
    spark: SparkSession,
    analysis: Callable,
    warehouse: str,
    where: list[tuple],
    **kwargs,
) -> DataFrame:
    return analysis(Warehouse.open(spark, warehouse).where(**dict(where)), **kwargs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "chartmill", description="A warehouse for daily music charts."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        _add_command(subparsers, command)

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save-to", help="a new folder for the whole result, as Parquet"
    )
    for command in (scenes, sql):
        _add_command(subparsers, command, output_parser)
    query_parser = subparsers.add_parser(
        "query", help="Answer a ready-made question from the raw inputs."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="name")
    for function in get_all_queries().values():
        _add_command(query_subparsers, function, output_parser)

    filter_parser = argparse.ArgumentParser(add_help=False)
    filter_parser.add_argument("warehouse")
    filter_parser.add_argument(
        "--where", nargs="+", type=_condition, default=[], metavar="LEVEL=MEMBER"
    )
    analysis_parser = subparsers.add_parser(
        "analyse", help="Analyse a stored warehouse, or a slice of it."
    )
    analysis_subparsers = analysis_parser.add_subparsers(required=True, metavar="name")
    for function in ANALYSES:
        _add_command(analysis_subparsers, function, filter_parser, output_parser)
    return parser


def _add_command(
    subparsers, function: Callable, *parent_parsers: argparse.ArgumentParser
) -> None:
    """Register a function as a subcommand.

    Each parameter after the first becomes a positional argument, or an option if it has a default.
    """
    docstring = inspect.getdoc(function)
    parser = subparsers.add_parser(
        function.__name__,
        help=docstring.splitlines()[0],
        description=docstring,
        parents=parent_parsers,
    )
    parser.set_defaults(function=function)
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        flag = f"--{parameter.name.replace('_', '-')}"
        nargs = "+" if get_origin(parameter.annotation) is Sequence else None
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=arg_type, nargs=nargs)
        elif arg_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            parser.add_argument(
                flag, type=arg_type, nargs=nargs, default=parameter.default
            )


def _condition(text: str) -> tuple[str, str | int]:
    field_name, _, value = text.partition("=")
    if field_name not in _FILTER_FIELD_TYPES:
        raise argparse.ArgumentTypeError(
            f"the level must be one of {', '.join(_FILTER_FIELD_TYPES)}"
        )
    return field_name, _FILTER_FIELD_TYPES[field_name](value)
