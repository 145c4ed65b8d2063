"""Reports on competition wins: win counts, leaderboards and title streaks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pistelake.functions.athletes import FIRST_PLACE, is_known_uid
from pistelake.operators.groups import first_per_group, top_per_group
from pistelake.operators.joins import lookup_join
from pistelake.plans.facts.flatten import placings
from pistelake.sources.inputs import SilverTables

# By default, the most-wins report covers the open category from SINCE_YEAR onwards.
OPEN_CATEGORY = "open"
SINCE_YEAR = 2015


def is_qualifying_competition(
    since_year: int = SINCE_YEAR, category: str = OPEN_CATEGORY
) -> Column:
    """Return the competition filter for the most-wins report. Both predicates enable partition pruning."""
    return (F.col("comp_year") >= since_year) & (F.col("category") == category)


def most_wins(
    silver: SilverTables, since_year: int = SINCE_YEAR, category: str = OPEN_CATEGORY
) -> DataFrame:
    """Count competitions attended and won, with first and last win dates, for each name and event type with a win.

    Names are matched exactly, so athletes who share a name are merged and spelling variants are counted separately.
    ``count_wins_by_uid`` avoids both problems.
    """
    results = _enrich_results(
        silver._replace(
            competitions=silver.competitions.filter(
                is_qualifying_competition(since_year, category)
            )
        )
    )
    appearances = placings(
        results, ["name", "place"], keep=["event", "comp_id", "start_date"]
    )
    return sort_by_wins(count_wins(appearances, ["name", "event"]))


def count_wins(appearances: DataFrame, keys: list[str]) -> DataFrame:
    """Count the distinct competitions attended and won per group, keeping only groups with at least one win.

    Pre-aggregating to one row per group and competition turns both distinct counts into plain counts, which
    avoids a Spark Expand step that would triple the rows.
    """
    per_competition = appearances.groupBy(*keys, "comp_id", "start_date")
    per_competition = per_competition.agg(
        F.bool_or(F.col("place") == FIRST_PLACE).alias("won")
    )
    win_date = F.when(F.col("won"), F.col("start_date"))
    win_counts = per_competition.groupBy(*keys).agg(
        F.count("*").alias("tourns_attended"),
        F.count_if("won").alias("tourns_won"),
        F.min(win_date).alias("first_win_date"),
        F.max(win_date).alias("last_win_date"),
    )
    return win_counts.filter(F.col("tourns_won") > 0)


def sort_by_wins(report: DataFrame) -> DataFrame:
    """Sort the most-wins report for publication: by wins descending, then by name and event type."""
    return report.orderBy(F.desc("tourns_won"), "name", "event")


def build_leaderboard(report: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` names by wins for each event type in the most-wins report."""
    leaders = top_per_group(
        report.filter(F.col("name") != ""),
        ["event"],
        [F.desc("tourns_won"), "name"],
        top_n,
    )
    win_rate = F.col("tourns_won") / F.col("tourns_attended")
    return leaders.select(
        "event",
        "position",
        "name",
        "tourns_won",
        "tourns_attended",
        win_rate.alias("win_rate"),
    )


def count_wins_by_uid(silver: SilverTables) -> DataFrame:
    """Count all-time wins per registration number, category and event type, labelled with the most frequent name."""
    return _count_wins_with_name(
        _get_registered_appearances(silver), ["uid", "category", "event"]
    )


def count_wins_by_person(silver: SilverTables, clusters: DataFrame) -> DataFrame:
    """Count wins like ``count_wins_by_uid``, but combine UIDs that share a ``cluster_id`` in ``clusters``."""
    cluster_columns = ["cluster_id", "cluster_size"]
    appearances = lookup_join(
        _get_registered_appearances(silver),
        clusters.select("uid", *cluster_columns),
        ["uid"],
    )
    return _count_wins_with_name(appearances, [*cluster_columns, "category", "event"])


def find_title_streaks(entries: DataFrame, min_seasons: int = 2) -> DataFrame:
    """Find runs of consecutive seasons in which an athlete won an open competition in the same event type."""
    titles = entries.filter(
        (F.col("place_num") == 1) & (F.col("comp_category") == OPEN_CATEGORY)
    )
    season_titles = titles.groupBy("uid", "short_desc", "season").agg(
        F.count_distinct("comp_id").alias("titles")
    )
    # Gaps and islands: the window has one row per season, so season minus row number is constant within a streak.
    streak_id = F.col("season") - F.row_number().over(
        Window.partitionBy("uid", "short_desc").orderBy("season")
    )
    return (
        season_titles.withColumn("streak", streak_id)
        .groupBy("uid", "short_desc", "streak")
        .agg(
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
            F.count("*").cast("int").alias("seasons"),
            F.sum("titles").alias("tourns_won"),
        )
        .filter(F.col("seasons") >= min_seasons)
        .drop("streak")
    )


def _get_registered_appearances(silver: SilverTables) -> DataFrame:
    event_columns = ["event_key", "category", "event", "comp_id", "start_date"]
    return placings(
        _enrich_results(silver), ["uid", "name", "place"], event_columns
    ).filter(is_known_uid(F.col("uid")))


def _count_wins_with_name(appearances: DataFrame, keys: list[str]) -> DataFrame:
    """Run ``count_wins`` and label each group with the name it used in the most events."""
    name_counts = appearances.filter(F.col("name") != "").groupBy(*keys, "name")
    name_counts = name_counts.agg(F.count_distinct("event_key").alias("events"))
    display_names = first_per_group(name_counts, keys, [F.desc("events"), "name"])
    win_counts = count_wins(appearances, keys)
    return lookup_join(win_counts, display_names, keys, "left").select(
        *keys, "name", *win_counts.drop(*keys).columns
    )


def _enrich_results(silver: SilverTables) -> DataFrame:
    """Join competition details and event type to the results at event grain, before placings are exploded."""
    competitions = silver.competitions.select("comp_id", "start_date", "category")
    events = silver.events.select("event_key", F.col("short_desc").alias("event"))
    return silver.results.join(competitions, "comp_id").join(events, "event_key")
