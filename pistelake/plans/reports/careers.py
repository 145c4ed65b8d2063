"""Career reports for registered athletes. All functions operate on the entries table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pistelake.functions.athletes import LAST_MEDAL_PLACE, club_key
from pistelake.operators.ordered import collapse_runs, with_offset_value
from pistelake.sources.scratch import materialize


def build_athlete_profiles(entries: DataFrame) -> DataFrame:
    """Build one row per athlete with their latest attributes, career span, result statistics and main event type.

    The median and mode are exact but memory-efficient: they keep one count per distinct place and event code.
    """

    def latest_non_empty(column: str) -> Column:
        return F.max_by(
            column, F.when(F.col(column) != "", F.struct("start_date", "event_key"))
        ).alias(column)

    entries = materialize(entries)
    # Aggregate distinct counts separately, or Spark would keep median and mode buffers per athlete and competition.
    distinct_counts = (
        entries.select("uid", "comp_id", "season")
        .distinct()
        .groupBy("uid")
        .agg(
            F.count("*").alias("competitions"),
            F.count_distinct("season").alias("seasons"),
        )
    )
    careers = entries.groupBy("uid").agg(
        *map(latest_non_empty, ("name", "club", "region")),
        F.min("start_date").alias("first_date"),
        F.max("start_date").alias("last_date"),
        F.count("*").alias("entries"),
        *win_and_podium_aggregates(),
        F.median("place_num").alias("median_place"),
        F.mode("short_desc", deterministic=True).alias("main_event"),
    )
    stat_columns = ["wins", "podiums", "median_place", "main_event"]
    return careers.join(distinct_counts, "uid").select(
        *careers.drop(*stat_columns).columns, "competitions", "seasons", *stat_columns
    )


def club_spells(entries: DataFrame) -> DataFrame:
    """Collapse each athlete's consecutive entries for the same club into spells.

    Entries without a club are ignored and do not end a spell.
    """
    affiliated = entries.withColumn("club_key", club_key(F.col("club"))).filter(
        F.col("club_key") != ""
    )
    spells = collapse_runs(affiliated, "uid", ["start_date", "event_key"], "club_key")
    return with_offset_value(
        spells, "uid", -1, "club_key", "previous_club"
    ).withColumnsRenamed(
        {
            "stretch": "spell_no",
            "first": "first_date",
            "last": "last_date",
            "rows": "entries",
        }
    )


def count_club_transfers(entries: DataFrame) -> DataFrame:
    """Count athlete transfers in each direction for every pair of clubs with at least one transfer."""
    old_club = F.col("previous_club")
    new_club = F.col("club_key")
    moves = club_spells(entries).filter(old_club.isNotNull())
    return moves.groupBy(
        F.least(old_club, new_club).alias("club_a"),
        F.greatest(old_club, new_club).alias("club_b"),
    ).agg(
        F.count_if(old_club < new_club).alias("a_to_b"),
        F.count_if(old_club > new_club).alias("b_to_a"),
        F.count_distinct("uid").alias("athletes"),
        F.max("first_date").alias("last_move"),
    )


def rolling_form(entries: DataFrame, days: int = 365) -> DataFrame:
    """Aggregate results per athlete and event type over a trailing ``days``-day window, for each day they competed.

    Entries are pre-aggregated by day, so each window holds at most one row per calendar day.
    """
    daily = entries.groupBy("uid", "short_desc", "start_date").agg(
        F.count("*").alias("entries"),
        *win_and_podium_aggregates(),
        F.min("place_num").alias("best_place"),
        F.sum("place_num").alias("place_sum"),
        F.count("place_num").alias("places"),
    )
    career_window = Window.partitionBy("uid", "short_desc").orderBy("day")
    rolling_window = career_window.rangeBetween(1 - days, Window.currentRow)
    return daily.withColumn("day", F.unix_date("start_date")).select(
        "uid",
        "short_desc",
        "start_date",
        *(
            F.sum(column).over(rolling_window).alias(column)
            for column in ("entries", "wins", "podiums")
        ),
        F.min("best_place").over(rolling_window).alias("best_place"),
        F.try_divide(
            F.sum("place_sum").over(rolling_window),
            F.sum("places").over(rolling_window),
        ).alias("mean_place"),
        (F.col("day") - F.lag("day").over(career_window)).alias("days_since_previous"),
    )


def win_and_podium_aggregates() -> list[Column]:
    """Return the ``wins`` and ``podiums`` aggregate expressions for the entries table."""
    place = F.col("place_num")
    return [
        F.count_if(place == 1).alias("wins"),
        F.count_if(place <= LAST_MEDAL_PLACE).alias("podiums"),
    ]
