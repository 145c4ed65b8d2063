"""Flatten the nested result columns into rows without trimming, casting, filtering, deduplicating or shuffling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def placings(
    results: DataFrame, fields: Sequence[str], keep: Sequence[str] = ("event_key",)
) -> DataFrame:
    """Return one row per final placing, with the given ``fields`` and the ``keep`` columns of its parent row.

    Exploding the array directly would read all six fields from Parquet. Zipping the requested ones prunes the rest.
    """
    field_arrays = results.select(
        *keep, *(F.col("drawtournresults")[field].alias(field) for field in fields)
    )
    return field_arrays.select(*keep, F.inline(F.arrays_zip(*fields)))


def explode_placings(results: DataFrame) -> DataFrame:
    """Return one row per final placing. Events with none keep one row, marked empty or missing in ``list_state``."""
    size = F.array_size("drawtournresults")
    state = F.when(size > 0, "filled").when(size == 0, "empty").otherwise("missing")
    exploded = results.withColumn("list_state", state).select(
        "event_key",
        "comp_id",
        "list_state",
        F.posexplode_outer("drawtournresults").alias("index", "placing"),
    )
    return exploded.select(
        "event_key",
        "comp_id",
        "list_state",
        (F.col("index") + 1).alias("list_pos"),
        "placing.*",
    )


def explode_poule_cells(results: DataFrame) -> DataFrame:
    """Return one row per poule score sheet cell, retaining the full ``sheet`` for opponent lookups."""
    sheets = results.select(
        "event_key",
        "comp_id",
        F.explode("drawpouleround.poules").alias("poule", "sheet"),
    )
    slots = sheets.select("*", F.explode("sheet").alias("slot", "fencer"))
    return slots.select(
        "*", "fencer.name", F.explode("fencer.matches").alias("opponent_slot", "cell")
    ).drop("fencer")


def poule_cells(results: DataFrame) -> DataFrame:
    """Return one row per poule score sheet cell, with the names of both fencers."""
    opponent_name = F.col("sheet")[F.col("opponent_slot")]["name"].alias(
        "opponent_name"
    )
    return explode_poule_cells(results).select(
        "event_key", "poule", "slot", "opponent_slot", "name", opponent_name, "cell"
    )


def poule_standings(results: DataFrame) -> DataFrame:
    """Return one row per fencer in the standings after the poules."""
    standings = results.select(
        "event_key",
        "comp_id",
        F.explode("drawpouleresults").alias("rank_key", "standing"),
    )
    return standings.select("event_key", "comp_id", "rank_key", "standing.*")


def tableau_rounds(results: DataFrame) -> DataFrame:
    """Return one row per elimination round, with ``round_key``, ``tab_size`` and its lines in ``tableau_data``."""
    rounds = results.select(
        "event_key", "comp_id", F.explode("drawtableaux").alias("round_key", "tableau")
    )
    return rounds.select("event_key", "comp_id", "round_key", "tableau.*")


def tableau_lines(results: DataFrame) -> DataFrame:
    """Return one row per line of each elimination round, including byes."""
    columns = ["event_key", "round_key", "tab_size"]
    lines = tableau_rounds(results).select(
        *columns, F.posexplode("tableau_data").alias("index", "line")
    )
    fields = [
        f"line.{name}"
        for name in ("pos", "name", "points_for", "points_against", "code")
    ]
    return lines.select(*columns, (F.col("index") + 1).alias("list_pos"), *fields)
