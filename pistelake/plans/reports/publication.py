"""The public release of all final placings, with a competition index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pistelake.functions.athletes import FIRST_PLACE
from pistelake.plans.facts.crowding import split_skewed_events
from pistelake.sources.files import AnyPath
from pistelake.sources.inputs import SilverTables
from pistelake.sources.layouts import Layout
from pistelake.sources.tables import StoredTable

_COMPETITION_COLUMNS = ["comp_id", "comp_name", "comp_year", "comp_display_date"]
_EVENT_KEY = ["comp_id", "event_key"]
_LINES_LAYOUT = Layout(
    partition_by=("comp_year",), cluster_by=("comp_id", "event_key", "place", "name")
)
_INDEX_LAYOUT = Layout(cluster_by=("comp_id",), primary_key="comp_id")


def publish_results(silver: SilverTables, folder: AnyPath) -> DataFrame:
    """Overwrite a release's ``lines`` and ``index`` tables and return the index, built from the persisted lines."""
    spark = silver.results.sparkSession
    lines = StoredTable(spark, f"{folder}/lines", _LINES_LAYOUT).replace(
        result_lines(silver)
    )
    return StoredTable(spark, f"{folder}/index", _INDEX_LAYOUT).replace(
        build_competition_index(silver, lines)
    )


def result_lines(silver: SilverTables) -> DataFrame:
    """Return deduplicated placings joined to their event and competition details, dropping unmatched rows.

    Event and competition details are joined first, so one shuffle both merges an event's arrays and joins them to the
    details. Skewed events have too many placings for one array, so they are exploded, then deduplicated and joined.
    """
    events = silver.events.select(
        "event_key", F.col("category").alias("age_group"), "short_desc", "long_desc"
    )
    details = silver.results.select(*_EVENT_KEY).distinct().join(events, "event_key")
    details = details.join(
        silver.competitions.select(*_COMPETITION_COLUMNS, "host"), "comp_id"
    )

    regular, skewed = split_skewed_events(silver.results)
    placings = F.array_compact("drawtournresults")
    merged = regular.groupBy(*_EVENT_KEY).agg(
        F.array_distinct(F.flatten(F.collect_set(placings))).alias("placings")
    )
    regular_lines = (
        merged.join(details, _EVENT_KEY)
        .select("*", F.inline("placings"))
        .drop("placings")
    )
    skewed_lines = (
        skewed.select(*_EVENT_KEY, F.inline(placings))
        .distinct()
        .join(details, _EVENT_KEY)
    )
    return skewed_lines.unionByName(regular_lines)


def build_competition_index(silver: SilverTables, lines: DataFrame) -> DataFrame:
    """List every competition with its event and line counts, its first displayed event and that event's winners."""
    results = silver.results.select("comp_id", "event_key", "event_number")
    results = results.join(silver.events.select("event_key", "long_desc"), "event_key")
    results = results.join(
        silver.competitions.select("comp_id", "first_event"), "comp_id"
    )
    first_event = F.when(
        F.col("event_number") == F.col("first_event"),
        F.struct("event_key", "long_desc"),
    )
    event_aggs = F.count_distinct("event_key").alias("events"), F.min(
        first_event
    ).alias("first")
    event_summary = (
        results.groupBy("comp_id")
        .agg(*event_aggs)
        .select("comp_id", "events", "first.*")
    )

    winners = lines.filter(
        (F.col("place") == FIRST_PLACE) & (F.col("name") != "")
    ).groupBy("comp_id", "event_key")
    index = (
        silver.competitions.join(event_summary, "comp_id", "left")
        .join(
            lines.groupBy("comp_id").agg(F.count("*").alias("lines")), "comp_id", "left"
        )
        .join(
            winners.agg(F.sort_array(F.collect_set("name")).alias("names")),
            ["comp_id", "event_key"],
            "left",
        )
    )
    return index.fillna(0, ["events", "lines"]).select(
        *_COMPETITION_COLUMNS,
        "events",
        "lines",
        F.col("event_key").alias("first_event_key"),
        F.col("long_desc").alias("first_event_desc"),
        F.when(F.col("event_key").isNotNull(), F.concat_ws("|", "names")).alias(
            "winners"
        ),
    )
