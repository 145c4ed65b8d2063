"""Bronze-to-silver transformations for competitions, events and event results.

Bronze can hold several versions of a competition, so each table keeps the latest record per key. This makes
the output independent of input order and partitioning. Values that cannot be cast become null; rows without
a key are excluded here and quarantined separately.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pistelake import schemas
from pistelake.functions.arrays import prebuilt
from pistelake.functions.casts import empty_to_null, to_date, to_id, to_integer
from pistelake.functions.documents import (
    competition_id,
    delivered_events,
    has_event_key,
    legacy_result_entries,
    newest_first,
    numbered_entries,
    result_entries,
)
from pistelake.functions.json_values import parse_leniently
from pistelake.operators.groups import first_per_group
from pistelake.operators.joins import lookup_join
from pistelake.sources.layouts import Buckets, Layout

COMPETITIONS_LAYOUT = Layout(
    partition_by=("comp_year", "category"),
    cluster_by=("comp_id",),
    primary_key="comp_id",
)
EVENTS_LAYOUT = Layout(
    partition_by=("short_desc", "category"),
    cluster_by=("event_id",),
    primary_key="event_key",
)
RESULTS_LAYOUT = Layout(cluster_by=("event_key",), primary_key="event_key")
# The stored history has duplicate event keys and no way to pick the right version, so they are reported, not rejected.
# Merges replace whole competitions, so bucket by comp_id to co-locate their rows.
RESULT_HISTORY_LAYOUT = Layout(cluster_by=("event_key",), buckets=Buckets("comp_id"))

# The service assigns event ids globally, so this natural key is stable when an event moves between competitions.
EVENT_IDENTITY = ("event_id_text", "short_desc")


def filter_identified_documents(bronze: DataFrame) -> DataFrame:
    """Add ``comp_id`` and drop the documents where it is null."""
    return bronze.withColumn("comp_id", competition_id()).filter(
        F.col("comp_id").isNotNull()
    )


def get_latest_documents(bronze: DataFrame) -> DataFrame:
    """Return the latest document for each competition, with its ``comp_id``."""
    return first_per_group(
        filter_identified_documents(bronze), ["comp_id"], newest_first()
    )


def competition_columns() -> list[Column]:
    """Return the column expressions that map a document with a ``comp_id`` to the competitions schema."""
    start_date = to_date(F.col("cmp.comp_start"))
    return [
        F.col("comp_id"),
        F.col("cmp.name").alias("comp_name"),
        start_date.alias("start_date"),
        to_date(F.col("cmp.comp_end")).alias("end_date"),
        F.col("cmp.host"),
        empty_to_null(F.col("cmp.category")).alias("category"),
        to_integer(F.col("firstevent"), "smallint").alias("first_event"),
        F.col("cmp.date").alias("comp_display_date"),
        F.year(start_date).alias("comp_year"),
    ]


def competitions(bronze: DataFrame) -> DataFrame:
    """Build one typed row per competition, taking all values from its latest document."""
    return get_latest_documents(bronze).select(*competition_columns())


def nullify_empty_category(history: DataFrame) -> DataFrame:
    """Convert empty categories to null in stored competitions or events, to match newly built rows."""
    return history.withColumn("category", empty_to_null(F.col("category")))


def listed_events(bronze: DataFrame) -> DataFrame:
    """Explode each document's event listing into typed rows with lineage columns, dropping events without a key."""
    listings = filter_identified_documents(bronze).select(
        "comp_id",
        "cmp.cmp_id",
        "loaded_at",
        "doc_id",
        F.posexplode("availevents").alias("list_pos", "listed"),
    )
    event = F.col("listed")
    return listings.filter(has_event_key(event)).select(
        F.concat_ws("_", "cmp_id", event["event_id"], event["short_desc"]).alias(
            "event_key"
        ),
        to_id(event["event_id"]).alias("event_id"),
        "comp_id",
        to_integer(event["event"]).alias("event_num"),
        empty_to_null(event["category"]).alias("category"),
        "listed.short_desc",
        "listed.long_desc",
        event["event_id"].alias("event_id_text"),
        "loaded_at",
        "doc_id",
        "list_pos",
    )


def get_latest_listings(
    listings: DataFrame, identity: tuple[str, ...] = EVENT_IDENTITY
) -> DataFrame:
    """Deduplicate ``listed_events`` rows by ``identity``, keeping the first occurrence in the latest document."""
    return first_per_group(listings, identity, [*newest_first(), "list_pos"])


def events(bronze: DataFrame, identity: tuple[str, ...] = EVENT_IDENTITY) -> DataFrame:
    """Build one row per event listed in any document, including superseded documents.

    Add 'comp_id' to ``identity`` to distinguish events that share an id across competitions.
    """
    return get_latest_listings(listed_events(bronze), identity).select(
        *schemas.EVENTS.names
    )


def results(bronze: DataFrame, events: DataFrame) -> DataFrame:
    """Build the typed, nested results of each event from its competition's latest document.

    Documents are deduplicated before parsing, and entries are joined to their events while they are
    still compact, unparsed strings.
    """
    entries = get_latest_documents(bronze).select(
        "comp_id", F.inline(delivered_events(result_entries()))
    )
    return _to_typed_results(
        _select_event_keys(events).join(entries, ["comp_id", "event_number"])
    )


def build_clustered_results(
    parsed_documents: DataFrame, events: DataFrame, layout: Layout = RESULTS_LAYOUT
) -> DataFrame:
    """Build the same rows as ``results`` from documents with pre-parsed ``entries``, repartitioned for ``layout``.

    Events are matched to their competition's latest document using a narrow projection, so the entries are
    shuffled only for one join and for range partitioning. Sampling the range boundaries takes an extra pass over
    the rows, so the entries are converted to typed columns last.
    """
    documents = filter_identified_documents(parsed_documents)
    version_cols = ["comp_id", "loaded_at", "doc_id"]
    latest = first_per_group(
        documents.select(*version_cols), ["comp_id"], newest_first()
    )
    entries = documents.select(
        *version_cols, F.inline(delivered_events(F.col("entries")))
    )
    joined = lookup_join(_select_event_keys(events), latest, ["comp_id"]).join(
        entries, [*version_cols, "event_number"]
    )
    # Deduplicate, because a batch copied under another name repeats its documents with the same ids.
    joined = first_per_group(
        joined, [*version_cols, "event_number", "event_key"], ["event_id"]
    )
    return _to_typed_results(layout.distributed(joined, costly=True))


def legacy_results(bronze: DataFrame, events: DataFrame) -> DataFrame:
    """Reproduce the legacy results table, applying the legacy repair and using all documents, not just the latest."""
    entries = filter_identified_documents(bronze).select(
        "comp_id", F.inline(numbered_entries(legacy_result_entries()))
    )
    return _to_typed_results(
        _select_event_keys(events).join(entries, ["comp_id", "event_number"])
    )


def _select_event_keys(events: DataFrame) -> DataFrame:
    return events.select(
        "event_key", "event_id", "comp_id", F.col("event_num").alias("event_number")
    )


@prebuilt
def _parsed_entry() -> Column:
    return parse_leniently(F.col("entry"), schemas.EVENT_RESULTS)


def _to_typed_results(entries: DataFrame) -> DataFrame:
    parsed = entries.withColumn("parsed", _parsed_entry())
    fields = [
        F.col("parsed")[name].alias(name.lower())
        for name in schemas.EVENT_RESULTS.names
    ]
    return parsed.select("event_key", "event_id", "comp_id", "event_number", *fields)
