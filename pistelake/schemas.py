"""Schema definitions for the service's documents and the jobs' input tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
ID = LongType()
DATE = DateType()
TIME = TimestampNTZType()


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _string_struct(*names: str) -> StructType:
    return record(**dict.fromkeys(names, TEXT))


def _map_of(value_type: DataType) -> MapType:
    return MapType(TEXT, value_type)


# Nested document schemas. Field names match the results service's spelling.
COMPETITION = _string_struct(
    "cmp_id", "name", "comp_start", "comp_end", "host", "category", "date"
)
LISTED_EVENT = _string_struct(
    "event_id", "event", "category", "short_desc", "long_desc"
)
POULE_SLOT = record(matches=_map_of(TEXT), name=TEXT)
POULE_STANDING = _string_struct(
    "name", "club", "poule", "poule_pos", "initial", "eligable"
)
TABLEAU_LINE = record(
    name=TEXT, points_for=TEXT, points_against=TEXT, code=TEXT, pos=INT
)
PLACING = _string_struct("place", "uid", "name", "region", "club", "country")
EVENT_RESULTS = record(
    detailedResults=BooleanType(),
    drawPouleRound=record(poules=_map_of(_map_of(POULE_SLOT))),
    drawPouleResults=_map_of(POULE_STANDING),
    drawTableaux=_map_of(record(tableau_data=ArrayType(TABLEAU_LINE), tab_size=INT)),
    drawTournResults=ArrayType(PLACING),
)

# Loader inputs: load runs, lines of the bad-id ledger, and the request log.
LOAD_RUNS = record(load_id=ID, prefix=TEXT, id_lo=ID, id_hi=ID, started_at=TIME)
LEDGER_LINES = record(line_no=ID, line_text=TEXT)
FETCH_LOG = record(
    request_id=ID,
    load_id=ID,
    cmp_id=ID,
    attempt=INT,
    requested_at=TIME,
    elapsed_ms=INT,
    status_code=INT,
    failure=TEXT,
    body=TEXT,
)

# Loader state: id reconciliation counts per run, and the mapping from batch name to run.
RUN_SUMMARIES = record(
    load_id=ID,
    batch_file=TEXT,
    **dict.fromkeys(
        [
            "range_ids",
            "known_bad",
            "successful",
            "new_bad",
            "unsuccessful",
            "total",
            "unaccounted",
        ],
        ID,
    ),
)
LANDED_RUNS = record(batch_file=TEXT, started_at=TIME, load_id=ID)

# One row per landed document. ``events`` is a Python dict literal mapping event number to EVENT_RESULTS.
BRONZE = record(
    doc_id=ID,
    batch_file=TEXT,
    loaded_at=TIME,
    cmp=COMPETITION,
    firstevent=TEXT,
    availevents=ArrayType(LISTED_EVENT),
    events=TEXT,
)

# Documents landed from the request log also carry request and run lineage and a count of their
# result entries, so that a load can be validated without reading the payloads.
LANDED = StructType(
    [
        *BRONZE,
        *record(load_id=ID, started_at=TIME, requested_id=ID, delivered_events=INT),
    ]
)
QUARANTINED = StructType([*BRONZE, *record(reason=TEXT)])

COMPETITIONS = record(
    comp_id=ID,
    comp_name=TEXT,
    start_date=DATE,
    end_date=DATE,
    host=TEXT,
    category=TEXT,
    first_event=ShortType(),
    comp_display_date=TEXT,
    comp_year=INT,
)
EVENTS = record(
    event_key=TEXT,
    event_id=ID,
    comp_id=ID,
    event_num=INT,
    category=TEXT,
    short_desc=TEXT,
    long_desc=TEXT,
)
RESULTS = record(
    event_key=TEXT,
    event_id=ID,
    comp_id=ID,
    event_number=INT,
    **{field.name.lower(): field.dataType for field in EVENT_RESULTS},
)
