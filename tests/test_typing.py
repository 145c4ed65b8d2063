"""Tests that values are cast consistently, regardless of other fields in the document. All test data is synthetic."""

import json
from datetime import date, datetime

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pistelake import schemas
from pistelake.functions.casts import to_date
from pistelake.functions.json_values import parse_leniently
from pistelake.plans.lakehouse.queries import lakehouse_full_refresh
from pistelake.plans.silver.queries import placing_corrections, results_silver
from pistelake.streaming.queries import stream_wins_leaderboard
from tests import brute_force
from tests.support import assert_same_rows, collect_dicts, create_df, write_rows

NUMBERS = st.from_regex(
    r"-?[1-9][0-9]{0,5}(\.(0|00|5|50|25))?([eE]\+?[2-9])?", fullmatch=True
)
VALUES = NUMBERS | st.sampled_from(
    ['"1.0"', '"7"', '""', "null", "true", "[]", '{"a":1}']
)


def objects(keys, values):
    """Return a strategy that generates JSON object strings, possibly with duplicate keys."""
    members = st.lists(
        st.builds('"{}":{}'.format, st.sampled_from(keys), values), max_size=3
    )
    return members.map(lambda pairs: "{" + ",".join(pairs) + "}")


SLOTS = objects(["matches"], objects("12", VALUES))
MEMBERS = st.one_of(
    objects(["place", "uid"], VALUES).map('"drawTournResults":[{}]'.format),
    objects("12", objects(["name", "poule"], VALUES)).map(
        '"drawPouleResults":{}'.format
    ),
    objects("1", objects("12", SLOTS)).map('"drawPouleRound":{{"poules":{}}}'.format),
)


@given(st.lists(MEMBERS, min_size=60, max_size=60))
@settings(
    deadline=None,
    max_examples=6,
    suppress_health_check=list(HealthCheck),
    phases=[Phase.generate],
)
def test_malformed_field_does_not_affect_other_fields(spark, members):
    texts = [
        f"{{{member}{malformed_field}}}"
        for member in members
        for malformed_field in ("", ',"drawTableaux":[]')
    ]
    entry_col = parse_leniently(F.col("text"), schemas.EVENT_RESULTS)
    parsed_df = create_df(spark, zip(texts), "text string").withColumn(
        "entry", entry_col
    )
    expected = [
        {
            "text": text,
            "entry": brute_force.typed(json.loads(text), schemas.EVENT_RESULTS),
        }
        for text in texts
    ]
    assert_same_rows(collect_dicts(parsed_df), expected)
    expected_sizes = [
        (brute_force.size(row["entry"]["drawPouleResults"]),) for row in expected
    ]
    assert_same_rows(
        parsed_df.select(F.array_size(F.map_keys("entry.drawPouleResults"))),
        expected_sizes,
    )


def test_all_jobs_handle_floats_and_duplicate_keys_consistently(spark, tmp_path):
    placings = "'drawTournResults': [{'place': 1.0, 'uid': 12345678.0, 'name': 'Ada'}, {'place': 2.0, 'uid': '2'}]"
    documents = [
        {
            "doc_id": doc_id,
            "loaded_at": datetime(2026, 1, 1),
            "cmp": {"cmp_id": "1", "comp_start": "2020-01-01", "category": "open"},
            "availevents": [{"event_id": "9", "event": "1", "short_desc": "ME"}],
            "events": f"{{'1': {{{placings}, 'drawPouleResults': {standings}}}}}",
        }
        for doc_id, standings in enumerate(
            ["[]", "{'1': {'name': 'old'}, '1': {'name': 'new'}}"]
        )
    ]
    write_rows(tmp_path / "results_bronze.parquet", documents, schemas.BRONZE)
    assert results_silver(spark, str(tmp_path)).first().poule_results == 1
    assert placing_corrections(spark, str(tmp_path)).isEmpty()
    for query in (lakehouse_full_refresh, stream_wins_leaderboard):
        assert_same_rows(
            query(spark, str(tmp_path)).select("name", "tourns_won"), [("Ada", 1)]
        )


def test_to_date_accepts_only_valid_time_suffixes(spark):
    valid_times = [
        "",
        " 0:00",
        "T23:59",
        " 09:30:59",
        "T09:30:00.123Z",
        " 09:30:00 +11:00",
        "T09:30-0530",
    ]
    invalid_times = [
        " 99:99",
        " 99:99junk",
        " 24:01",
        " 09:60",
        " 09:30:61",
        " 09:30junk",
        " 09:30\n",
        " 09",
        " ",
        "T09:30+25",
    ]
    input_df = create_df(
        spark,
        [(f"2020-01-01{suffix}",) for suffix in valid_times + invalid_times],
        "text string",
    )
    parsed_dates = [row[0] for row in input_df.select(to_date(F.col("text"))).collect()]
    assert parsed_dates == [date(2020, 1, 1)] * len(valid_times) + [None] * len(
        invalid_times
    )
