"""Test jobs that process each regular event in one task and distribute skewed events. All fencers are synthetic."""

import pytest

from pistelake import schemas
from pistelake.plans.facts import crowding
from pistelake.plans.reports.publication import result_lines
from pistelake.sources.inputs import SilverTables, read_archive
from tests.support import assert_same_rows, create_df, read_rows, count_shuffled_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")

ENTRANTS = [(f"Fencer {number}", str(number)) for number in range(1, 21)]
ROUND_ROBIN_BOUT_COUNT = len(ENTRANTS) * (len(ENTRANTS) - 1) // 2


@pytest.fixture(params=["none", "some", "all"])
def any_crowding(request, monkeypatch):
    """Set the skew thresholds so that none, the two largest, or all of a small table's events count as skewed."""
    if request.param != "none":
        monkeypatch.setattr(crowding, "_MAX_EVENT_SIZE", 0)
    if request.param == "some":
        monkeypatch.setattr(crowding, "_MAX_CROWDED_EVENTS", 2)


def result(event_key, placings, names=("Ann", "Bo"), comp_id=1) -> dict:
    """Build a result row from (name, uid) placings, with a poule where each fencer in ``names`` beats all later ones."""
    slots = range(len(names))
    poule_sheet = {
        str(slot): {
            "name": names[slot],
            "matches": {
                str(opponent): "V" if slot < opponent else "D2" for opponent in slots
            },
        }
        for slot in slots
    }
    return {
        "event_key": event_key,
        "comp_id": comp_id,
        "drawpouleround": {"poules": {"1": poule_sheet}},
        "drawtournresults": placings
        and [
            placing and {"name": placing[0], "uid": placing[1]} for placing in placings
        ],
    }


def make_full_result(event_key) -> dict:
    return result(event_key, ENTRANTS, [name for name, _ in ENTRANTS])


def archive(spark, results, event_codes, comp_ids=(1,)) -> SilverTables:
    competitions_df = create_df(
        spark, [{"comp_id": comp_id} for comp_id in comp_ids], schemas.COMPETITIONS
    )
    events_df = create_df(
        spark,
        [{"event_key": key, "short_desc": code} for key, code in event_codes],
        schemas.EVENTS,
    )
    return SilverTables(
        competitions_df, events_df, create_df(spark, results, schemas.RESULTS)
    )


@pytest.fixture
def ten_events(spark):
    return archive(
        spark,
        [make_full_result(key) for key in "abcdefghij"],
        [(key, "WF") for key in "abcdefghij"],
    )


@pytest.fixture
def odd_archive(spark):
    results = [
        result(None, [("Ann", "1")]),
        result("unlisted", [("Bo", "2")]),
        result("unplaced", None),
        result("unplaced", []),
        result("split", [("Ann", "1"), None, (None, "3"), (None, "3")]),
        result("split", [("Ann", "1"), ("Ann", "0"), ("Bo", "2")], names=()),
        result("namesakes", [("Ann", "1"), ("Bo", "2")], comp_id=None),
        result("namesakes", [("Ann", "4")], names=()),
        result("listed twice", [("Ann", "1")], comp_id=2),
    ]
    event_codes = [
        (key, "WF")
        for key in (None, "unplaced", "split", "namesakes", "listed twice", "not held")
    ]
    return archive(
        spark, results, [*event_codes, ("listed twice", "WE")], comp_ids=(1, 2, 2, None)
    )


def test_skew_split_isolates_only_largest_events_and_preserves_all_rows(
    spark, monkeypatch
):
    rows = [
        result("plain", ENTRANTS),
        result("huge", ENTRANTS * 100),
        *[result(None, None)] * 30,
        *[result("x", [])] * 11,
    ]
    results_df = create_df(spark, rows, schemas.RESULTS)

    def count_rows_by_event():
        return [
            dict(split_df.groupBy("event_key").count().collect())
            for split_df in crowding.split_skewed_events(results_df)
        ]

    assert count_rows_by_event() == [{"plain": 1}, {"huge": 1, None: 30, "x": 11}]
    monkeypatch.setattr(crowding, "_MAX_CROWDED_EVENTS", 2)
    assert count_rows_by_event() == [{"plain": 1, "x": 11}, {"huge": 1, None: 30}]


def test_result_lines_join_details_at_event_grain(ten_events):
    assert count_shuffled_rows(result_lines(ten_events)) < 10 * len(ENTRANTS)


@pytest.mark.parametrize("job", [result_lines])
def test_skewed_event_rows_are_deduplicated_before_shuffle(spark, job):
    assert (
        count_shuffled_rows(
            job(archive(spark, [result("a", ENTRANTS[:2])] * 5_000, [("a", "WF")]))
        )
        < 1_000
    )


@pytest.mark.usefixtures("any_crowding")
def test_result_lines_are_independent_of_skew_thresholds(spark, awkward_dir):
    events = {row["event_key"]: row for row in read_rows(awkward_dir, "archive_events")}
    competitions = {
        row["comp_id"]: row for row in read_rows(awkward_dir, "archive_competitions")
    }
    expected = {
        (
            *(row["comp_id"], row["event_key"], *placing.values()),
            *map(events[row["event_key"]].get, ["category", "short_desc", "long_desc"]),
            *map(
                competitions[row["comp_id"]].get,
                ["comp_name", "comp_year", "comp_display_date", "host"],
            ),
        )
        for row in read_rows(awkward_dir, "archive_results")
        for placing in row["drawtournresults"] or []
        if placing and row["event_key"] in events and row["comp_id"] in competitions
    }
    assert_same_rows(result_lines(read_archive(spark, awkward_dir)), expected)


@pytest.mark.usefixtures("any_crowding")
def test_result_lines_handle_null_unmatched_and_duplicate_join_keys(odd_archive):
    expected = [
        *(
            ("split", name, uid, "WF")
            for name, uid in [("Ann", "1"), ("Ann", "0"), ("Bo", "2"), (None, "3")]
        ),
        ("namesakes", "Ann", "4", "WF"),
        *[("listed twice", "Ann", "1", code) for code in ("WF", "WE")] * 2,
    ]
    assert_same_rows(
        result_lines(odd_archive).select("event_key", "name", "uid", "short_desc"),
        expected,
    )


@pytest.mark.parametrize("job", [result_lines])
def test_empty_results_produce_no_rows(spark, job):
    assert job(archive(spark, [], [("a", "WF")])).isEmpty()
