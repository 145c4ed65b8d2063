"""Pure-Python reference implementation of the silver tables, using Python's own parser for the result texts."""

import ast
import json
import os
import re
from collections import defaultdict
from datetime import date, time

from pyspark.sql.types import ArrayType, BooleanType, MapType, StringType, StructType

from pistelake import schemas


def integer(text, bits=64):
    if not isinstance(text, str) or not re.fullmatch(r"\s*[+-]?\d+\s*", text, re.ASCII):
        return None
    return int(text) if -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1) else None


def day(text):
    match = re.fullmatch(r"(\d{4}-\d\d-\d\d)(?:[ T](\d\d?)(:.*))?", text or "")
    try:
        if match and match[2]:
            time.fromisoformat(match[2].zfill(2) + match[3])
        return match and date.fromisoformat(match[1])
    except ValueError:
        return None


def size(collection):
    return None if collection is None else len(collection)


def parse_dict_literal(text):
    try:
        value = ast.literal_eval(text)
    except (SyntaxError, ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def parse_json_object(text):
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def defeats_legacy_repair(value, key=None) -> bool:
    """Return whether a value's literal has a boolean the legacy repair misses, or an escape that is invalid in JSON."""
    if isinstance(value, dict):
        return any(
            defeats_legacy_repair(name) or defeats_legacy_repair(member, name)
            for name, member in value.items()
        )
    if isinstance(value, list):
        return any(map(defeats_legacy_repair, value))
    if isinstance(value, str):
        return any(repr(character)[1:3] in (r"\x", r"\U") for character in value)
    return isinstance(value, bool) and key != "detailedResults"


def typed(value, data_type):
    match data_type, value:
        case StructType(), dict():
            return {
                field.name: typed(value.get(field.name), field.dataType)
                for field in data_type
            }
        case MapType(), dict():
            return {
                key: typed(member, data_type.valueType) for key, member in value.items()
            }
        case ArrayType(), list():
            return [typed(member, data_type.elementType) for member in value]
        case BooleanType(), bool():
            return value
        case _, float() if value.is_integer():
            return typed(int(value), data_type)
        case StringType(), bool():
            return str(value).lower()
        case StringType(), str() | int() | float():
            return str(value)
        case schemas.INT, str() | int():
            return integer(str(value), 32)
    return None


def comp_id(document):
    return integer((document["cmp"] or {}).get("cmp_id"))


def group_by_competition(bronze) -> dict[int, list[dict]]:
    """Group documents by competition id, oldest first."""
    groups = defaultdict(list)
    for document in sorted(
        bronze, key=lambda document: (document["loaded_at"], document["doc_id"])
    ):
        groups[comp_id(document)].append(document)
    groups.pop(None, None)
    return groups


def parse_numbered_results(document) -> list[tuple[int, dict]]:
    """Return the entries with an integer key, cast to the results schema, in source order."""
    entries = (parse_dict_literal(document["events"]) or {}).items()
    null_entry = dict.fromkeys(schemas.EVENT_RESULTS.names)
    numbered = [
        (integer(key, 32), typed(entry, schemas.EVENT_RESULTS) or null_entry)
        for key, entry in entries
    ]
    return [(number, entry) for number, entry in numbered if number is not None]


def is_usable(element) -> bool:
    return bool(
        element and integer(element["event_id"]) is not None and element["short_desc"]
    )


def competitions(bronze) -> dict[int, dict]:
    table = {}
    for key, documents in group_by_competition(bronze).items():
        details = documents[-1]["cmp"]
        start = day(details["comp_start"])
        table[key] = {
            "comp_name": details["name"],
            "start_date": start,
            "comp_year": start and start.year,
            "category": details["category"] or None,
        }
    return table


def events(bronze) -> dict[str, dict]:
    latest_listings = {}
    for document in sorted(
        bronze, key=lambda document: (document["loaded_at"], document["doc_id"])
    ):
        if comp_id(document) is not None:
            for element in filter(is_usable, reversed(document["availevents"] or [])):
                latest_listings[element["event_id"], element["short_desc"]] = (
                    document,
                    element,
                )
    return {
        f"{document['cmp']['cmp_id']}_{event_id}_{code}": element
        | {"comp_id": comp_id(document)}
        for (event_id, code), (document, element) in latest_listings.items()
    }


def results(bronze) -> list[dict]:
    latest_results = {
        key: dict(parse_numbered_results(documents[-1]))
        for key, documents in group_by_competition(bronze).items()
    }
    table = []
    for event_key, event in events(bronze).items():
        number = integer(event["event"], 32)
        if entry := latest_results[event["comp_id"]].get(number):
            key = (event_key, integer(event["event_id"]), event["comp_id"], number)
            table.append(
                dict(zip(schemas.RESULTS.names, (*key, *entry.values()), strict=True))
            )
    return table


def silver(bronze):
    return competitions(bronze), events(bronze), results(bronze)


def merge_results(existing, incoming) -> list[dict]:
    replaced_ids = {row["comp_id"] for row in incoming}
    return [row for row in existing if row["comp_id"] not in replaced_ids] + incoming


def most_wins(competitions, events, results) -> list[tuple]:
    appearances_by_group = defaultdict(set)
    wins_by_group = defaultdict(dict)
    for row in results:
        competition = competitions.get(row["comp_id"])
        event = events.get(row["event_key"])
        if (
            competition
            and event
            and competition["category"] == "open"
            and (competition["comp_year"] or 0) >= 2015
        ):
            for placing in row["drawtournresults"] or []:
                group = (placing and placing["name"], event["short_desc"])
                appearances_by_group[group].add(row["comp_id"])
                if placing and placing["place"] == "1":
                    wins_by_group[group][row["comp_id"]] = competition["start_date"]
    report = []
    for group, wins in wins_by_group.items():
        dates = list(filter(None, wins.values()))
        report.append(
            (
                *group,
                len(appearances_by_group[group]),
                len(wins),
                min(dates, default=None),
                max(dates, default=None),
            )
        )
    return report


def unrecorded(competitions, events, results) -> list[tuple]:
    report = []
    for row in results:
        competition = competitions.get(row["comp_id"])
        event = events.get(row["event_key"])
        if competition and event and row["drawtournresults"] == []:
            competition_fields = (
                competition["comp_name"],
                competition["comp_year"],
                competition["start_date"],
            )
            report.append(
                (
                    row["event_key"],
                    *competition_fields,
                    event["short_desc"],
                    event["long_desc"],
                )
            )
    return report


def faults(bronze) -> list[tuple]:
    issues = []
    for document in bronze:
        entries = parse_dict_literal(document["events"])
        counts = {
            "bad_comp_id": comp_id(document) is None,
            "bad_listing": sum(
                not is_usable(element) for element in document["availevents"] or []
            ),
            "unreadable_events": entries is None
            and document["events"] not in (None, "None", "[]"),
            "bad_event_number": sum(integer(key, 32) is None for key in entries or {}),
        }
        issues += [
            (document["doc_id"], reason, int(n), document["batch_file"])
            for reason, n in counts.items()
            if n
        ]
    return issues


def watch_list(bronze) -> list[tuple]:
    observations_by_event = defaultdict(list)
    for key, documents in group_by_competition(bronze).items():
        for document in documents:
            event_placings = [
                (number, entry["drawTournResults"])
                for number, entry in parse_numbered_results(document)
            ]
            for number, placings in {
                number: placings
                for number, placings in event_placings
                if placings is not None
            }.items():
                observations_by_event[key, number].append(
                    (document["loaded_at"], placings == [])
                )
    report = []
    for event, observations in observations_by_event.items():
        if empty_at := [loaded_at for loaded_at, is_empty in observations if is_empty]:
            filled_at = min(
                (
                    loaded_at
                    for loaded_at, is_empty in observations
                    if not is_empty and loaded_at > empty_at[0]
                ),
                default=None,
            )
            report.append(
                (*event, len(empty_at), empty_at[0], filled_at, observations[-1][1])
            )
    return report


def is_one_edit_apart(left: str, right: str) -> bool:
    prefix_length = len(os.path.commonprefix([left, right]))
    a, b = left[prefix_length:], right[prefix_length:]
    return a != b and (a[1:] in (b, b[1:]) or a == b[1:] or a[1::-1] + a[2:] == b)
