"""Generate small input tables in which nearly every row is an edge case.

All data, including names and corrupted texts, is synthetic. Values are drawn from small pools, so
key collisions, duplicate rows and ties are common.
"""

import json
import random
from datetime import date, datetime, timedelta

from pyspark.sql.types import ArrayType

from pistelake.schemas import ID, TEXT, TIME, record
from pistelake.sources.inputs import TABLE_SCHEMAS
from tests.support import write_rows

LARGE_ID = 2**40
COMPETITION_IDS = [3, 3, 3, *range(4, 14), LARGE_ID, LARGE_ID + 1]
NAMES = [
    *("Ada Vik", "ada  vik", "Ada\xa0Vik ", "Ada Vki", "Ada Viik"),
    *("Bo Nonell", "Bo Nonel", "True O'Hale", 'Cy "Z" Dell'),
    *(
        "Zoë Ström",
        "Zoë Ström",
        "ZOË STRÖM",
        "\U0001f93a Ek",
        "～ Ek",
        "Ek\\",
        "Ek\t",
        "NoneNone",
        "[Ek]",
    ),
]
EVENT_CODES = ["ME", "ME", "ME", "WF", "WF", "me", "ME ", "M/E", "", None]
CATEGORIES = ["open"] * 8 + ["Open", "open ", "u17/u20", "007", "", None]
DATES = [
    "2016-02-29",
    "2019-05-04",
    "2021-07-01T10:00:00",
    "2015-01-01 09:30",
    "2014-12-31",
    "2017-02-29",
    "2020",
    "01/02/2020",
    " ",
    None,
]
DELAYS = [timedelta(0), timedelta(microseconds=1), timedelta(hours=1)]

EARLY_BRONZE = record(
    doc_id=ID,
    batch_file=TEXT,
    loaded_at=TIME,
    cmp=record(
        cmp_id=ID,
        name=TEXT,
        category=TEXT,
        comp_start=TEXT,
        comp_end=TEXT,
        date=TEXT,
        venue=TEXT,
    ),
    availevents=ArrayType(
        record(event=ID, event_id=ID, short_desc=TEXT, category=TEXT)
    ),
    firstevent=ID,
    events=TEXT,
    notice=TEXT,
)
SCHEMAS = {**TABLE_SCHEMAS, "early_bronze": EARLY_BRONZE}


def write_edge_case_tables(folder, seed: int) -> str:
    generator = _TableGenerator(seed)
    for name, schema in SCHEMAS.items():
        write_rows(f"{folder}/{name}.parquet", list(getattr(generator, name)()), schema)
    return str(folder)


def write_empty_tables(folder) -> str:
    for name, schema in SCHEMAS.items():
        write_rows(f"{folder}/{name}.parquet", [], schema)
    return str(folder)


class _TableGenerator(random.Random):
    def mostly(self, default, *edge_cases):
        return default if self.random() < 0.88 else self.choice(edge_cases)

    def moment(self, steps: int, step: timedelta) -> datetime:
        # Daylight saving time starts in central Europe on this night, skipping an hour.
        return datetime(2026, 3, 29, 1, 59) + self.randrange(steps) * step

    def load_runs(self):
        id_ranges = [
            (3, 9),
            (3, 9),
            (3, 9),
            (6, 16),
            (8, 8),
            (12, 4),
            (LARGE_ID - 1, LARGE_ID + 3),
            (-2, 5),
            (30, 34),
        ]
        for load_id, (id_lo, id_hi) in enumerate(id_ranges, 1):
            prefix = (
                "weekly"
                if load_id <= 3
                else self.choice(["catch_up", "_hidden", "a/b c%41+{x}"])
            )
            yield load_id, prefix, id_lo, id_hi, self.moment(2, timedelta(days=1))

    def bad_records(self):
        lines = [
            "5",
            " 5 ",
            "11\r",
            "+12",
            "-1",
            "",
            None,
            "# 4",
            "7.0",
            "6 7",
            str(LARGE_ID + 2),
            "9" * 20,
            "031",
        ]
        return enumerate(lines, 1)

    def fetch_log(self):
        for request_id in self.sample(range(1, 1000), 260):
            status = self.choice(
                [200] * 5 + [429] * 4 + [500, 508, 404, 501, None, None, None]
            )
            row = (
                request_id,
                self.randint(1, 10),
                self.choice(
                    [*COMPETITION_IDS, 14, 15] if status != 200 else COMPETITION_IDS
                ),
                self.randint(1, 5),
                self.moment(30, timedelta(seconds=5)) + self.mostly(*DELAYS),
                self.mostly(self.randint(1, 900), None),
                status,
                (
                    None
                    if status
                    else self.choice(["network", "unexpected", "Unexpected", None])
                ),
                self.body() if status == 200 else None,
            )
            yield from [row] * self.mostly(1, 2, 3)
        yield 1000, 9, 32, 5, self.moment(1, timedelta(0)), 1, 503, None, None
        yield 1001, 9, 33, 2, self.moment(1, timedelta(0)), 1, None, "timeout", None

    def body(self):
        competition = self.competition()
        if competition and self.random() < 0.3:
            competition |= {
                "cmp_id": self.choice(COMPETITION_IDS),
                "venue": {"pistes": 4},
                "Host": 1.5,
            }
            del competition["host"]
        document = {
            "cmp": competition,
            "firstevent": self.choice(["1", 2, None]),
            "availEvents": self.mostly(self.listing(), {}, "none"),
            "events": self.mostly(self.entries(), None, [], "{}"),
        }
        document.pop(self.mostly("nothing", *document), None)
        text = json.dumps(
            document, ensure_ascii=self.random() < 0.5, indent=self.mostly(None, 1)
        ).replace("/", "\\/")
        return self.mostly(
            text,
            text[: len(text) // 2],
            text[:-1],
            text + "x",
            f"{text},{text}",
            "",
            "[]",
            "<html>",
            "{'a': 1}",
            None,
        )

    def competition(self):
        comp_id = self.choice(COMPETITION_IDS)
        fields = {
            "cmp_id": self.mostly(
                str(comp_id),
                f" {comp_id}",
                f"00{comp_id}",
                f"+{comp_id}\n",
                f"{comp_id}.0",
                "",
                None,
            ),
            "name": self.mostly("None Cup", "none cup", "", None),
            "comp_start": self.mostly(DATES[comp_id % 4], *DATES),
            "comp_end": self.mostly("2021-07-02", *DATES),
            "host": self.mostly("Tāve", "", None),
            "category": self.mostly("open", *CATEGORIES),
            "date": "1–2 Jul",
        }
        return self.mostly(fields, fields, None)

    def listing(self):
        def make_event(number):
            event_id = self.randint(1, 60)
            fields = {
                "event_id": self.mostly(
                    str(event_id), f"0{event_id}", str(LARGE_ID), "tbc", "", None
                ),
                "event": self.mostly(
                    str(number), f" {number}", "1", "2a", str(LARGE_ID), None
                ),
                "category": self.choice(["senior", "u17/u20", "", None]),
                "short_desc": self.choice(EVENT_CODES),
                "long_desc": self.choice(["Men's Épée", "", None]),
            }
            return self.mostly(fields, fields, None)

        return self.mostly(
            [make_event(number) for number in range(1, self.randint(2, 5))], [], None
        )

    def entries(self):
        keys = [
            self.mostly(str(number), "01", " 2", "team", "", str(LARGE_ID))
            for number in range(1, self.randint(2, 6))
        ]
        return {
            key: self.mostly(
                self.misshapen(self.results()), None, [], "none", {"isFinal": True}
            )
            for key in keys
        }

    def misshapen(self, value):
        if self.random() < 0.015:
            return self.choice([[], {}, 7, "7", "x", None, ["x"], {"1": 1}])
        if isinstance(value, dict):
            return {key: self.misshapen(member) for key, member in value.items()}
        if isinstance(value, list):
            return [self.misshapen(member) for member in value]
        return self.mostly(
            value, 1 if value == "1" else str(value) if type(value) is int else value
        )

    def results(self):
        names = [
            self.mostly(name, NAMES[0], "", "BYE", None)
            for name in self.sample(NAMES, 4)
        ]
        slots = {
            str(slot): {"matches": {}, "name": name}
            for slot, name in enumerate(names, 1)
        }
        for winner, loser in ("12", "31", "14", "23", "42", "34", "11"):
            slots[winner]["matches"][loser] = self.mostly(
                self.choice(["V", "V5", "V4"]), "V100", "v5", "", None
            )
            slots[loser]["matches"][self.mostly(winner, "9")] = self.mostly(
                self.choice(["D0", "D03"]), "D", "V5", "D3\n", None
            )
        standings = {
            self.mostly(str(rank), f"0{rank}", "x"): self.mostly(
                {
                    "name": name,
                    "club": "A",
                    "poule": "1",
                    "poule_pos": self.choice(["1", "2", " 3", "4=", None]),
                },
                None,
            )
            for rank, name in enumerate(self.sample(names, 4), 1)
        }
        tableaux = {
            "4": self.tableau(names, 4),
            self.mostly("2", "final"): self.tableau(names[::2], 2),
        }
        return {
            "detailedResults": self.choice([True, False, None]),
            "drawPouleRound": self.mostly(
                {"poules": {"1": slots | self.mostly({}, {"2": None}), "2": None}},
                {"poules": None},
                None,
            ),
            "drawPouleResults": self.mostly(standings, {}, None),
            "drawTableaux": self.mostly(
                tableaux, {"4": tableaux["4"]}, {"4": None}, None
            ),
            "drawTournResults": self.choice(
                [self.placings(names)] * 6 + [[], [], None]
            ),
        }

    def tableau(self, names, size):
        lines = [
            {
                "name": name,
                "points_for": self.mostly("15", " 9", "", "7.0", None),
                "points_against": "3",
                "code": self.mostly("DV"[pos % 2], "V", "A", None),
                "pos": self.mostly(pos, pos, pos, 0, 1, 2**31 - 1, None),
            }
            for pos, name in enumerate(names, 1)
        ]
        lines += self.mostly(
            [], lines[:1], [lines[0] | {"points_against": "4"}], [None]
        )
        return {
            "tableau_data": self.mostly(self.sample(lines, len(lines)), None),
            "tab_size": self.mostly(size, 1, 3, None),
        }

    def placings(self, names):
        def make_placing(rank, name):
            uid = str(100 + NAMES.index(name)) if name in NAMES else "99"
            fields = {
                "place": self.mostly(
                    str(rank), "1", "3T", "2=", "01", " 1", "DNF", "1234567", None
                ),
                "uid": self.mostly(uid, "100", f"2{uid}", "", "0", None),
                "name": name,
                "region": self.choice(["North", "north", f"Isle {uid}", "", None]),
                "club": self.mostly(
                    "Salle É", " salle é ", "Blades", "\tBlades", " ", None
                ),
                "country": self.choice(["QVL", None]),
            }
            return self.mostly(fields, fields, fields, None)

        return [
            make_placing(rank, name)
            for rank, name in enumerate(names + NAMES[: self.choice([0, 1, 8, 14])], 1)
        ]

    def results_bronze(self):
        batch_files = [
            *("initial_load_3_9.parquet", "initial_load_10_20.parquet"),
            *("initial2_load_3_1.parquet", "initial_load_007"),
            *(
                "initial_fix_load_18_40.parquet",
                "Initial_load_40_42.parquet",
                "initial_load_1_2 (50%) a+b.parquet",
            ),
            *(
                f"x_load_1_2_load_{LARGE_ID - 2}_{LARGE_ID + 5}.parquet",
                "_load_50_60.parquet",
                "initial_load_4_a/b",
            ),
        ]
        for doc_id in self.sample(range(1, 500), 70):
            text = repr(self.entries())
            events = self.mostly(
                text,
                text[: len(text) // 2],
                text + "}",
                "",
                "{}",
                "[]",
                "None",
                " None",
                "[1]",
                None,
            )
            first_event = self.mostly("1", " 2", "32767", "32768", "none", "", None)
            batch_file = self.choice(batch_files)
            loaded_at = self.moment(5, timedelta(days=1))
            yield doc_id, batch_file, loaded_at, self.competition(), first_event, self.listing(), events

    def early_bronze(self):
        for doc_id in range(1, 9):
            competition = {
                "cmp_id": self.choice([*COMPETITION_IDS, None]),
                "name": "Old Cup",
                "comp_start": "1999-01-02",
                "venue": "Hall",
            }
            listing = [{"event": 1, "event_id": LARGE_ID, "short_desc": "ME"}, None]
            yield {
                "doc_id": doc_id,
                "batch_file": "trial_load_1_9.parquet",
                "loaded_at": datetime(2025, 11, 1),
                "cmp": self.choice([competition, competition, None]),
                "availevents": self.choice([listing, listing, [], None]),
                "firstevent": self.choice([1, None]),
                "events": repr(self.entries()),
                "notice": self.choice(["late", None]),
            }

    def archive_competitions(self):
        for comp_id in [*range(6, 30), LARGE_ID]:
            days = self.choice([-730, 0, 364, 365, 730, 1100, 1500, 2200])
            start = self.mostly(date(2016, 2, 29) + timedelta(days=days), None)
            year = self.mostly(start and start.year, None)
            host = self.choice(["Tāve", "tāve", "", None])
            name = self.mostly("Cup", None)
            end = self.mostly(start, None)
            yield comp_id, name, start, end, host, self.choice(CATEGORIES), 1, "", year

    def archive_events(self):
        for event_id in range(70):
            comp_id = 6 + event_id % 26
            yield f"{comp_id}_{event_id}_ME", event_id, self.mostly(
                comp_id, LARGE_ID, None
            ), 1, "", self.choice(EVENT_CODES), None

    def archive_results(self):
        for _ in range(90):
            event_id = self.randrange(75)
            key = (
                f"{6 + event_id % 26}_{event_id}_ME",
                self.mostly(event_id, None),
                self.mostly(6 + event_id % 26, 7, LARGE_ID),
                1,
            )
            results = self.results()
            yield *key, *results.values()
            if self.random() < 0.3:
                if standings := results["drawPouleResults"]:
                    results["drawPouleResults"] = dict(reversed(standings.items()))
                yield self.choice([key[0], f"7_{event_id}_copy"]), *key[
                    1:
                ], *results.values()
