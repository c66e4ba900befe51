"""Small synthetic input tables for tests. All people, films and data quality issues are fictional."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from dimhistory.sources.frames import to_schema_ddl
from dimhistory.sources.inputs import ALL_INPUTS, PLAYER_ATTRIBUTES
from tests.support import create_arrow_table

# Strings that differ only in case, whitespace or Unicode normalization form. The last two sort
# in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "Zoë",
    "Zoe\u0308",
    "zoë",
    "Zoë ",
    "a,b",
    "\uff5e",
    "\U0001f3ac",
]
LABELS = [
    "star",
    "good",
    "good",
    "good",
    "average",
    "bad",
    "bad",
    "bad",
    "Star",
    " bad",
    "",
    None,
]


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet and return the directory. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for source in ALL_INPUTS:
        table = create_arrow_table(
            to_schema_ddl(source.columns), tables.get(source.name, [])
        )
        pq.write_table(table, output_dir / f"{source.name}.parquet")
    return str(output_dir)


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables that satisfy their key and record ID constraints but are otherwise dirty."""
    generator = _DirtyDataGenerator(seed)
    return {source.name: getattr(generator, source.name)() for source in ALL_INPUTS}


class _DirtyDataGenerator(random.Random):
    def maybe(self, *values):
        return None if self.random() < 0.1 else self.choice(values)

    def feed(self, records: list[dict]) -> list[dict]:
        """Assign random record IDs and timestamps around the initial load, then add duplicates and shuffle."""
        for record, base_id in zip(
            records, self.sample(range(-50, 5000), len(records))
        ):
            recorded_at = datetime(2019, 1, 1) + timedelta(
                days=self.choice([-9000, -700, -1, -1, 0, 1, 900])
            )
            record |= {"record_id": base_id * 2**33, "recorded_at": recorded_at}
        rows = records + self.choices(records, k=len(records) // 5) + [records[0]] * 20
        self.shuffle(rows)
        return rows

    def history(self, make_entry, previous: list | None) -> list | None:
        if self.random() < 0.15:
            return self.choice(
                [
                    None,
                    [],
                    [None],
                    [dict.fromkeys(make_entry())],
                    [make_entry(), make_entry()],
                ]
            )
        entries = (previous or []) + [
            self.maybe(make_entry()) for _ in range(self.choice([0, 0, 1, 1, 3]))
        ]
        return entries + entries[:1] if self.random() < 0.1 else entries

    def season(self) -> dict:
        return {
            "season": self.maybe(2014, 2015, 2017, 2018, 2019, 2020, 2021, 2022, 2023),
            "gp": self.maybe(0, 1, 40, 82),
            "pts": self.maybe(0.0, 0.1, 10.0, 10.1, 15.0, 15.1, 20.0, 20.1, 33.3),
            "reb": self.maybe(0.0, 2.5, 11.7),
            "ast": self.maybe(0.0, 1.1, 9.9),
        }

    def film(self) -> dict:
        return {
            "year": self.maybe(
                1965,
                1969,
                1970,
                1971,
                2009,
                2016,
                2017,
                2018,
                2019,
                2020,
                2022,
                2023,
                2024,
            ),
            "film": self.maybe(*EDGE_CASE_STRINGS),
            "filmid": self.maybe(*EDGE_CASE_STRINGS, *(f"f{i}" for i in range(12))),
            "votes": self.maybe(0, 7, 2**31 - 1),
            "rating": self.maybe(1.0, 5.9, 6.0, 6.1, 7.0, 7.0, 7.9, 8.0, 8.1, 10.0),
        }

    def attributes(self) -> dict:
        return {name: self.choice([None, "", "x", "y"]) for name in PLAYER_ATTRIBUTES}

    def people(self, prefix: str, count: int) -> list[str]:
        return EDGE_CASE_STRINGS + [f"{prefix}{i}" for i in range(count)]

    def player_seasons(self) -> list[dict]:
        names = self.people("p", 50) + ["p0"] * 25
        records = [
            {"player_name": self.maybe(*names), **self.attributes(), **self.season()}
            for _ in range(400)
        ]
        return self.feed(records)

    def actor_films(self) -> list[dict]:
        ids = self.people("a", 110) + ["a0"] * 60
        records = [{"actorid": self.maybe(*ids), **self.film()} for _ in range(600)]
        for record in records:
            true_name = f"name of {record['actorid']}"
            record["actor"] = self.choice(
                [
                    None,
                    true_name,
                    true_name,
                    true_name,
                    self.choice(self.people("n", 60)),
                ]
            )
        return self.feed(records)

    def player_snapshots(self) -> list[dict]:
        rows = []
        for name in self.people("p", 25):
            stats, state = None, {}
            for season in sorted(
                self.sample([2000, 2001, 2002, *range(2017, 2023)], self.randint(1, 9))
            ):
                stats = self.history(self.season, stats)
                if not state or self.random() < 0.5:
                    state = {
                        "scoring_class": self.choice(LABELS),
                        "is_active": self.maybe(True, False),
                    }
                row = {
                    "player_name": name,
                    "current_season": season,
                    "season_stats": stats,
                    **self.attributes(),
                }
                rows.append(
                    row
                    | state
                    | {"years_since_last_season": self.maybe(0, 0, 0, 0, 1, 2, -1)}
                )
        return rows

    def actor_state(self) -> dict:
        return {
            "actor": self.maybe(*EDGE_CASE_STRINGS),
            "quality_class": self.choice(["good", "good", None, self.choice(LABELS)]),
            "is_active": self.maybe(True, True, True, False),
        }

    def actor_snapshots(self) -> list[dict]:
        rows = []
        for actorid in self.people("a", 70):
            state = {}
            for year in sorted(self.sample(range(2018, 2023), self.randint(1, 5))):
                if not state or self.random() < 0.6:
                    films = self.history(self.film, state.get("films"))
                    state = {
                        **self.actor_state(),
                        "films": films,
                        "avg_rating": self.maybe(7.5),
                    }
                rows.append({"actorid": actorid, "current_year": year, **state})
        return rows

    def actor_versions(self) -> list[dict]:
        rows = []
        for actorid in self.people("a", 60) + ["only in the history"]:
            for start in self.sample(range(2004, 2022), self.randint(1, 7)):
                end = self.maybe(
                    start - 1,
                    start,
                    start,
                    start + 1,
                    start + 2,
                    start + 6,
                    2018,
                    2018,
                    2018,
                )
                row = {"actorid": actorid, "start_year": start, "end_year": end}
                rows.append(
                    row
                    | self.actor_state()
                    | {"current_year": self.maybe(2009, 2018, 2018, 2018, 2018)}
                )
        return rows

    def actor_agency_versions(self) -> list[dict]:
        return [
            version
            | {
                "agency": self.maybe("x", "x", "x", "X", ""),
                "is_exclusive": self.maybe(True, True, False),
            }
            for version in self.actor_versions()[10:]
        ]

    def erasure_requests(self) -> list[dict]:
        ids = [
            None,
            "unknown",
            "Zoë",
            " ",
            "A1",
            "a2",
            "a2",
            "a100",
            "only in the history",
        ]
        rows = [
            {"request_id": request_id, "actorid": actorid}
            for request_id, actorid in enumerate(ids)
        ]
        return [row | {"requested_at": datetime(2024, 1, 1)} for row in rows + rows[:3]]

    def moment(self, days: int) -> datetime | None:
        time_of_day = self.choice(
            [timedelta(0), timedelta(hours=12), timedelta(days=1, microseconds=-1)]
        )
        return self.maybe(
            datetime(1969, 12, 25) + timedelta(days=self.randrange(days)) + time_of_day
        )

    def events(self) -> list[dict]:
        values = (-1.5, 0.0, 2.25, 7.1, float("nan"), float("inf"), float("-inf"))
        rows = [
            {
                "event_id": self.randrange(100),
                "ts": self.moment(days=40),
                "user_id": self.maybe(*range(-1, 25), *[0] * 12),
                "value": self.maybe(*values),
            }
            for _ in range(300)
        ]
        return rows + rows[:20]

    def orders(self) -> list[dict]:
        dates = [self.moment(days=400) for _ in range(30)]
        return [
            {
                "o_orderkey": key,
                "o_custkey": self.maybe(*range(25), *[0] * 12),
                "o_orderdate": self.choice(dates),
                "o_orderpriority": self.choice([None, "", "1-URGENT", "1-urgent"]),
            }
            for key in self.sample(range(1000), 250)
        ]
