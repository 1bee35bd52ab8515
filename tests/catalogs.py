"""Small test catalogs. All values are synthetic, and many are deliberately malformed."""

import gzip
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from screenlake.sources import schemas
from screenlake.sources.schemas import Table

START = datetime(2025, 1, 6, tzinfo=timezone.utc)

_ARROW_TYPES = {"bigint": pa.int64(), "timestamp": pa.timestamp("us", "UTC")}


def arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from raw rows. Columns missing from a row are null."""
    fields = [
        (name, _ARROW_TYPES.get(dtype, pa.string()))
        for name, dtype in table.columns.items()
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def to_records(columns: str, rows) -> list[dict]:
    """Convert tuples to dictionaries keyed by the space-separated ``columns``."""
    return [dict(zip(columns.split(), row)) for row in rows]


def typed(spark: SparkSession, table: Table, columns: str, rows) -> DataFrame:
    """Build a typed DataFrame from tuples of raw values for a subset of the table's columns."""
    return table.typed(
        spark.createDataFrame(arrow_table(table, to_records(columns, rows)))
    )


def write_catalog(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table as Parquet. Tables missing from ``tables`` are written empty."""
    for table in schemas.DUMP_TABLES + schemas.FEED_TABLES:
        rows = arrow_table(table, tables.get(table.name, []))
        pq.write_table(rows, folder / f"{table.name}.parquet")
    return str(folder)


def write_tsv(path: Path, text: str) -> None:
    """Write ``|``-delimited text as a gzipped TSV file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [line.strip().replace("|", "\t") for line in text.strip().splitlines()]
    path.write_bytes(gzip.compress("\n".join([*lines, ""]).encode()))


_MISSING = [None, "", "\\N"]
_EDGE_CASE_NUMBERS = [
    *[
        "01",
        "+1",
        " 7 ",
        "-0",
        "0",
        "-5",
        "-15",
        "2147483647",
        "-2147483648",
        "2147483648",
    ],
    *["12.5", "19??", "1e3", "7\n", "\t7", "٣", "1 2", " ", "00000000000001"],
]
_EDGE_CASE_RATINGS = [
    *["7", "07.50", " 8.25 ", "10.0", "0.0", "-0.0", "84"],
    *["7,5", "7.", ".5", "NaN", "1e1"],
]
_EDGE_CASE_NAMES = [
    *[
        '"Open',
        'Say "Hi", Bo',
        '""',
        " padded ",
        "   ",
        "back\\slash\\",
        "#1",
        "tab\there",
    ],
    *[
        "two\nlines",
        "old\r\nlines",
        "lone\rreturn",
        "Гавань",
        "ΟΔΟΣ 7",
        "ハーバー",
        "🎬 Take 2",
        "ﬁn",
    ],
    *[
        "Cafe\N{COMBINING ACUTE ACCENT}",
        "Café",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        "x " * 900,
    ],
]
_EDGE_CASE_CHARACTERS = [
    *["[]", '[""]', "Keeper", '["Cut'],
    *["[1]", '["A",null]', "['A']", '[["A"]]', '["A"] x', '["A",]'],
    *[
        '{"a":"b"}',
        '"A"',
        ' [ "Pilot" , "Pilot" ] ',
        '["A, [B]"]',
        '["\\"Q\\""]',
        '["\\x"]',
    ],
    *[
        '["Se\\u00f1or"]',
        '["Señor"]',
        '["raw\ttab"]',
        "[" + ",".join(['"Extra"'] * 3000) + "]",
    ],
]
_WORDS = ["Harbor", "harbor", "Lantern", "Evening", "Pebble", "Road"]
_GENRES = ["Drama", "Comedy", "Western", "Sci-Fi", "drama", " Drama", "", "\\N"]


class _EdgeCaseCatalog:
    """Generates skewed edge-case tables in which one hot key has about a third of the rows."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.title_keys = [f"t{key}" for key in self.random.sample(range(5000), 260)]
        self.person_keys = [f"n{key}" for key in self.random.sample(range(5000), 150)]

    def pick(self, typical, edge_cases=()):
        """Return a typical value, or with 20% probability an edge-case or missing value."""
        return self.random.choice(
            typical if self.random.random() < 0.8 else [*edge_cases, *_MISSING]
        )

    def number(self, low: int, high: int):
        return self.pick([str(self.random.randint(low, high))], _EDGE_CASE_NUMBERS)

    def rating(self):
        return self.pick(
            [f"{self.random.randint(30, 45) / 10}", "9.9", "10.0"], _EDGE_CASE_RATINGS
        )

    def name(self):
        return self.pick(
            [" ".join(self.random.sample(_WORDS, 2)), *_WORDS], _EDGE_CASE_NAMES
        )

    def key(self, keys: list[str]) -> str:
        pools = [keys[:1], keys[:12], [*keys, keys[0][0] + "-absent"]]
        return self.random.choice(self.random.choice(pools))

    def list_of(self, make_item, max_items: int):
        return self.pick(
            [",".join(make_item() for _ in range(self.random.randint(1, max_items)))]
        )

    def title(self, key: str) -> dict:
        types = ["movie", "movie", "tvSeries", "tvEpisode"]
        return {
            "tconst": key,
            "titleType": self.pick(types, ["Movie", "movie "]),
            "primaryTitle": self.name(),
            "originalTitle": self.name(),
            "isAdult": self.number(0, 1),
            "startYear": self.pick([self.number(1885, 2030), "1999", "2016"]),
            "endYear": self.number(1890, 2030),
            "runtimeMinutes": self.number(115, 125),
            "genres": self.list_of(lambda: self.random.choice(_GENRES), 4),
        }

    def person(self, key: str) -> dict:
        name_variants = [
            "Bo Reed",
            "bo reed ",
            "Bo Red",
            "Bo Reeed",
            "Bo Rede",
            "o Reed",
            "Bo Ree🎬",
            "B",
        ]
        return {
            "nconst": key,
            "primaryName": self.pick(name_variants, _EDGE_CASE_NAMES),
            "birthYear": self.pick(
                ["1800", "1801", "1900", "1901", "1970"], _EDGE_CASE_NUMBERS
            ),
            "deathYear": self.number(1850, 2020),
            "primaryProfession": self.list_of(
                lambda: self.random.choice(["actor", ""]), 3
            ),
            "knownForTitles": self.list_of(
                lambda: self.pick([self.key(self.title_keys)]) or "", 5
            ),
        }

    def credit(self, ordering: int) -> dict:
        return {
            "tconst": self.key(self.title_keys),
            "ordering": self.random.choice([str(ordering)] * 9 + [f"{ordering}a"]),
            "nconst": self.key(self.person_keys),
            "category": self.pick(
                ["actor", "actress", "director", "writer"], ["Actor", "actor "]
            ),
            "characters": self.pick(
                [f'["{word}"]' for word in _WORDS], _EDGE_CASE_CHARACTERS
            ),
        }

    def alias(self, ordering: int) -> dict:
        return {
            "titleId": self.key(self.title_keys),
            "ordering": self.random.choice([str(ordering)] * 4 + [f"{ordering}a"]),
            "title": self.name(),
            "region": self.pick(
                ["UA", "US", f"R{self.random.randrange(20)}"], ["ua", "UA "]
            ),
            "language": self.pick(["uk", "en"]),
            "attributes": self.name(),
            "isOriginalTitle": self.number(0, 1),
        }

    def crew(self, key: str) -> dict:
        max_items = 80 if key in self.title_keys[:6] else 3
        crew_lists = [
            self.list_of(lambda: self.pick(self.person_keys) or "", max_items)
            for _ in "dw"
        ]
        return {"tconst": key, "directors": crew_lists[0], "writers": crew_lists[1]}

    def episode(self, key: str) -> dict:
        return {
            "tconst": key,
            "parentTconst": self.pick([self.key(self.title_keys)]),
            "seasonNumber": self.number(1, 3),
            "episodeNumber": self.number(1, 12),
        }

    def reading(self, update_id: int) -> dict:
        half_hours = self.random.choice(
            [self.random.randrange(100), self.random.randrange(1400)]
        )
        jitter = self.random.choice([0, 0, 0, 1])
        observed_at = START + timedelta(minutes=30 * half_hours, microseconds=jitter)
        return {
            "updateId": update_id,
            "tconst": self.key(self.title_keys),
            "averageRating": self.rating(),
            "numVotes": self.number(0, 50),
            "observedAt": self.random.choice([observed_at] * 19 + [None]),
            "receivedAt": observed_at
            + timedelta(hours=self.random.choice([0, 0, 1, 2, 400])),
        }

    def lines(self) -> list[dict]:
        columns = list(schemas.TITLES.columns)
        headers = [
            columns,
            columns[::-1],
            ["remark", "tconst", "startYear", "startYear"],
            columns[1:],
        ]
        headers += [["tconst"], ["TCONST", "tconst ", "genres"]]
        lines = [(f"file-{index}", " \t") for index in range(len(headers) + 1)]
        lines += [
            (f"file-{index}", "\t".join(header)) for index, header in enumerate(headers)
        ]
        for _ in range(300):
            index = self.random.choice([0, 0, *range(len(headers))])
            title = {
                **self.title(self.pick([self.key(self.title_keys)])),
                "remark": self.name(),
            }
            fields = [title.get(name) or "" for name in headers[index]]
            fields = (
                self.pick([fields], [fields[:-1], [*fields, ""], headers[index]]) or []
            )
            lines.append(
                (
                    f"file-{index}",
                    "\t".join(fields).replace("\n", " ").replace("\r", " "),
                )
            )
        return to_records(
            "lineId fileName line", [(n, *line) for n, line in enumerate(lines)]
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 10)
        return self.random.sample(rows, len(rows))

    def tables(self) -> dict[str, list[dict]]:
        titles = [self.title(key) for key in self.title_keys]
        next_titles = [self.title(f"t-new-{index}") for index in range(9)]
        for title in titles[:-9]:
            changed_columns = self.random.sample(
                list(title), self.random.choice([0, 0, 1, 3])
            )
            next_titles.append(
                {
                    **title,
                    **{c: self.title(title["tconst"])[c] for c in changed_columns},
                }
            )
        ratings = [
            {
                "tconst": key,
                "averageRating": self.rating(),
                "numVotes": self.number(0, 9),
            }
            for key in [*self.title_keys[:200], "t-absent"]
        ]
        return {
            "title_basics": titles,
            "title_basics_next": next_titles,
            "title_ratings": ratings,
            "name_basics": [self.person(key) for key in self.person_keys],
            "title_crew": [
                self.crew(key) for key in [*self.title_keys[:220], "t-absent"]
            ],
            "title_episode": [
                self.episode(key) for key in [*self.title_keys[1:200], "t-absent"]
            ],
            "title_principals": self.with_copies(
                [self.credit(index) for index in range(1200)]
            ),
            "title_akas": self.with_copies([self.alias(index) for index in range(900)]),
            "rating_updates": self.with_copies(
                [self.reading(index) for index in range(900)]
            ),
            "title_lines": self.lines(),
            "title_searches": [
                {
                    "searchId": n,
                    "searchText": self.list_of(lambda: self.name() or "", 3),
                }
                for n in range(120)
            ],
        }


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    return _EdgeCaseCatalog(seed).tables()


def make_studio_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate tables with a learnable signal, mixed with some edge-case rows.

    Each of 50 studios has its own people, genre, region and mean rating, plus one series with a
    characteristic episode runtime. One star actor occasionally appears in any studio's titles.
    """
    rng = random.Random(seed)
    tables = {name: rows[:60] for name, rows in make_edge_case_tables(seed).items()}
    for studio in range(50):
        mean_rating = rng.uniform(4, 8)
        episode_minutes = rng.choice([12, 25, 55])
        directors = [f"n{studio}-d{index}" for index in range(3)]
        performers = [f"n{studio}-p{index}" for index in range(20)]
        for index in range(30):
            key = f"t{studio}-{index}"
            minutes_by_type = {"movie": 100, "short": 9, "tvEpisode": episode_minutes}
            title_type = rng.choices(
                list(minutes_by_type), [studio % 3, 1, studio % 4]
            )[0]
            tables["title_basics"].append(
                {
                    "tconst": key,
                    "titleType": title_type,
                    "primaryTitle": rng.choice(_WORDS),
                    "startYear": str(rng.randint(1985, 2024)),
                    "runtimeMinutes": str(
                        int(minutes_by_type[title_type] * rng.uniform(0.8, 1.25))
                    ),
                    "genres": f"Genre {studio % 8},Genre {rng.randrange(20)}",
                }
            )
            rating = f"{rng.gauss(mean_rating, 0.7):.1f}"
            tables["title_ratings"].append({"tconst": key, "averageRating": rating})
            tables["title_akas"].append({"titleId": key, "region": f"R{studio % 10}"})
            if title_type == "tvEpisode":
                tables["title_episode"].append(
                    {"tconst": key, "parentTconst": f"series {studio}"}
                )
            principals = [
                (key, person, "actress") for person in rng.sample(performers, 3)
            ]
            principals.append((key, rng.choice(directors), "director"))
            if rng.random() < 0.1:
                principals.append((key, "n-star", "actor"))
            tables["title_principals"] += to_records(
                "tconst nconst category", principals
            )
    return tables
