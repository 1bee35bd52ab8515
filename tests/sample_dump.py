"""A synthetic dump small enough to compute the expected reports by hand."""

from pathlib import Path

from tests.catalogs import write_tsv

FILES = {
    "title.basics.tsv.gz": r"""
        tconst|titleType|primaryTitle|originalTitle|isAdult|startYear|endYear|runtimeMinutes|genres
        t1|movie|Harbor|\N|0|1990|\N|121|Drama,Comedy
        t2|movie|Lantern|\N|0|1999|\N|120|Drama
        t3|movie|Harbor|\N|1|2000|\N|1000|\N
        t4|movie|"Open Road|\N|1|\N|\N|\N|Comedy
        t5|series|Evening|\N|0|1995|1996|300|Drama
        t6|series|Evening|\N|0|2005|\N|30|Drama
        t7|movie|Pebble|\N|0|1989|\N|99|Drama
    """,
    "title.ratings.tsv.gz": """
        numVotes|averageRating|tconst
        5|10.0|t1
        5|9.9|t2
        5|5.0|t3
        2k|7|t4
        5|9.9|t5
        5|8.0|t99
    """,
    "name.basics.tsv.gz": r"""
        nconst|primaryName|birthYear|deathYear|primaryProfession|knownForTitles
        n1|Ada Vale|1800
        n2|Bo Reed|1801
        n3|Cy Marsh|1900
        n4|Di Frost|1901
        n5|Eli Stone|\N
        n6|Bo Reed|1850
    """,
    "title.akas.tsv.gz": r"""
        titleId|title|region|ordering|language|types|attributes|isOriginalTitle
        t1|Гавань|UA
        t3|Гавань|UA
        t2|Ліхтар|UA
        t2|Lamp|ua
        t3|Harbor|US
        t3|The Harbor|US
        t4|Open Road|US
        t4|Road|\N
        t99|Orphan|US
    """,
    "title.episode.tsv.gz": r"""
        tconst|parentTconst|seasonNumber|episodeNumber
        e1|t5
        e2|t5
        e3|t6
        e4|t2
        e5|t99
        e6|\N
    """,
    "title.principals.tsv.gz": r"""
        tconst|nconst|category|characters|ordering|job
        t1|n2|actor|["Pilot","Cook"]
        t3|n6|actor|["Pilot","Cook"]
        t1|n3|actress|Keeper
        t2|n2|actor|\N
        t2|n4|director|Self
        t2|n99|actor|Ghost
    """,
    "title.crew.tsv.gz": r"""
        tconst|note|directors|writers
        t1|passed through|n4
        t2|\N
    """,
}

_DECADES = [
    ("2000 - 2009", "Harbor", 5.0, 1),
    ("1990 - 1999", "Harbor", 10.0, 1),
    ("1990 - 1999", "Lantern", 9.9, 2),
    ("1990 - 1999", "Evening", 9.9, 3),
]

REPORTS = {
    "titles_in_region": [("Гавань",), ("Ліхтар",)],
    "people_born_between": [("Bo Reed",), ("Bo Reed",), ("Cy Marsh",)],
    "long_titles": [("Harbor",), ("Harbor",)],
    "cast_roles": [
        ("Bo Reed", "Harbor", '["Pilot","Cook"]'),
        ("Bo Reed", "Harbor", '["Pilot","Cook"]'),
        ("Cy Marsh", "Harbor", "Keeper"),
    ],
    "adult_titles_by_region": [("US", 3), ("UA", 1)],
    "series_by_episodes": [("Evening", 3), ("Lantern", 1)],
    "top_titles_by_decade": [*_DECADES, (None, '"Open Road', 7.0, 1)],
    "top_titles_by_known_decade": _DECADES,
    "top_titles_by_genre": [
        ("Drama", "Harbor", 10.0, 1),
        ("Drama", "Lantern", 9.9, 2),
        ("Drama", "Evening", 9.9, 3),
        ("Comedy", "Harbor", 10.0, 1),
        ("Comedy", '"Open Road', 7.0, 2),
    ],
}


def write_dump(output_dir: Path, without: tuple[str, ...] = ()) -> str:
    for filename, content in FILES.items():
        if filename not in without:
            write_tsv(output_dir / filename, content)
    return str(output_dir)
