"""Generate small landing tables with many ties, duplicates, nulls and malformed values.

All titles, reviews and corrupted lines are synthetic test data.
"""

from datetime import date, datetime, timedelta
from random import Random

from reelgauge.sources.reviews import REVIEW_COLUMNS

LONG_TITLE = "The Long and Winding Chronicle of the Keeper of the Lantern"
BASE_TITLES = [
    "Salt & Tide",
    "Sunset Ferry",
    "Sunset Fery",
    "Revolver 9",
    "Harbour Lights",
    "Harbor Light",
    "Up, Down, Away",
    '"Quoted" Tale',
    '"Unclosed',
    "Back\\slash\\",
    "Nørzånév Ëlk",
    "灯台守",
    "(94) Beacons",
    "Kettle | Sparrow",
    "No Break_Here",
    " Padded\tName ",
    "#Hash",
    f"{LONG_TITLE} North",
    f"{LONG_TITLE} South",
    "",
]
TITLE_SUFFIXES = [
    *[""] * 12,
    ": Season 2",
    ": Season  2",
    " - Season Two - Box Set",
    ": The Ninth Season",
    " Part Fourteen",
    " [Vol 3]",
    " Vol. 3",
    " Season 03",
    " Season 99999999999",
    ": Season 1: Volume 2",
    " (1999)",
    " (1987)",
    " (12) (1999)",
    " (20480)",
    ": Collector's Edition",
]
# Strings that often fail to round-trip through delimited files.
EDGE_CASE_TEXTS = [
    "Two\nLines",
    "Two\r\nLines",
    "Return\r",
    '\\"',
    '""',
    "\ufeffMark",
    "N\0L",
    "null",
]
RATINGS = [
    *"1234455" * 4,
    " 4 ",
    "+5",
    "04",
    "4.0",
    "five",
    "",
    "0",
    "7",
    "-3",
    "55",
    "9" * 11,
]
DATES = [
    *[
        "2021-12-31",
        "2022-06-30",
        "2022-07-01",
        "2022-09-15",
        "2023-06-30",
        "2023-07-01",
    ]
    * 4,
    "2020-02-29",
    "1500-03-01",
    "2023-02-29",
    "2023-7-1",
    " 2023-07-01",
    "",
]
MOVIE_IDS = [*[1] * 6, *range(2, 12), 0, -4, 2**40]
USER_IDS = [*[1] * 4, *range(2, 20), -7, 2**62]


def _generate_title(random: Random) -> str | None:
    title = random.choice(BASE_TITLES) + random.choice(TITLE_SUFFIXES)
    return random.choice([title] * 12 + [title.upper(), None])


def _split_into_files(
    random: Random, lines: list[str], file_names: list[str]
) -> list[tuple]:
    """Split lines across files in file name order, with irregular gaps between line numbers."""
    rows = []
    lines_per_file = len(lines) // len(file_names) + 1
    for index, file_name in enumerate(sorted(file_names)):
        line_no = random.choice([-70_000, 0, 1])
        for text in lines[index * lines_per_file : (index + 1) * lines_per_file]:
            rows.append((file_name, line_no, text))
            line_no += random.choice([1] * 20 + [3, 70_000, 2**33])
    return rows


def _generate_block_lines(random: Random) -> list[tuple]:
    def generate_rating_line() -> str:
        user_id = random.choice([*USER_IDS, *USER_IDS, "", "u9", " 3 ", "9" * 20])
        line = f"{user_id},{random.choice(RATINGS)},{random.choice(DATES)}"
        return random.choice(
            [line] * 20 + [f"{line},extra", line.rpartition(",")[0], "", " "]
        )

    lines = [generate_rating_line() for _ in range(3)]
    headers = [f"{movie_id}:" for movie_id in MOVIE_IDS] + [
        " 2 :",
        "+3:note",
        "x:",
        ":",
        "4,5,12:30",
        "77:",
    ]
    for header in random.sample(headers * 2, 2 * len(headers)):
        lines += [
            header,
            *(generate_rating_line() for _ in range(random.choice([0, 1, 20, 30, 40]))),
        ]
    lines += [generate_rating_line() for _ in range(300)]
    lines += ["16:", "2,4,2020-01-01", "17:", "2,5,2020-01-01"]
    file_names = [
        "B.txt",
        "a 1.txt",
        "a+2.txt",
        "a%203.txt",
        "c10.txt",
        "c9.txt",
        "d=1.txt",
        "e.txt",
    ]
    return _split_into_files(random, lines, file_names)


def _generate_catalog_lines(random: Random) -> list[tuple]:
    years = ["1987", "1999", "2004", " 2010 ", "NULL", "19??", "", "-5"]
    movie_ids = [*range(1, 11), 2, 2, " 5", "x", "", 2**40, *range(100, 140)]
    lines = [
        f"{movie_id},{random.choice(years)},{_generate_title(random) or ''}"
        for movie_id in movie_ids
    ]
    lines += [
        lines[2],
        "",
        " \t",
        "12",
        "13,2001",
        "14,2001,,Tail",
        ",,",
        "#15,1990,Hash",
    ]
    lines += ["16,2001,Harbour Flights", "17,2002,Harbour Flights"]
    return _split_into_files(
        random, random.sample(lines, len(lines)), ["titles_1.csv", "titles_2.csv"]
    )


def _generate_review(random: Random) -> dict[str, str | None]:
    votes = ["0", "1", "2", "2", "5", "5", " 3", "-1", "many", "", None]
    product = random.randrange(60)
    return {
        "review_id": random.choice([f"R{random.randrange(250)}"] * 40 + [""]),
        "customer_id": random.choice(["1", "2", "", None]),
        "product_id": random.choice([f"P{product}"] * 20 + ["", None]),
        "product_parent": random.choice([str(product // 2), "salt tide", "", None]),
        "product_title": (
            _generate_title(random) if product < 45 else random.choice(["", " ", None])
        ),
        "product_category": random.choice(
            ["tape", "disc", "download"] * 4 + ["Disc", "", None]
        ),
        "star_rating": random.choice([*RATINGS, None]),
        "helpful_votes": random.choice(votes),
        "total_votes": random.choice(votes),
        "verified_purchase": random.choice(["Y", "N", None]),
        "review_headline": random.choice(["Superb", "Dull", '"Fine', "", None]),
        "review_body": random.choice(
            ["Warm cast.<br />", "A \\ b 🎬", "Dull plot", "", None]
        ),
        "review_date": random.choice([*DATES, None]),
    }


def _reviews(random: Random) -> list[tuple]:
    rows = [_generate_review(random) for _ in range(500)]
    rows += [row | {"verified_purchase": "?"} for row in rows[:10]]
    rows += [row | {"review_body": "Two\nlines\tand a tab"} for row in rows[10:30]]
    rows += [
        row | {"product_title": f"({text}"} for row, text in zip(rows, EDGE_CASE_TEXTS)
    ]
    return [tuple(row.values()) for row in rows + rows[25:50]]


def _generate_review_lines(random: Random) -> list[tuple]:
    columns_by_file = {
        "plain.tsv": REVIEW_COLUMNS,
        "reversed.tsv": REVIEW_COLUMNS[::-1],
        "wider.tsv": ("market", *REVIEW_COLUMNS, "review_id"),
        "narrower.tsv": tuple(
            name for name in REVIEW_COLUMNS if name != "product_title"
        ),
    }
    rows = [
        ("only_header.tsv", 1, "review_id"),
        ("headless.tsv", 4, ""),
        ("headless.tsv", 5, "x"),
    ]
    for file_name, columns in columns_by_file.items():
        lines = ["\t".join(columns)]
        for _ in range(40):
            line = "\t".join(
                (_generate_review(random).get(name) or "").strip("\t")
                for name in columns
            )
            lines.append(
                random.choice([line] * 10 + [line[:9], f"{line}\t", "", lines[0]])
            )
        rows += [(file_name, 3 * n - 1, text) for n, text in enumerate(lines)]
    return rows


def _generate_staged_ratings(random: Random) -> list[tuple]:
    companies = [
        "alba",
        "alba",
        " Alba ",
        "BRIØ",
        "c/d=%e",
        "007",
        "  ",
        "x" * 40 + "1",
        "x" * 41,
    ]
    years = ["1987", "1999", "2004", "199x", "", None, None, None]
    rows = [
        (
            date(2024, 1, random.choice([5, 15, 25])),
            random.choice([*RATINGS, None]),
            random.choice(years),
            random.choice([_generate_title(random), random.choice(BASE_TITLES[:5])]),
            random.choice(companies),
        )
        for _ in range(900)
    ]
    return [
        *rows,
        *rows[:40],
        (date(2024, 1, 5), "5", "2001", "Moved", "early only"),
        (date(2024, 1, 5), "4", None, "Moved", "alba"),
        (date(2024, 1, 25), "3", "1950", "Moved", "late only"),
        *((date(2024, 1, 15), "5", None, title, "loner") for title in EDGE_CASE_TEXTS),
    ]


def _generate_timestamp(random: Random) -> datetime:
    """Sample a timestamp from a coarse grid so that ties and boundary values are common."""
    return datetime(2024, 3, 1) + timedelta(
        days=random.choice([0, 1, 7, 8, 9, 9, 9, 20]),
        minutes=random.choice([0, 0, 30, 60, 150, 1439]),
        microseconds=random.choice([0, 0, 0, 1]),
    )


def _generate_rating_feed(random: Random) -> list[tuple]:
    delays = [timedelta(hours=h) for h in (0, 0, 0, -2, 24, 300)] + [
        timedelta(1, microseconds=1)
    ]
    rows = []
    for event_id in random.sample(range(-50, 2000), 700):
        rated_at = _generate_timestamp(random)
        rating = random.choice([1, 2, 3, 4, 4, 5, 5, 5, None, 0, 6])
        user_id = random.choice([random.choice(USER_IDS), random.randrange(100, 200)])
        movie_id = random.choice([*MOVIE_IDS, random.randrange(100, 140)])
        rows.append(
            (
                event_id,
                movie_id,
                user_id,
                rating,
                rated_at,
                rated_at + random.choice(delays),
            )
        )
    return rows + rows[:60]


def _generate_catalog_changes(random: Random) -> list[tuple]:
    rows = [
        (
            random.choice([*MOVIE_IDS, 100, 101, 500]),
            random.choice(["upsert"] * 5 + ["delete", "merge", "UPSERT", "note"]),
            random.choice([1999, None]),
            random.choice(["Salt & Tide", "", None]),
            random.choice([*MOVIE_IDS, None]),
            _generate_timestamp(random),
        )
        for _ in range(150)
    ]
    chain = [(movie_id, movie_id + 1) for movie_id in range(600, 640)]
    cycles = [(700, 701), (701, 702), (702, 700), (703, 700), (704, 704)]
    rows += [
        (src, "merge", None, None, dst, _generate_timestamp(random))
        for src, dst in chain + cycles
    ]
    changes = [(change_id, *row) for change_id, row in enumerate(rows)]
    return changes + changes[:20]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Return randomly ordered rows for every landing table, keyed by table name."""
    random = Random(seed)
    tables = {
        "block_lines": _generate_block_lines(random),
        "catalog_lines": _generate_catalog_lines(random),
        "reviews": _reviews(random),
        "review_lines": _generate_review_lines(random),
        "staged_ratings": _generate_staged_ratings(random),
        "rating_feed": _generate_rating_feed(random),
        "catalog_changes": _generate_catalog_changes(random),
        "title_pairs": [
            (
                pair_id,
                _generate_title(random) or "",
                _generate_title(random) or "",
                random.choice([0, 1, 2, None]),
                random.choice([date(2024, 2, 29), date(2024, 3, 1), None]),
            )
            for pair_id in range(120)
        ],
    }
    return {name: random.sample(rows, len(rows)) for name, rows in tables.items()}
