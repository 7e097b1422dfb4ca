from datetime import date
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from reelgauge.functions import text, titles
from reelgauge.functions.numbers import Rounding, exact_ratio
from reelgauge.functions.spellings import presentable, spelling

# Raw title, year, sequel key and franchise key.
TITLE_CASES = [
    ("Tide: Season 4", None, "tide 4", "tide"),
    ("Salt & Tide: Season 14", None, "salt tide 14", "salttide"),
    (
        "Tide: Series 2: Bonus Reel",
        None,
        "tide bonus reel 2",
        "tide series 2 bonus reel",
    ),
    ("Tide: Vol. 2", None, "tide vol 2", "tide vol 2"),
    (
        "Tide: Vol. 1: Seasons 1-2",
        None,
        "tide vol 1 seasons 12",
        "tide vol 1 seasons 12",
    ),
    ("Tide: Series 1 and 2", None, "tide and 2 1", "tide"),
    ("Tide: Collector's Edition", None, "tide collectors edition", "tide"),
    ("Tide: The Second Season", None, "tide the 2", "tide"),
    ("Tide (Season 3)", None, "tide 3", "tide"),
    ("Tide Season 3 (2006)", 2006, "tide 3", "tide season 3"),
    ("Tide Season  3", None, "tide season 3 3", "tide season3"),
    (
        "Second Part of Tide, Volume 5",
        None,
        "second part of tide 5",
        "second part of tide",
    ),
    ("Heat (1995) [VHS]", 1995, "heat", "heat"),
    ("Kettle | Restored", None, "kettle", "kettle"),
    ("X (12) (1999)", None, "x", "x"),
    ("X (20480)", 2048, "x", "x"),
    ("(500) Days", None, "", ""),
    ("Show Season Fourteen", None, "show teen 4", "show"),
    ("Show: Ninth Season", None, "show ninth season", "show"),
    ("Revolution 9", None, "re 9", "revolution 9"),
    ("Sunset Ferry", None, "sunset ferry", "sun"),
    ("Amélie_\tII ", None, "amlie\tii", "amlie\tii"),
    ("", None, "", ""),
    (None, None, None, None),
]


@pytest.fixture
def evaluate(frame):
    def apply(function, values):
        df = frame("value string", [(value,) for value in values])
        return dict(df.select("value", function(col("value"))).collect())

    return apply


@pytest.mark.parametrize(
    "column, function",
    [(1, titles.extract_year), (2, titles.sequel_key), (3, titles.franchise_key)],
)
def test_extracts_year_and_keys_from_titles(evaluate, column, function):
    expected = {case[0]: case[column] for case in TITLE_CASES}
    assert evaluate(function, expected) == expected


def test_strict_keys_respect_word_boundaries(evaluate):
    sequel_keys = {
        "Show Season Fourteen": "show 14",
        "Show: Ninth Season": "show 9",
        "Revolver 9": "revolver 9",
        "Rampart 2b": "rampart 2b",
    }
    franchise_keys = {
        "Sunset Ferry": "sunset ferry",
        "Salt & Tide: Season 4": "salt tide",
    }
    assert evaluate(titles.KEY_PROFILES["sequel_strict"], sequel_keys) == sequel_keys
    assert (
        evaluate(titles.KEY_PROFILES["franchise_strict"], franchise_keys)
        == franchise_keys
    )


def test_rejects_unknown_key_profile():
    with pytest.raises(ValueError, match="unknown key profile"):
        titles.title_key("title", "soundex")


def test_spelling_ignores_release_metadata_but_keeps_instalment(evaluate):
    variants = [
        "The Salt & Tide: Season 2",
        "SALT AND TIDE - The Complete Second Season (2004) [Blu-ray]",
        "Sált Tide Part II: Special Edition",
        "Salt_Tide Vol. 02 | Restored",
        "Salt &amp; Tide, The (Season 2)",
        '"Salt & Tide Edition 2: Seasons 2-3"',
        "Salt & Tide: The Second Season",
    ]
    normalised = evaluate(
        spelling, [*variants, "Salt & Tide: Season 3", "灯台守 (1999)"]
    )
    assert {normalised[title] for title in variants} == {("salttide", "2")}
    assert normalised["Salt & Tide: Season 3"] == ("salttide", "3")
    assert normalised["灯台守 (1999)"] == ("灯台守", "")


def test_display_titles_strip_release_metadata_but_keep_instalment(evaluate):
    expected = {
        " Salt  & Tide (Season 2) (2004) [VHS]": "Salt & Tide (Season 2)",
        "(94) Beacons (1999): Finale": "(94) Beacons: Finale",
        " ": None,
    }
    assert evaluate(presentable, expected) == expected


def test_to_int_parses_only_plain_integers(evaluate):
    expected = {"4": 4, "\t+04 ": 4, "-2147483648": -(2**31), "0" * 30 + "7": 7}
    expected |= dict.fromkeys(
        ["4.0", "", "+", "1 2", "2147483648", "٤", "4 ", "\x014", None]
    )
    assert evaluate(text.to_int, expected) == expected


def test_to_iso_date_parses_only_valid_dates_in_strict_format(evaluate):
    expected = {"2020-02-29": date(2020, 2, 29)}
    expected |= dict.fromkeys(
        ["2021-02-29", "2020-2-9", "2020-02-09 ", "2020-02-09T00", "", None]
    )
    assert evaluate(text.to_iso_date, expected) == expected


def test_tokenisation_skips_markup_and_does_not_truncate_long_texts(evaluate):
    long_text = "filler " * 20_000 + "last"
    tokens = evaluate(text.words, ["Déjà vu:<br /> A &amp; B2", long_text])
    assert tokens["Déjà vu:<br /> A &amp; B2"] == ["déjà", "vu", "a", "b2"]
    assert tokens[long_text][-1] == "last"


def test_row_digest_distinguishes_nulls_empty_strings_and_column_positions(frame):
    df = frame(
        "a string, b string",
        [("x", None), (None, "x"), ("x", ""), ("", "x"), ("x", "")],
    )
    assert df.select(text.row_digest("a", "b")).distinct().count() == 4


@pytest.mark.parametrize(
    "rounding, mode", [(Rounding.HALF_UP, ROUND_HALF_UP), (Rounding.DOWN, ROUND_DOWN)]
)
def test_exact_ratio_avoids_double_rounding(frame, rounding, mode):
    rng = Random(0)
    counts = [rng.randrange(1, 10 ** rng.randrange(1, 15)) for _ in range(300)]
    cases = [(rng.randint(-9 * n, 9 * n), n) for n in counts]
    cases += [(799, 200), (-799, 200), (80_104, 20_001), (0, 0)]
    ratio = exact_ratio(col("total"), col("n"), DecimalType(3, 2), rounding)
    for total, n, actual in (
        frame("total bigint, n bigint", cases).select("*", ratio).collect()
    ):
        assert actual == (
            (Decimal(total) / n).quantize(Decimal("0.01"), mode) if n else None
        )
