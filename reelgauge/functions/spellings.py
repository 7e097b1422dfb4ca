"""Title normalization for jobs that use fuzzy matching instead of exact join keys.

A title is split into its *name*, which keeps letters from any script, and its *numbers*, which
distinguish instalments regardless of notation. Packaging terms and the leading article are removed
from both. A range such as "Seasons 3-4" maps to its first instalment.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    translate,
    trim,
)

from reelgauge.functions.text import empty_to_null, map_word
from reelgauge.functions.titles import (
    CARDINALS,
    NUMBER_VALUES,
    ORDINALS,
    STRICT_SPELLINGS,
)

ROMAN_NUMERALS = (
    "i ii iii iv v vi vii viii ix x xi xii xiii xiv xv xvi xvii xviii xix xx".split()
)

# Map accented letters to ASCII, and the non-breaking space and underscore to a regular space.
_SPECIAL_CHARS = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ _"
_ASCII_REPLACEMENTS = "aaaaaaceeeeiiiinoooooouuuuyy  "

_NUMERAL_VALUES = NUMBER_VALUES | {
    word: value for value, word in enumerate(ROMAN_NUMERALS, start=1)
}
_NUMERAL = "|".join(CARDINALS + ROMAN_NUMERALS)
_INSTALMENT_KEYWORD = r"(?:seasons?|part|series|vol(?:ume)?|set)\b\.?"
_INSTALMENT_MARKER = (
    rf"\b(?:{_INSTALMENT_KEYWORD} +(?:[0-9]+(?:-[0-9]+)?|{_NUMERAL})\b"
    rf"|(?=[a-z]++ +{_INSTALMENT_KEYWORD})(?:{'|'.join([*ORDINALS, *STRICT_SPELLINGS])}) +{_INSTALMENT_KEYWORD})"
)
# A numeral at the end of the title or just before a subtitle, as in "Tide II: The Return".
_TRAILING_NUMERAL = rf"(?<=\S\s{{1,3}})(?:{_NUMERAL})(?= *:| +-|\P{{L}}*$)"
_NUMBER_AFFIXES = rf"{_INSTALMENT_KEYWORD}| |\b0+\B|-.*"
# Bracketed text, unless it starts the title or begins with an instalment keyword.
_BRACKETED_TEXT = rf"(?!\A)(?:\((?!{_INSTALMENT_KEYWORD})[^()]*\)|\[(?!{_INSTALMENT_KEYWORD})[^\[\]]*\])"
_TITLE_NOISE = (
    r"\|.*|&#?\w+;|\Athe\b|, the\b(?! \w)"
    r"|\b(?:[a-z']++ edition(?! [0-9])|edition [0-9]+|box set|blu-?ray|dvd|vhs|collection"
    rf"|(?:the +)?complete|extras|and|{_INSTALMENT_KEYWORD})\b"
)


def _normalize_chars(title: Column) -> Column:
    return btrim(
        translate(lower(title), _SPECIAL_CHARS, _ASCII_REPLACEMENTS), lit(' "')
    )


def _strip_title_noise(title: Column) -> Column:
    stripped = regexp_replace(
        _normalize_chars(title),
        f"{_BRACKETED_TEXT}|(?:: the )?{_INSTALMENT_MARKER}",
        " ",
    )
    return regexp_replace(stripped, _TITLE_NOISE, " ")


def _numeral_to_digits(number: Column) -> Column:
    return map_word(regexp_replace(number, _NUMBER_AFFIXES, ""), _NUMERAL_VALUES)


def spelling(title: Column) -> Column:
    """Parse a title into a struct of ``name`` (letters only) and ``numbers`` (dot-separated).

    Digits and trailing numerals come first, followed by all instalment marker numbers in order.
    """
    raw_numbers = concat(
        regexp_extract_all(
            _strip_title_noise(title), lit(f"[0-9]+|{_TRAILING_NUMERAL}"), 0
        ),
        regexp_extract_all(_normalize_chars(title), lit(_INSTALMENT_MARKER), 0),
    )
    numbers = transform(raw_numbers, _numeral_to_digits)
    return struct(
        regexp_replace(
            _strip_title_noise(title), rf"{_TRAILING_NUMERAL}|\P{{L}}", ""
        ).alias("name"),
        array_join(numbers, ".").alias("numbers"),
    )


def sorted_words(title: Column) -> Column:
    """Sort the words of the normalized title alphabetically and concatenate them."""
    words = split(
        regexp_replace(_strip_title_noise(title), _TRAILING_NUMERAL, ""), r"\P{L}+"
    )
    return array_join(sort_array(array_remove(words, "the")), "")


def presentable(title: Column) -> Column:
    """Strip bracketed years and packaging terms and collapse spaces for display; null if blank."""
    stripped = regexp_replace(trim(title), f"(?i) *{_BRACKETED_TEXT}", "")
    return empty_to_null(trim(regexp_replace(stripped, r"\h+", " ")))


def extract_release_year(title: Column) -> Column:
    """Extract the first plausible release year (1800-2099) in parentheses."""
    return empty_to_null(regexp_extract(title, r"\(((?:18|19|20)[0-9]{2})\)", 1)).cast(
        "int"
    )
