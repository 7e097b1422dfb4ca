"""Join keys derived from free-text titles, used to match the same work across providers.

The *sequel* key distinguishes instalments (``Tide: Season Two`` becomes ``tide 2``). The
*franchise* key groups them (``tide``). By default both also match keywords inside longer words,
which keeps keys comparable with published figures; ``strict=True`` matches whole words only.

Individual steps expect lowercase text. Key functions are not idempotent: apply once, to raw titles.
"""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

from reelgauge.functions.evaluation import pushdown_barrier
from reelgauge.functions.text import map_word

# Keywords that indicate an instalment number.
INSTALMENT_WORDS = ("season", "part", "series", r"vol\w*")

# Spelled-out instalment numbers from 1 to 20, in regex match order.
# "nineth" is misspelled; only strict keys also match the correct spelling, "ninth".
CARDINALS = (
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen "
    "sixteen seventeen eighteen nineteen twenty"
).split()
ORDINALS = (
    "first second third fourth fifth sixth seventh eighth nineth tenth eleventh twelfth "
    "thirteenth fourteenth fifteenth sixteenth seventeenth eighteenth nineteenth twentieth"
).split()
STRICT_SPELLINGS = {"ninth": 9}

# Keywords that start a two-word qualifier at the end of a title.
QUALIFIER_WORDS = "season volume edition part set".split()

# Keywords that mark a title's last segment as packaging information.
PACKAGING_WORDS = (
    "series movie season volume edition part set collection dvd bluray".split()
)

NUMBER_VALUES = STRICT_SPELLINGS | {
    word: value
    for words in (CARDINALS, ORDINALS)
    for value, word in enumerate(words, start=1)
}
_LAST_SEGMENT = r" ?[-:][^-:]*+\z"


def _regex_alternation(words: Iterable[str], strict: bool) -> str:
    pattern = f"(?:{'|'.join(words)})"
    return rf"(?<!\w){pattern}(?!\w)" if strict else pattern


def _marker(word_first: bool, sep: str, strict: bool) -> str:
    """Build a regex for markers like ``season 2`` or ``second season``; group 1 is the number."""
    keyword = _regex_alternation(INSTALMENT_WORDS, strict)
    number_words = [*CARDINALS, *ORDINALS, *(STRICT_SPELLINGS if strict else ())]
    number = _regex_alternation(["[1-9][0-9]*+", *number_words], strict)
    return f"{keyword}{sep}({number})" if word_first else f"({number}){sep}{keyword}"


def _by_marker_form(
    text: Column, strict: bool, build_expr: Callable[[bool], Column], default: Column
) -> Column:
    """Apply ``build_expr`` for the detected marker form, preferring ``season 2`` to ``2 season``.

    Most titles have no instalment keyword and skip the expensive number regex, using ``default``.
    """
    return (
        when(~text.rlike(_regex_alternation(INSTALMENT_WORDS, strict=False)), default)
        .when(text.rlike(_marker(True, " +", strict)), build_expr(True))
        .otherwise(build_expr(False))
    )


def _extract_marker_number(text: Column, strict: bool, word_first: bool) -> Column:
    return regexp_extract(text, _marker(word_first, " +", strict), 1)


def _remove_markers(text: Column, strict: bool, word_first: bool) -> Column:
    return regexp_replace(text, _marker(word_first, " ", strict), "")


def extract_year(title: Column) -> Column:
    """Extract the first four digits of the first parenthesised number that starts with 1 or 2."""
    digits = regexp_extract(title, r"\((?:([12][0-9]{3})[0-9]*|[12][0-9]{1,2})\)", 1)
    return nullif(digits, lit("")).cast("int")


def extract_part(text: Column, strict: bool = False) -> Column:
    """Extract the first instalment number as written, or an empty string if there is none."""
    return _by_marker_form(
        text, strict, partial(_extract_marker_number, text, strict), lit("")
    )


def remove_part_marker(text: Column, strict: bool = False) -> Column:
    """Remove all single-spaced instalment markers of the form matched by ``extract_part``."""
    return _by_marker_form(text, strict, partial(_remove_markers, text, strict), text)


def number_word_to_digits(word: Column) -> Column:
    """Convert a spelled-out number to digits, leaving other text unchanged."""
    return map_word(word, NUMBER_VALUES)


def truncate_at_bracket(text: Column) -> Column:
    """Return the text before the first parenthesis, opening square bracket or pipe."""
    return regexp_extract(text, r"\A[^()\[|]*", 0)


def strip_punctuation(text: Column) -> Column:
    """Keep only ASCII letters, digits and whitespace."""
    return regexp_replace(text, r"[^\p{Alnum}\s]", "")


def replace_space_runs(text: Column, replacement: str) -> Column:
    return regexp_replace(text, " {2,}", replacement)


def strip_trailing_qualifier(text: Column, strict: bool = False) -> Column:
    """Remove a trailing qualifier such as `` season 4``."""
    return regexp_replace(
        text, rf" ?{_regex_alternation(QUALIFIER_WORDS, strict)} \w++\z", ""
    )


def last_segment(text: Column) -> Column:
    """Extract the suffix from the last dash or colon (plus optional leading space), or ``""``."""
    return regexp_extract(text, _LAST_SEGMENT, 0)


def drop_packaging_segment(text: Column, strict: bool = False) -> Column:
    """Remove a trailing packaging segment such as `` - box set``."""
    is_packaging = last_segment(text).rlike(_regex_alternation(PACKAGING_WORDS, strict))
    return when(is_packaging, regexp_replace(text, _LAST_SEGMENT, "")).otherwise(text)


def instalment(title: Column, strict: bool = False) -> Column:
    """Extract a raw title's instalment number as digits, or an empty string if there is none."""
    return number_word_to_digits(extract_part(lower(title), strict))


def sequel_key(title: Column, strict: bool = False) -> Column:
    """Build a join key ending in the instalment number, even if that number is in brackets."""
    text = lower(title)

    def build_numbered_name(word_first: bool) -> Column:
        base_name = truncate_at_bracket(_remove_markers(text, strict, word_first))
        number = number_word_to_digits(_extract_marker_number(text, strict, word_first))
        return concat(base_name, lit(" "), number)

    name = _by_marker_form(text, strict, build_numbered_name, truncate_at_bracket(text))
    return trim(replace_space_runs(strip_punctuation(name), " "))


def franchise_key(title: Column, strict: bool = False) -> Column:
    """Build a join key shared by all seasons, volumes and editions of a work."""
    name = truncate_at_bracket(lower(title))
    name = drop_packaging_segment(strip_trailing_qualifier(name, strict), strict)
    return replace_space_runs(trim(strip_punctuation(name)), " " if strict else "")


KEY_PROFILES: dict[str, Callable[[Column], Column]] = {
    "lower": lower,
    "sequel": sequel_key,
    "franchise": franchise_key,
    "sequel_strict": partial(sequel_key, strict=True),
    "franchise_strict": partial(franchise_key, strict=True),
}


def title_key(title: str, profile: str = "sequel") -> Column:
    """Build a select expression for the named column's join key, using one of ``KEY_PROFILES``."""
    if profile not in KEY_PROFILES:
        raise ValueError(
            f"unknown key profile {profile!r}; choose from {sorted(KEY_PROFILES)}"
        )
    return pushdown_barrier(KEY_PROFILES[profile](col(title)))
