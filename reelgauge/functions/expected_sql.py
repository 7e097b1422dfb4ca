"""DuckDB equivalents of the column functions, used to build each job's expected SQL."""

from reelgauge.functions.titles import (
    CARDINALS,
    ORDINALS,
    PACKAGING_WORDS,
    QUALIFIER_WORDS,
)

WHITE_SPACE = r" \t\n\x0B\f\r"


def integer(text: str, sql_type: str = "INTEGER") -> str:
    pattern = f"^[{WHITE_SPACE}]*([+-]?[0-9]+)[{WHITE_SPACE}]*$"
    return f"TRY_CAST(regexp_extract({text}, '{pattern}', 1) AS {sql_type})"


def iso_date(text: str) -> str:
    date_text = f"regexp_extract({text}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')"
    return f"CASE WHEN {text} NOT LIKE '0000%' THEN TRY_CAST({date_text} AS DATE) END"


def rounded_ratio(total: str, count: str) -> str:
    """Return SQL for ``total / count`` to two decimal places, rounding ties away from zero."""
    hundredths = (
        f"sign({total}) * ((200 * abs({total}) + {count}) // nullif(2 * {count}, 0))"
    )
    return f"CAST(CAST({hundredths} AS INTEGER) * 0.01 AS DECIMAL(3, 2))"


def year_from_title(title: str) -> str:
    digits = rf"regexp_extract({title}, '\(([12][0-9]+)\)', 1)"
    return (
        f"CASE WHEN length({digits}) >= 4 THEN CAST(left({digits}, 4) AS INTEGER) END"
    )


def before_bracket(text: str) -> str:
    return rf"regexp_replace({text}, '(?s)[()\[|].*', '')"


def plain(text: str) -> str:
    return f"regexp_replace({text}, '[^a-zA-Z0-9{WHITE_SPACE}]', '', 'g')"


def _regex_alternation(words: list[str], strict: bool) -> str:
    boundary = r"\b" if strict else ""
    return f"{boundary}({'|'.join(words)}){boundary}"


def _keyword_and_number_patterns(strict: bool) -> tuple[str, str]:
    numbers = ["[1-9][0-9]*", *CARDINALS, *ORDINALS, *(["ninth"] if strict else [])]
    return _regex_alternation(
        ["season", "part", "series", r"vol\w*"], strict
    ), _regex_alternation(numbers, strict)


def raw_part_number(text: str, strict: bool = False) -> str:
    keyword, number = _keyword_and_number_patterns(strict)
    return f"""coalesce(nullif(regexp_extract({text}, '{keyword} +{number}', 2), ''),
                        regexp_extract({text}, '{number} +{keyword}', 1))"""


def without_marker(text: str, strict: bool = False) -> str:
    keyword, number = _keyword_and_number_patterns(strict)
    return f"""CASE WHEN regexp_matches({text}, '{keyword} +{number}')
                    THEN regexp_replace({text}, '{keyword} {number}', '', 'g')
                    ELSE regexp_replace({text}, '{number} {keyword}', '', 'g') END"""


def instalment(title: str, strict: bool = False) -> str:
    part = f"replace({raw_part_number(f'lower({title})', strict)}, 'ninth', 'nineth')"
    value = (
        f"(list_position({CARDINALS + ORDINALS}, {part}) - 1) % {len(CARDINALS)} + 1"
    )
    return f"coalesce(CAST({value} AS VARCHAR), {part})"


def sequel_key(title: str, strict: bool = False) -> str:
    name = before_bracket(without_marker(f"lower({title})", strict))
    numbered_name = plain(f"{name} || ' ' || {instalment(title, strict)}")
    return f"trim(regexp_replace({numbered_name}, ' +', ' ', 'g'), ' ')"


def without_qualifier(text: str, strict: bool = False) -> str:
    return rf"regexp_replace({text}, ' ?{_regex_alternation(QUALIFIER_WORDS, strict)} \w+$', '')"


def without_packaging(text: str, strict: bool = False) -> str:
    return f"regexp_replace({text}, ' ?[-:][^-:]*{_regex_alternation(PACKAGING_WORDS, strict)}[^-:]*$', '')"


def franchise_key(title: str, strict: bool = False) -> str:
    name = without_packaging(
        without_qualifier(before_bracket(f"lower({title})"), strict), strict
    )
    return f"regexp_replace(trim({plain(name)}, ' '), '  +', '{' ' if strict else ''}', 'g')"
