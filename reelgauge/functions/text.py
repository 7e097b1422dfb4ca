"""String helpers and strict type conversions for raw text. Invalid input converts to null."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_repeat,
    coalesce,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    str_to_map,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    unhex,
    when,
)

from reelgauge.functions.numbers import jaccard

_INTEGER = r"\A\s*[+-]?[0-9]+\s*\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def to_int(text: Column, kind: str = "int") -> Column:
    """Parse an optionally signed ASCII integer that fits type ``kind``, trimming whitespace."""
    return when(text.rlike(_INTEGER), text.try_cast(kind))


def to_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict YYYY-MM-DD format."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)


def map_word(word: Column, mapping: Mapping[str, object]) -> Column:
    """Return a word's value in a small mapping as a string, or the word itself if unmapped."""
    lookup = str_to_map(
        lit(",".join(f"{key}:{value}" for key, value in mapping.items()))
    )
    return coalesce(try_element_at(lookup, word), word)


def truncate_text(text: Column, max_length: int | None) -> Column:
    """Truncate to ``max_length`` characters without trimming whitespace; None means no limit."""
    return text if max_length is None else substring(text, 1, max_length)


def words(text: Column) -> Column:
    """Tokenize text into lowercase words in order, after stripping HTML tags and entities."""
    plain_text = regexp_replace(lower(text), r"</?[a-z][^<>]*>|&#?\w+;", " ")
    return regexp_extract_all(plain_text, lit(r"\p{javaLetterOrDigit}+"), 0)


def trigrams(text: Column) -> Column:
    """Return distinct, unpadded character trigrams; empty for text under three characters."""
    copies = array_repeat(text, length(text) - 2)
    return array_distinct(transform(copies, lambda x, i: substring(x, i + 1, 3)))


def trigram_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two strings' trigrams; null when neither has any."""
    trigram_sets = trigrams(left), trigrams(right)
    return jaccard(size(array_intersect(*trigram_sets)), *map(size, trigram_sets))


def row_digest(*columns: str) -> Column:
    """Compute a 32-byte SHA-256 row hash for deduplicating without shuffling long strings."""
    return unhex(sha2(to_json(struct(*columns)), 256))
