"""Detect license notices and SPDX tags in text and score their restrictiveness.

An Aho-Corasick automaton matches all phrases and tags in a single pass over a text's words. A word
is a run of ASCII alphanumeric or non-ASCII characters. Case folding applies only to A-Z.
"""

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reelgauge.llm.corpus import or_empty
from reelgauge.llm.license_expressions import (
    MalformedExpression,
    Terms,
    evaluate,
    tokenize_expression,
    get_license_terms,
    to_postfix,
)
from reelgauge.llm.workers import apply_batch_udf, with_struct_fields

# Common notice phrases mapped to their license identifiers.
NOTICES = {
    "all rights reserved": "reserved",
    "alle rechte vorbehalten": "reserved",
    "tous droits réservés": "reserved",
    "todos los derechos reservados": "reserved",
    "apache license": "apache",
    "apache license version 2 0": "apache-2.0",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc0 1 0": "cc0",
    "eclipse public license": "epl",
    "free documentation license": "gfdl",
    "general public license": "gpl",
    "affero general public license": "agpl",
    "lesser general public license": "lgpl",
    "isc license": "isc",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "mozilla public license": "mpl",
    "released into the public domain": "public-domain",
}
SPDX_TAG = "spdx license identifier"
MALFORMED = "malformed-expression"
SCAN_SCHEMA = (
    "n_words bigint, terms string, restriction double, "
    "findings array<struct<word: bigint, phrase: string, licenses: array<string>, terms: string>>"
)

_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_WORD = re.compile(rb"[^ ]+")
_TAG_SEPARATOR = re.compile(rb"[ \t]*:?")


def _to_space_delimited(words: list[bytes]) -> str:
    """Join and pad words with single spaces so that matches align with word boundaries.

    Decoding as Latin-1 keeps one character per byte.
    """
    return b" ".join([b"", *words, b""]).decode("latin-1")


class LicenseScanner:
    """Scans text for SPDX tags and the phrases in ``notices``."""

    def __init__(self, notices: Mapping[str, str] = NOTICES):
        self._notices = dict(notices)
        self._automaton = ahocorasick.Automaton()
        for phrase in (*notices, SPDX_TAG):
            words = phrase.encode().translate(_NORMALIZATION_TABLE).split()
            self._automaton.add_word(_to_space_delimited(words), (phrase, len(words)))
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> tuple:
        """Scan one UTF-8 text and return a tuple matching ``SCAN_SCHEMA``."""
        normalized = text.translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        matches = sorted(self._matches(words), key=lambda match: (match[0], -match[1]))
        has_tag = any(phrase == SPDX_TAG for _, _, phrase in matches)
        word_ends = (
            [word.end() for word in _WORD.finditer(normalized)] if has_tag else []
        )

        findings, effective_terms, max_end = [], [], 0
        for start, end, phrase in matches:
            if phrase == SPDX_TAG:
                terms, licenses = _parse_spdx_tag(text, word_ends[end - 1])
            else:
                terms = get_license_terms(self._notices[phrase])
                licenses = {self._notices[phrase]}
            findings.append((start, phrase, sorted(licenses), terms.name.lower()))
            # Ignore the terms of a match nested in a longer one ("lesser general public license").
            if end > max_end:
                effective_terms.append(terms)
                max_end = end
        if not effective_terms:
            return len(words), None, 0.0, findings
        return (
            len(words),
            max(effective_terms).name.lower(),
            max(effective_terms) / max(Terms),
            findings,
        )

    def _matches(self, words: list[bytes]) -> Iterator[tuple[int, int, str]]:
        """Yield each match's start word index, exclusive end word index and phrase."""
        delimited_text = _to_space_delimited(words)
        n_words = prev_offset = 0
        for end_offset, (phrase, length) in self._automaton.iter(delimited_text):
            n_words += delimited_text.count(" ", prev_offset, end_offset)
            prev_offset = end_offset
            yield n_words - length, n_words, phrase


def _parse_spdx_tag(text: bytes, tag_end: int) -> tuple[Terms, set[str]]:
    try:
        return evaluate(
            to_postfix(
                tokenize_expression(text, _TAG_SEPARATOR.match(text, tag_end).end())
            )
        )
    except MalformedExpression:
        return Terms.UNKNOWN, {MALFORMED}


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Scan each row's full ``text`` for licenses and add or replace the ``SCAN_SCHEMA`` columns.

    ``findings`` lists every notice and tag, including overlapping ones, with ``word`` giving the
    index of its first word out of ``n_words``. ``terms`` holds the most restrictive terms found,
    and ``restriction`` scales them from 0 (public domain) to 1 (all rights reserved). A malformed
    tag has unknown terms. A text with no findings, such as a null or empty one, has null terms and
    a restriction of 0. Rows are processed independently, so duplicates are preserved.
    """
    scanner = LicenseScanner(notices)
    result_type = to_arrow_type(StructType.fromDDL(SCAN_SCHEMA))

    def scan_texts(texts: pa.Array) -> pa.Array:
        return pa.array([scanner.scan(text) for text in texts.to_pylist()], result_type)

    scan_result = apply_batch_udf(
        docs, scan_texts, SCAN_SCHEMA, or_empty("text").cast("binary")
    )
    return with_struct_fields(docs, scan_result, SCAN_SCHEMA)
