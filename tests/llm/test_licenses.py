"""Tests for license detection and SPDX expression parsing. All notices are synthetic."""

import pytest

from reelgauge.llm.license_expressions import (
    MalformedExpression,
    Terms,
    evaluate,
    tokenize_expression,
    to_postfix,
)
from reelgauge.llm.licenses import MALFORMED, scan_licenses


def evaluate_license_expression(expression):
    return evaluate(to_postfix(tokenize_expression(expression.encode())))


@pytest.mark.parametrize(
    "expression, terms",
    [
        ("MIT OR GPL-3.0-only", Terms.PERMISSIVE),
        ("MIT and GPL-2.0+", Terms.COPYLEFT),
        ("CC0-1.0 OR MIT AND GPL-2.0", Terms.PUBLIC_DOMAIN),
        ("(CC0-1.0 OR MIT) AND GPL-2.0", Terms.COPYLEFT),
        ("MIT AND GPL-2.0 WITH Classpath-exception-2.0", Terms.WEAK_COPYLEFT),
        ("CC-BY-NC-SA-4.0", Terms.LIMITED_USE),
        ("LicenseRef-own AND mitre", Terms.UNKNOWN),
        ("MIT see the file) */ AND GPL-2.0", Terms.PERMISSIVE),
        ("MIT\nAND GPL-2.0", Terms.PERMISSIVE),
    ],
)
def test_parser_respects_precedence_and_ignores_trailing_text(expression, terms):
    assert evaluate_license_expression(expression)[0] is terms


def test_handles_deep_nesting_and_excludes_exceptions_from_licenses():
    expression = "(" * 50_000 + "GPL-2.0 WITH GCC-exception-3.1" + ")" * 50_000
    assert evaluate_license_expression(expression) == (Terms.WEAK_COPYLEFT, {"gpl-2.0"})


@pytest.mark.parametrize(
    "expression", ["", "MIT OR", "(MIT", "AND MIT", "()", "(A OR B) WITH C"]
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(MalformedExpression):
        evaluate_license_expression(expression)


def test_scans_notices_spdx_tags_and_edge_case_rows(frame):
    expected = [
        (None, 0, None, []),
        ("", 0, None, []),
        ("accc by, écc by, cc bye", 6, None, []),
        ("é CC-BY cc_by", 5, "permissive", [(1, ["cc-by"]), (3, ["cc-by"])]),
        (
            "Lesser General\nPublic License",
            4,
            "weak_copyleft",
            [(0, ["lgpl"]), (1, ["gpl"])],
        ),
        (
            "灯 /* SPDX-License-Identifier: (ISC OR MIT) */",
            7,
            "permissive",
            [(1, ["isc", "mit"])],
        ),
        ("SPDX-License-Identifier:", 3, "unknown", [(0, [MALFORMED])]),
        (
            "x " * 1_000_000 + "All rights reserved",
            1_000_003,
            "reserved",
            [(10**6, ["reserved"])],
        ),
    ]
    expected.append(expected[3])
    docs = frame(
        "text string, n_words string, terms int", [(row[0], "x", 1) for row in expected]
    )
    assert [
        (
            row.text,
            row.n_words,
            row.terms,
            [(finding.word, finding.licenses) for finding in row.findings],
        )
        for row in scan_licenses(docs).collect()
    ] == expected
    assert scan_licenses(docs.limit(0)).isEmpty()
