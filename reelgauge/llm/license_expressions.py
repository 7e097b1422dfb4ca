"""Parse and evaluate licence expressions such as ``MIT OR (GPL-2.0 WITH GCC-exception-3.1)``."""

import re
from collections.abc import Iterable, Iterator
from enum import IntEnum


class Terms(IntEnum):
    """License categories, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    UNKNOWN = 4
    LIMITED_USE = 5
    RESERVED = 6


# SPDX identifier families (lowercase, without versions), grouped by license terms.
FAMILIES = {
    Terms.PUBLIC_DOMAIN: ("cc0", "public-domain", "unlicense", "0bsd", "wtfpl"),
    Terms.PERMISSIVE: (
        "apache",
        "artistic",
        "bsd",
        "bsl",
        "cc-by",
        "isc",
        "mit",
        "odc-by",
        "zlib",
    ),
    Terms.WEAK_COPYLEFT: ("cddl", "epl", "lgpl", "mpl"),
    Terms.COPYLEFT: ("agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"),
    Terms.LIMITED_USE: ("busl", "cc-by-nc", "cc-by-nd", "sspl"),
    Terms.RESERVED: ("reserved",),
}
_TERMS_BY_FAMILY = {
    family: terms for terms, families in FAMILIES.items() for family in families
}
_FAMILY = re.compile(
    f"({'|'.join(sorted(_TERMS_BY_FAMILY, key=len, reverse=True))})(?![a-z])"
)
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)")


class MalformedExpression(ValueError):
    pass


def get_license_terms(identifier: str) -> Terms:
    family_match = _FAMILY.match(identifier)
    return _TERMS_BY_FAMILY[family_match[1]] if family_match else Terms.UNKNOWN


def tokenize_expression(text: bytes, start: int = 0) -> Iterator[str]:
    """Yield lowercase identifiers, operators and parentheses up to a newline or invalid byte."""
    while token_match := _TOKEN.match(text, start):
        yield token_match[1].decode().lower()
        start = token_match.end()


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert infix tokens to postfix using the shunting-yard algorithm.

    ``with`` has the highest precedence, then ``and``, then ``or``. Parsing stops when a complete
    expression is not followed by an operator, so trailing prose is ignored.
    """
    output = []
    operator_stack = []
    depth = 0
    expects_operand = True
    for token in tokens:
        if expects_operand:
            if token == "(":
                operator_stack.append(token)
                depth += 1
            elif token == ")" or token in _PRECEDENCE:
                raise MalformedExpression(f"a licence is missing before {token!r}")
            else:
                output.append(token)
                expects_operand = False
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        else:
            break
    if expects_operand or depth:
        raise MalformedExpression("the expression is incomplete")
    return output + operator_stack[::-1]


def evaluate(postfix: Iterable[str]) -> tuple[Terms, set[str]]:
    """Return the least restrictive terms the expression allows and all licenses it references.

    ``or`` takes the less restrictive operand and ``and`` the more restrictive one. ``with``
    attaches an exception to a single license, which turns copyleft into weak copyleft.
    """
    stack: list[str | Terms] = []
    licenses = set()

    def resolve(operand: str | Terms) -> Terms:
        if isinstance(operand, Terms):
            return operand
        licenses.add(operand)
        return get_license_terms(operand)

    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token != "with":
            stack.append(
                (max if token == "and" else min)(resolve(left), resolve(right))
            )
        elif isinstance(left, str) and isinstance(right, str):
            terms = resolve(left)
            stack.append(Terms.WEAK_COPYLEFT if terms is Terms.COPYLEFT else terms)
        else:
            raise MalformedExpression("'with' joins one licence and one exception")
    return resolve(stack.pop()), licenses
