"""Evaluate SPDX licence expressions, such as ``MIT OR GPL-2.0 WITH Classpath-exception-2.0``."""

from __future__ import annotations

import re
from enum import IntEnum
from typing import NamedTuple


class RestrictionLevel(IntEnum):
    """How much a licence restricts reuse. Unknown licences must be assumed to forbid it."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    RESTRICTED_USE = 4
    UNKNOWN = 5
    PROPRIETARY = 6


# Licence families by SPDX identifier prefix. The longest matching prefix takes precedence.
LICENCE_FAMILIES = {
    RestrictionLevel.PUBLIC_DOMAIN: "cc0 unlicense 0bsd pddl wtfpl public-domain",
    RestrictionLevel.PERMISSIVE: "mit apache bsd isc zlib bsl python psf artistic cc-by odc-by",
    RestrictionLevel.WEAK_COPYLEFT: "lgpl mpl epl cddl ofl",
    RestrictionLevel.COPYLEFT: "gpl agpl gfdl eupl odbl cc-by-sa",
    RestrictionLevel.RESTRICTED_USE: "cc-by-nc cc-by-nd sspl busl elastic",
    RestrictionLevel.PROPRIETARY: "all-rights-reserved",
}
# Exceptions that allow linking to a copyleft work without inheriting its licence.
LINKING_EXCEPTIONS = (
    "classpath",
    "gcc",
    "llvm",
    "linux-syscall",
    "font",
    "bison",
    "autoconf",
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_RESTRICTION_BY_FAMILY = {
    name: level for level, names in LICENCE_FAMILIES.items() for name in names.split()
}
_FAMILY_PATTERN = re.compile(
    f"({'|'.join(sorted(_RESTRICTION_BY_FAMILY, key=len, reverse=True))})(?![a-z])"
)
_TOKEN_PATTERN = re.compile(r"[()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?|\S")


class LicenceTerms(NamedTuple):
    """The restriction level and licences of the least restrictive way to satisfy an expression."""

    restriction: RestrictionLevel
    chosen: tuple[str, ...]


def restriction_of(identifier: str) -> RestrictionLevel:
    """Return the restriction level for a lowercase licence identifier or label."""
    match = _FAMILY_PATTERN.match(identifier)
    return _RESTRICTION_BY_FAMILY[match[1]] if match else RestrictionLevel.UNKNOWN


def tokenize_expression(line: str) -> list[str]:
    """Return the lowercase tokens of the expression at the start of ``line``.

    Stops at the first invalid character, such as a comment terminator, or at trailing prose.
    """
    tokens: list[str] = []
    for token in (match[0] for match in _TOKEN_PATTERN.finditer(line.lower())):
        expects_operator = bool(tokens) and tokens[-1] not in (*_PRECEDENCE, "(")
        is_invalid = token not in "()" and not (token.isascii() and token[0].isalnum())
        if is_invalid or (expects_operator and token not in (*_PRECEDENCE, ")")):
            break
        tokens.append(token)
    return tokens


def extract_licence_ids(tokens: list[str]) -> list[str]:
    """Return the licence identifiers in ``tokens``, excluding exception identifiers."""
    pairs = zip(["", *tokens], tokens)
    return [
        t for prev, t in pairs if prev != "with" and t not in (*_PRECEDENCE, "(", ")")
    ]


def to_postfix(tokens: list[str]) -> list[str]:
    """Convert to postfix with the shunting-yard algorithm. Precedence: ``with`` > ``and`` > ``or``."""
    output, stack = [], []
    for token in tokens:
        if token in _PRECEDENCE:
            while stack and _PRECEDENCE.get(stack[-1], 0) >= _PRECEDENCE[token]:
                output.append(stack.pop())
            stack.append(token)
        elif token == "(":
            stack.append(token)
        elif token == ")":
            while stack and stack[-1] != "(":
                output.append(stack.pop())
            if not stack:
                raise ValueError("a parenthesis is closed but was not opened")
            stack.pop()
        else:
            output.append(token)
    if "(" in stack:
        raise ValueError("a parenthesis is left open")
    return output + stack[::-1]


def _resolve_operand(operand: str | LicenceTerms) -> LicenceTerms:
    return (
        LicenceTerms(restriction_of(operand), (operand,))
        if isinstance(operand, str)
        else operand
    )


def _apply_operator(
    operator: str, left: str | LicenceTerms, right: str | LicenceTerms
) -> LicenceTerms:
    lhs = _resolve_operand(left)
    rhs = _resolve_operand(right)
    if operator == "or":
        return min(lhs, rhs)
    if operator == "and":
        return LicenceTerms(
            max(lhs, rhs).restriction, tuple(sorted({*lhs.chosen, *rhs.chosen}))
        )
    if not (isinstance(left, str) and isinstance(right, str)):
        raise ValueError("'with' joins a single licence to a single exception")
    is_relaxed = lhs.restriction == RestrictionLevel.COPYLEFT and right.startswith(
        LINKING_EXCEPTIONS
    )
    return LicenceTerms(
        RestrictionLevel.WEAK_COPYLEFT if is_relaxed else lhs.restriction,
        (f"{left} with {right}",),
    )


def evaluate_expression(tokens: list[str]) -> LicenceTerms:
    """Evaluate an expression: ``or`` picks the less restrictive operand and ``and`` requires both.

    Raises ValueError if the expression is malformed.
    """
    operands: list[str | LicenceTerms] = []
    for token in to_postfix(tokens):
        if token not in _PRECEDENCE:
            operands.append(token)
        elif len(operands) < 2:
            raise ValueError(f"'{token}' lacks an operand")
        else:
            operands[-2:] = [_apply_operator(token, *operands[-2:])]
    if len(operands) != 1:
        raise ValueError("there must be exactly one expression")
    return _resolve_operand(operands[0])
