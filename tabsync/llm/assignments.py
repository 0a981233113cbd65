"""A small lexer that tracks which literals flow into which names in source code and configuration files.

It recognises ``name = value`` and its variants (``:``, ``:=``, ``=>``, ``+=``, quoted and subscripted names, type
annotations, command-line options) and ``<name>value</name>``. A value is a concatenation of strings, bare words and
previously assigned names, and a string may interpolate names as ``$name``, ``${name}`` or ``{name}``.

Some forms assign without an operator: entries with a ``name`` or ``key`` next to a ``value`` in YAML, JSON and XML,
calls such as ``put("name", value)`` and ``setName(value)``, and ``#define`` and ``ENV`` lines. Anything else is
skipped, so code may be embedded in prose.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from string import ascii_letters, digits

# Every assignment target contains one of these markers, so text without any can skip lexing.
ASSIGNMENT_MARKER_PATTERN = r"[:=(]|</|#define|ENV"
_ASSIGNMENT_TARGET = re.compile(
    r"""(?<![\w.-]) (?: name | key ) ["']? [ \t]*+ [:=] [ \t]*+ ["']? (?P<entry> [A-Za-z_][\w.-]*+ ) ["']? ,?
        \s*+ ["']? value ["']? [ \t]*+ [:=] [ \t]*+
      | \b (?: define | option | config | (?: get | put | set ) \w*+ )
        \( \s*+ ["'] (?P<argument> [A-Za-z_][\w.-]*+ ) ["'] \s*+ , \s*+
      | \b set (?: _ | (?=[A-Z]) ) (?P<property> \w++ ) \( \s*+ (?! \w++ [ \t]*+ = )
      | (?m:^) (?: \#define | ENV ) [ \t]++ (?P<constant> \w++ ) [ \t]++ (?!=)
      | (?<![\w.-]) -{0,2} (?P<name> [A-Za-z_][\w.-]*+ ) ["']? \]?
        (?: [ \t]*+ : [ \t]*+ &? [A-Za-z_][\w.\[\]]*+ (?= [ \t]++ = [ \t] ) )?
        [ \t]*+ (?P<operator> := | => | \+= | =(?!=) | :(?![:/]) ) [ \t]*+
      | < (?P<tag> [A-Za-z_][\w.-]*+ ) > \s*+ (?P<content> [^<>\s]++ ) \s*+ </ (?P=tag) >""",
    re.VERBOSE,
)
_NAME_GROUPS = ("entry", "argument", "property", "constant", "name", "tag")
_OPERAND = re.compile(
    r"""[bfru]{0,2} (?: (?P<fence> \"{3} | '{3} ) (?P<block> (?s:.*?) ) (?P=fence)
                      | (?P<quote> ["'`] ) (?P<string> (?: \\. | (?! (?P=quote) ) [^\\\n] )*+ ) (?P=quote) )
      | \$ \{? (?P<variable> [A-Za-z_]\w*+ ) \}?
      | (?P<word> [^\s"'`,;&()\[\]{}<>]++ ) (?P<call> [(\[] )?""",
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(r"[ \t]*+(?:\+|\|\|)\s*+|[ \t]++\.[ \t]++|(?=\$)")
_VARIABLE_REFERENCE = re.compile(r"\$?\{([A-Za-z_][\w.]*+)\}|\$([A-Za-z_]\w*+)")
_STATEMENT_END = re.compile(r"[ \t]*+(?:[\r\n;,#}&]|//|--|\Z)")


@dataclass
class Assignment:
    """A ``name`` and the parts of its value: literal spans in the text, and indices of earlier assignments."""

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[int] = field(default_factory=list)
    is_bare: bool = False


def parse_assignments(text: str) -> list[Assignment]:
    """Return the assignments in ``text``, in order. A reference resolves to the name's most recent assignment."""
    assignments: list[Assignment] = []
    symbol_table: dict[str, int] = {}
    position = scan_end = 0
    while target := _ASSIGNMENT_TARGET.search(text, position):
        assignment = Assignment(next(filter(None, target.group(*_NAME_GROUPS))))
        position = target.end()
        if target["tag"]:
            _parse_string_literal(
                assignment, text, target.span("content"), symbol_table
            )
        # Inside a word already scanned as prose, only "=" starts a value; rescanning at every colon is quadratic.
        elif position >= scan_end or text[position - 1] == "=":
            if target["operator"] == "+=" and assignment.name in symbol_table:
                assignment.sources.append(symbol_table[assignment.name])
            position, scan_end = _parse_operands(
                assignment, text, position, symbol_table
            )
        symbol_table[assignment.name] = len(assignments)
        assignments.append(assignment)
    return assignments


def _parse_operands(
    assignment: Assignment, text: str, position: int, symbol_table: dict[str, int]
) -> tuple[int, int]:
    """Parse operands from ``position``. Return the offsets where the next target may start and where the scan ended."""
    while operand := _OPERAND.match(text, position):
        follows_equals = text[position - 1] == "="
        position = operand.end()
        name = operand["variable"] or operand["word"]
        if operand["call"]:
            # The return value is unknown, but the call itself may assign a value to a name.
            return (
                operand.start() + len(name.rstrip(f"{ascii_letters}{digits}_")),
                position,
            )
        if name is None:
            _parse_string_literal(
                assignment,
                text,
                operand.span("block" if operand["fence"] else "string"),
                symbol_table,
            )
        elif name in symbol_table:
            assignment.sources.append(symbol_table[name])
        elif operand["word"] and (
            follows_equals or _STATEMENT_END.match(text, position)
        ):
            assignment.literals.append(operand.span("word"))
            assignment.is_bare = True
        elif operand["word"]:
            # This is prose rather than a value. Backtrack, since the word may be the next target.
            return operand.start(), position
        if not (concat_operator := _CONCAT_OPERATOR.match(text, position)):
            break
        position = concat_operator.end()
    return position, position


def _parse_string_literal(
    assignment: Assignment,
    text: str,
    span: tuple[int, int],
    symbol_table: dict[str, int],
) -> None:
    start, end = span
    for reference in _VARIABLE_REFERENCE.finditer(text, start, end):
        name = reference[1] or reference[2]
        if name in symbol_table:
            assignment.sources.append(symbol_table[name])
        elif reference[2] and reference.span() != span:
            # A dollar sign before an undefined name is more likely a literal character than an interpolation.
            continue
        if start < reference.start():
            assignment.literals.append((start, reference.start()))
        start = reference.end()
    if start < end:
        assignment.literals.append((start, end))
