"""CSV expressions for record splitting, header parsing and cell type inference.

Fields are comma-separated. A quoted field must end at its closing quote; inside it, a doubled quote is an
escaped quote, and commas and line breaks are literal. Unquoted fields are literal and cannot contain line
breaks. Spark's built-in CSV reader tolerates malformed quoting and normalizes line endings, so it cannot
guarantee that values are preserved exactly or that malformed records are detected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    concat,
    get,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

from tabsync.functions.columns import any_of, constant

# Values parsed as null: the empty string and the default pandas NA markers.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# All quantifiers are possessive, so matching takes linear time and constant stack space for any cell length.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")[^,\r\n]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = rf'"?+((?<="){_QUOTED_TEXT}|[^,]*+)"?+,'
_UNCLOSED_RECORD = rf'(?:{_FIELD},)*+"{_QUOTED_TEXT}'

# Match the first, middle and last physical lines of a multiline record.
MULTILINE_START_PATTERN = rf"\A{_UNCLOSED_RECORD}\z"
MULTILINE_MIDDLE_PATTERN = rf'\A{_QUOTED_TEXT}(?:",{_UNCLOSED_RECORD})?\z'
MULTILINE_END_PATTERN = rf'\A{_QUOTED_TEXT}"(?:,{_FIELD})*+\r?\z'

_NUMBER = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_BOOLEAN = r"\A(?i:true|false)\z"

# Bit flags for the types narrower than string, in order of preference.
TYPE_BITS = {"bigint": 1, "double": 2, "boolean": 4}


def _contains_any(text: Column, characters: str) -> Column:
    return any_of(map(text.contains, characters))


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, or return null if it is malformed.

    Branches are ordered from cheapest to most expensive; only records with a doubled quote need a per-field transform.
    """
    terminated = concat(record, lit(","))
    return (
        when(~_contains_any(record, '"\n\r'), split(record, ","))
        .when(~record.rlike(_RECORD), None)
        .when(
            ~record.contains('""'), regexp_extract_all(terminated, lit(_FIELD_CONTENT))
        )
        .otherwise(
            transform(regexp_extract_all(terminated, lit(f"({_FIELD}),")), _unquote)
        )
    )


def count_delimiters(record_prefix: Column) -> Column:
    """Count the field delimiters in a record prefix, which may end inside a quoted field."""
    return regexp_count(record_prefix, lit(rf"\G{_FIELD},"))


def fields_to_cells(fields: str, width: Column) -> Column:
    """Replace null tokens in :func:`split_fields` output with null; return null unless it has ``width`` fields."""
    cells = transform(fields, lambda field: when(~field.isin(*NULL_TOKENS), field))
    return when(array_size(fields) == width, cells)


def parse_header(header: Column) -> Column:
    """Parse a header into lower-cased column names; null if it is malformed or has an empty or duplicate name."""

    def is_valid_header(names: Column) -> Column:
        return ~array_contains(names, "") & (size(array_distinct(names)) == size(names))

    return get(
        F.filter(array(transform(split_fields(header), lower)), is_valid_header), 0
    )


def has_null_cell(cells: str) -> Column:
    """Return whether ``cells`` contains a null.

    Cells are never empty strings, and ``array_contains`` returns null when it finds no match in an array with nulls.
    """
    return array_contains(cells, "").isNull()


def count_null_cells(cells: str) -> Column:
    """Count the null cells in a record; null for a malformed record."""
    return when(has_null_cell(cells), array_size(F.filter(cells, isnull))).otherwise(0)


def compatible_type_bits(cell: Column) -> Column:
    """Return the :data:`TYPE_BITS` bitmask of the types a cell can be parsed as; null for a null cell.

    Cheap checks on the first character and the length skip the expensive regex matches for most cells.
    """
    is_number = (cell < ":") & cell.rlike(_NUMBER)
    is_boolean = octet_length(cell).isin(4, 5) & cell.rlike(_BOOLEAN)
    is_bigint = when(_contains_any(cell, ".eE"), False).otherwise(
        cell.try_cast("bigint").isNotNull()
    )
    numeric_bits = when(is_bigint, TYPE_BITS["bigint"] | TYPE_BITS["double"]).otherwise(
        TYPE_BITS["double"]
    )
    return (
        when(is_number, numeric_bits)
        .when(is_boolean, TYPE_BITS["boolean"])
        .when(cell.isNotNull(), 0)
    )


def matches_type(cell: Column, data_type: Column) -> Column:
    """Return whether a cell can be parsed as ``data_type``, which must be a key of :data:`TYPE_BITS`."""
    bit = constant(TYPE_BITS, "MAP<STRING, INT>")[data_type]
    return compatible_type_bits(cell).bitwiseAND(bit) != 0


def narrowest_type(type_bits: Column) -> Column:
    """Return the narrowest type in the ``type_bits`` bitmask, falling back to ``string``."""
    candidates = [
        when(type_bits.bitwiseAND(bit) != 0, name) for name, bit in TYPE_BITS.items()
    ]
    return coalesce(*candidates, lit("string"))
