"""Column expressions for parsing CSV text.

Cells are comma-separated and optionally quoted. Embedded quotes are escaped by doubling,
backslashes are literal and multiline cells are not supported.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Spark CSV writer options for the same dialect.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_CELL_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'
_WELL_FORMED_CELL = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_NON_SEPARATOR_TEXT = r'"[^"]*+"?|[^,"]++'


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF, keeping empty lines."""
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")


def split_cells(line: Column) -> Column:
    """Split a line into cells and unquote them.

    Avoids ``from_csv``, which fails the job on very wide lines and truncates text at U+FFFF.
    """
    raw_cells = regexp_extract_all(concat(line, lit(",")), lit(_CELL_AND_COMMA))
    unquoted_cells = transform(raw_cells, _unquote)
    return when(line.contains('"'), unquoted_cells).otherwise(split(line, ","))


def count_cells(line: Column) -> Column:
    """Count the cells in a line. A comma is a delimiter if an even number of quotes precedes it."""
    return length(regexp_replace(line, _NON_SEPARATOR_TEXT, "")) + 1


def has_open_quote(line: Column) -> Column:
    """Return true if the line has an odd number of quotes, e.g. when truncated mid-cell."""
    return regexp_count(line, lit('"')) % 2 == 1


def has_valid_quoting(line: Column) -> Column:
    """Return true if every quote encloses a whole cell or is escaped inside a quoted cell."""
    return ~line.contains('"') | line.rlike(
        rf"\A{_WELL_FORMED_CELL}(?:,{_WELL_FORMED_CELL})*+\z"
    )


def _unquote(cell: Column) -> Column:
    unescaped = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"') & cell.endswith('"'), unescaped).otherwise(cell)
