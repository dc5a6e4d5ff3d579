"""Column functions for the raw report text: CSV records, cells and numbers.

Report files are small CSV texts whose header differs between sites and over
time, so each file is parsed by its own first line. All parsing is done with
built-in expressions (regular expressions and higher-order functions), which
run inside the executors next to the data, one file at a time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Cell texts that read as missing, as a spreadsheet export writes them.
NULL_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "None", "nan", "NaN", "#N/A", "<NA>")

#: Full-width digits and the ASCII digits they stand for.
FULL_WIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

# A record: text, quoted parts with line breaks of their own, and stray quotes, up
# to a line end. The quantifiers never give characters back, so the work is linear
# and the stack stays flat however long a cell or a file is.
_RECORD = r'((?:[^"\r\n]++|"(?:[^"]++|"")*+"|\r(?!\n)|")++)'

# One cell, preceded by its comma: a quoted cell (quotes doubled inside) or a
# run of anything but commas. Each record is given a leading comma so that no
# match is empty.
_CELL = r',("(?:[^"]++|"")*+"|[^,]*+)'

#: White space at either end, of any kind: tabs, no-break and full-width spaces too.
_OUTER_SPACE = r"^[\s\p{Z}]++|[\s\p{Z}]+$"


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space of every kind."""
    return F.regexp_replace(text, _OUTER_SPACE, "")


def records(text: Column) -> Column:
    """Split a CSV text into its non-blank records (array of strings).

    A leading byte-order mark is dropped, LF and CRLF both end a record, and a
    line break inside a quoted cell belongs to the cell.
    """
    body = F.regexp_replace(text, "^\ufeff", "")
    lines = F.regexp_extract_all(body, F.lit(_RECORD), 1)
    return F.filter(lines, lambda line: F.length(F.regexp_replace(line, "\r$", "")) > 0)


def unquote_cell(cell: Column) -> Column:
    """Remove the enclosing double quotes of a cell and undouble inner quotes."""
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    middle = F.substring(cell, F.lit(2), F.length(cell) - 2)
    return F.when(quoted, F.regexp_replace(middle, '""', '"')).otherwise(cell)


def cells(record: Column) -> Column:
    """Split one CSV record into its cells (array of strings), unquoting them."""
    line = F.concat(F.lit(","), F.regexp_replace(record, "\r$", ""))
    raw = F.regexp_extract_all(line, F.lit(_CELL), 1)
    return F.transform(raw, unquote_cell)


def null_if_missing(cell: Column) -> Column:
    """Empty cells and the usual missing-value tokens become NULL."""
    return F.when((cell == "") | cell.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(cell)


def ascii_digits(text: Column) -> Column:
    """Replace full-width digits by ASCII digits."""
    return F.translate(text, FULL_WIDTH_DIGITS, ASCII_DIGITS)


def first_digit_run(text: Column) -> Column:
    """The first run of decimal digits as a bigint, or NULL when there is none."""
    run = F.regexp_extract(ascii_digits(text), r"([0-9]+)", 1)
    return F.when(run != "", run.try_cast("bigint"))


def first_number_run(text: Column) -> Column:
    """The first run of digits and dots (as text; '' when there is none)."""
    return F.regexp_extract(ascii_digits(text), r"([0-9.]+)", 1)


def written_number(text: Column) -> Column:
    """The first number of a text as a reader would take it, or NULL.

    Full-width characters count as their ASCII forms. A number may have a minus sign
    directly before it and a decimal part, and a comma before exactly three digits
    groups them; any other comma ends it.
    """
    plain = F.translate(text, "".join(map(chr, range(0xFF01, 0xFF5F))), "".join(map(chr, range(0x21, 0x7F))))
    grouped = F.regexp_replace(plain, r"(?<=[0-9]),(?=[0-9]{3}(?![0-9]))", "")
    return F.regexp_substr(grouped, F.lit(r"-?[0-9]+(\.[0-9]+)?")).try_cast("double")


def whole_number(text: Column) -> Column:
    """The value of a cell holding only a whole number, optionally signed and
    surrounded by spaces; NULL for anything else."""
    return F.when(F.trim(text).rlike(r"^[+-]?[0-9０-９]+$"),
                  F.trim(ascii_digits(text)).try_cast("bigint"))
