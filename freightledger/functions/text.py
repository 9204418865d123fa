"""Column functions for cell text.

Two different trims are in play. Decoded workbook cells are stripped of all
Unicode white space (tabs, no-break spaces, line breaks and the information
separators U+001C..U+001F), while the staged and curated layers strip only
the plain space U+0020, as SQL ``trim`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space in the Unicode sense, as Python's str.strip() removes it:
# tab, line feed, vertical tab, form feed, carriage return, the information
# separators U+001C..U+001F, space, next line, no-break space, ogham space
# mark, the spaces U+2000..U+200A, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """NULL for an empty string, the value otherwise."""
    c = _col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def strip_spaces(c) -> Column:
    """Trim U+0020 on both sides; an empty result becomes NULL."""
    # The text is trimmed once per value; a condition that names it twice trims twice.
    return F.nullif(F.trim(_col(c)), F.lit(""))


def strip_unicode(c) -> Column:
    """Trim Unicode white space on both sides; an empty result becomes NULL."""
    return blank_to_null(F.btrim(_col(c), F.lit(UNICODE_WHITE_SPACE)))


def clean_cells(cells) -> Column:
    """Strip every element of a cell array; empty elements become NULL.

    Length and order are kept; NULL elements stay NULL.
    """
    return F.transform(_col(cells), strip_unicode)


def non_null_count(cells) -> Column:
    """Number of non-NULL elements of an array."""
    return F.size(F.array_compact(_col(cells)))


def fit_width(cells, width: int) -> Column:
    """Exactly ``width`` elements: the first ``width`` cells, NULL-padded."""
    # Pad with NULLs and cut: the input array is referenced once, so an
    # expensive input expression is not evaluated per element.
    padding = F.array_repeat(F.lit(None).cast("string"), width)
    return F.slice(F.concat(_col(cells), padding), 1, width)


def raw_field(position: int, cells: str = "raw_values") -> Column:
    """Element ``position`` (0-based) of a raw row, space-trimmed, empty as NULL.

    Positions past the end of the array give NULL.
    """
    return strip_spaces(F.get(F.col(cells), F.lit(position)))
