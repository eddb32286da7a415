"""Text helpers: blank trimming, white-space stripping, HTML escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as white space: ASCII controls
# \t \n \v \f \r, the separators \x1c-\x1f, the blank, and the Unicode
# spaces (NEL, no-break space, ogham mark, en quad .. hair space, line and
# paragraph separators, narrow no-break, medium mathematical, ideographic).
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c) -> Column:
    """Remove leading and trailing blanks (U+0020 only); tabs and no-break
    spaces are kept, nulls stay null."""
    return F.trim(col_of(c))


def strip_space(c) -> Column:
    """Remove all leading and trailing white space, tabs and no-break spaces
    included."""
    return F.regexp_replace(col_of(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def html_escape(c) -> Column:
    """Escape ``&``, ``<`` and ``>``; ``&`` first, so nothing is escaped twice."""
    x = F.replace(col_of(c), F.lit("&"), F.lit("&amp;"))
    x = F.replace(x, F.lit("<"), F.lit("&lt;"))
    return F.replace(x, F.lit(">"), F.lit("&gt;"))


def cell_text(c, null_text: str = "None", escape: bool = True) -> Column:
    """Display text of one HTML cell: escaped, and ``null_text`` for null."""
    t = col_of(c).cast("string")
    if escape:
        t = html_escape(t)
    return F.coalesce(t, F.lit(null_text))


def no_line_breaks(c) -> Column:
    """Remove carriage returns and line feeds."""
    return F.translate(col_of(c), "\r\n", "")
