"""Column expressions that read numbers and labels out of listing text.

All are built-in Spark expressions, so they run inside whole-stage code
generation and behave the same with ANSI mode on or off (every text to
number step is a ``try_cast``).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number with an optional sign and an optional fractional part.
DECIMAL_TEXT = r"^[+-]?[0-9]+([.][0-9]+)?\z"
# A whole number with an optional sign, ASCII digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_digits(c, kind: str = "int") -> Column:
    """The integer formed by the first run of ASCII digits, NULL if none.

    ``"2 BHK"`` gives 2, ``"1 RK"`` 1, ``"Studio"``, ``""`` and NULL give NULL.
    A run too long for ``kind`` also gives NULL rather than failing.
    """
    digits = F.regexp_extract(_col(c), "([0-9]+)", 1)
    return F.nullif(digits, F.lit("")).try_cast(kind)


def is_blank(c) -> Column:
    """True for text that is empty or only U+0020 spaces.

    Spark's ``trim`` removes only the space character, so tabs, carriage
    returns and no-break spaces count as content.
    """
    return F.trim(_col(c)) == F.lit("")


def cut_at_carriage_return(c) -> Column:
    """Text before the first carriage return; the whole text if none."""
    return F.substring_index(_col(c), "\r", 1)


def area_from_size(c) -> Column:
    """Whole area units from a size text such as ``"1,250 sq ft"``.

    Takes the text before the first space and removes commas. When that is
    an optional sign, digits and optionally a dot and digits, the integer
    part is the area (fractions truncated, the unit ignored); otherwise
    NULL.
    """
    token = F.regexp_replace(F.substring_index(_col(c), " ", 1), ",", "")
    whole = F.regexp_extract(token, r"^([+-]?[0-9]+)", 1)
    return F.when(token.rlike(DECIMAL_TEXT), whole.try_cast("long"))


def size_parses(c) -> Column:
    """True when the text before the first space is a number, even one too large for an area."""
    token = F.regexp_replace(F.substring_index(_col(c), " ", 1), ",", "")
    return token.rlike(DECIMAL_TEXT)


def first_token_number(c) -> Column:
    """The first whitespace-separated token read as a double, else NULL.

    ``"1 RK"`` gives 1.0; ``"Studio"``, ``"2D"``, ``"NaN"``, ``""`` and NULL give NULL.
    """
    token = F.regexp_extract(_col(c), r"^\s*(\S+)", 1)
    return F.when(token.rlike(DECIMAL_TEXT), token.try_cast("double"))


def strip_literal_backslash_r(c) -> Column:
    """Remove every two-character text backslash-r (not a real CR)."""
    return F.replace(_col(c), F.lit("\\r"), F.lit(""))
