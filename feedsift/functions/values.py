"""Column expressions that type and normalise raw export values.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedsift.schema import COMMENT_COLUMNS

# Leading or trailing white space as Java regular expressions define it
# (space, tab, LF, vertical tab, form feed, CR).
_WS_CHARS = " \t\n\x0b\f\r"
_ID_PATTERN = r"^([0-9]+)(\.[0-9]+)?\z"
_TIME_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing spaces, tabs, LF, vertical tabs, form feeds and CR."""
    return F.btrim(col, F.lit(_WS_CHARS))


def parse_id(col: Column) -> Column:
    """Parse a text respondent id into a 64-bit integer.

    Accepts ASCII digits with an optional decimal part after trimming; the
    value is the integer part. Anything else, or a value outside the signed
    64-bit range, gives NULL.
    """
    digits = F.regexp_extract(strip_ws(col), _ID_PATTERN, 1)
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def parse_export_time(col: Column) -> Column:
    """Read ``dd/MM/yyyy HH:mm:ss`` as a zone-less timestamp.

    Every field must have its full width and form a real time; anything
    else, including empty text, gives NULL. One regex validates the shape;
    the fields are then fixed-width substrings.
    """

    def part(pos: int, length: int) -> Column:
        return F.substring(col, pos, length).cast("int")

    seconds = part(18, 2)
    return F.when(
        col.rlike(_TIME_PATTERN) & (seconds < 60),
        F.try_make_timestamp_ntz(part(7, 4), part(4, 2), part(1, 2), part(12, 2), part(15, 2), seconds),
    )


def is_time_text(col: Column) -> Column:
    """True when a value reads as an export time (NULL stays NULL)."""
    return parse_export_time(col).isNotNull()


def clean_comment(col: Column) -> Column:
    """Trim spaces, tabs, CR and LF off a comment; NULL or empty becomes the text 'none'."""
    return F.coalesce(F.nullif(F.btrim(col, F.lit(" \t\r\n")), F.lit("")), F.lit("none"))


def comment_free(cols=COMMENT_COLUMNS) -> Column:
    """True when every cleaned comment is exactly 'none' (never NULL)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe("none")
    return cond


def normalise_code(col: Column) -> Column:
    """Normalise a hand-assigned class: trim, lower-case, '_' to '-', no spaces by '-'."""
    s = F.lower(strip_ws(col))
    s = F.regexp_replace(s, "_", "-")
    s = F.regexp_replace(s, r"\s*-\s*", "-")
    return s


def usable_code(col: Column, classes) -> Column:
    """The normalised code when it is one of ``classes``, else NULL."""
    s = normalise_code(col)
    return F.when(s.isin(list(classes)), s)
