"""Parsing rules for raw text fields, as Spark column expressions.

Every rule maps a string column to a typed column and yields null where the
text does not parse, so the caller decides whether a failure drops the row,
takes a default or stays null.  All rules are built from JVM-side functions
(regular expressions and ``try_`` casts), never Python UDFs, so they run inside
whole-stage code generation and never raise on dirty input in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that the CSV scan turns into null: the empty field and the
# missing-value markers common in spreadsheet and pandas exports.
NULL_TOKENS = (
    "", "null", "NULL", "None", "NA", "N/A", "n/a", "<NA>", "NaN", "nan",
    "-NaN", "-nan", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND",
    "1.#QNAN", "-1.#QNAN",
)

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent.  Type suffixes such as "1d" or "1f", which Spark's own
# cast accepts, and words such as "inf" or "NaN" do not match.
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# The same numbers in three kinds: with digits before the point (the first group, white space
# around the number allowed), with none, with an exponent.
_WHOLE_PART = r"^[ \t\n\x0b\f\r]*([+-]?\d+)(\.\d*)?[ \t\n\x0b\f\r]*\z"
_FRACTION_ONLY = r"^[+-]?\.\d+\z"
_SCIENTIFIC = r"^[+-]?(\d+\.?\d*|\.\d+)[eE][+-]?\d+\z"
# White space trimmed from both ends: space, tab, line feed, vertical tab,
# form feed and carriage return.
_EDGE_SPACE = " \t\n\x0b\f\r"

# Clock times: 24-hour H:mm[:ss[.ffffff]][Z] and 12-hour h:mm[:ss] AM|PM.
_CLOCK_24 = r"^([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?Z?\z"
_CLOCK_12 = r"^(0?[1-9]|1[0-2]):[0-5]\d(:[0-5]\d)? (AM|PM)\z"

# A lap duration m:ss.f with one to three fraction digits, and the same below 24 minutes.
_LAP = r"^(\d{1,2}):([0-5]\d)\.(\d{1,3})\z"
_SHORT_LAP = r"^([01]?\d|2[0-3]):[0-5]\d\.\d{1,3}\z"

# A calendar date written year-month-day with a four-digit year.
_DATE = r"^\d{4}-\d{1,2}-\d{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens_to_null(c: Column | str) -> Column:
    """The text as it is, but null where it is one of :data:`NULL_TOKENS`."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def _trimmed(c: Column) -> Column:
    return F.btrim(c, F.lit(_EDGE_SPACE))


def integer_rule(c: Column | str) -> Column:
    """Read text as a signed 64-bit integer, truncating any fraction toward zero.

    White space at either end is ignored.  Plain decimals are truncated on the
    text itself, so ids beyond 2^53 are read exactly; exponent forms go through
    a wide decimal.  Null, empty, junk, ``inf``, ``NaN`` and values outside the
    64-bit range give null.
    """
    c = _col(c)
    t = _trimmed(c)
    # One pattern and one cast read nearly all ids; only what they reject meets the other patterns.
    return F.coalesce(
        F.regexp_extract(c, _WHOLE_PART, 1).try_cast("long"),
        F.when(t.rlike(_FRACTION_ONLY), F.lit(0).cast("long"))
        .when(t.rlike(_SCIENTIFIC), t.try_cast("decimal(38,18)").try_cast("long")))


def number_rule(c: Column | str) -> Column:
    """Read text as a finite double, keeping any fraction; null otherwise."""
    t = _trimmed(_col(c))
    d = t.try_cast("double")
    finite = ~F.isnan(d) & (F.abs(d) < F.lit(float("inf")))
    return F.when(t.rlike(_DECIMAL) & finite, d)


def date_rule(c: Column | str) -> Column:
    """Read ``yyyy-M-d`` text (one- or two-digit month and day) as a DATE.

    Days that do not exist, such as ``2019-02-30``, other separators and any
    extra text give null.
    """
    c = _col(c)
    d = F.try_to_date(c, "yyyy-M-d")
    return F.when(c.rlike(_DATE) & (F.year(d) >= 1), d)


def time_rule(c: Column | str) -> Column:
    """Rewrite a clock time as zero-padded ``HH:mm:ss``; null when invalid.

    Accepts ``H:mm``, ``H:mm:ss`` and ``H:mm:ss.ffffff`` with an optional
    trailing ``Z`` (H from 0 to 23), and ``h:mm[:ss] AM|PM`` (h from 1 to 12,
    12 AM being midnight).  Fractions of a second are dropped.
    """
    c = _col(c)
    hour = F.substring_index(c, ":", 1)
    afternoon = F.when(c.endswith("PM"), 12).otherwise(0)
    hour = (F.when(c.rlike(_CLOCK_24), hour)
            .when(c.rlike(_CLOCK_12), (hour.try_cast("int") % 12 + afternoon).cast("string")))
    rest = F.rpad(F.regexp_extract(c, r":(\d\d(:\d\d)?)", 1), 5, ":00")
    return F.concat(F.lpad(hour, 2, "0"), F.lit(":"), rest)


def lap_clock(c: Column | str) -> Column:
    """Rewrite a lap in the fixed-width ``HH:MM:SS`` form of the published reports.

    A lap ``m:ss.f`` with minutes below 24 is read the way a clock parser reads
    it, as hours, minutes and a fraction of a minute: ``01:28.3`` becomes
    ``01:28:18`` (0.3 minutes = 18 seconds).  Text that is already a clock time
    follows :func:`time_rule`.  Everything else gives null.  All outputs have
    the same width, so text order is lap order.
    """
    c = _col(c)
    after = F.substring_index(c, ":", -1)
    millis = F.rpad(F.substring(after, 4, 3), 3, "0").try_cast("int")
    lap = F.concat(F.lpad(F.substring_index(c, ":", 1), 2, "0"), F.lit(":"), F.substring(after, 1, 2), F.lit(":"),
                   F.lpad(F.floor(millis * 60 / 1000).cast("string"), 2, "0"))
    return F.when(c.rlike(_SHORT_LAP), lap).otherwise(time_rule(c))


def lap_duration(c: Column | str) -> Column:
    """Rewrite a lap ``m:ss.f`` as ``MM:SS.t``, truncated to tenths; null otherwise.

    Clock times such as ``01:30:00`` are not laps under this rule.
    """
    c = _col(c)
    minutes = F.lpad(F.regexp_extract(c, _LAP, 1), 2, "0")
    seconds = F.regexp_extract(c, _LAP, 2)
    tenths = F.substring(F.regexp_extract(c, _LAP, 3), 1, 1)
    return F.when(c.rlike(_LAP), F.concat(minutes, F.lit(":"), seconds, F.lit("."), tenths))


# Fixed-width lap layouts, per lap style: the digits of a lap, read as one
# integer, order laps exactly as their text does, so a minimum can be taken on
# a 64-bit key (hash aggregation) and turned back into text.
_LAP_LAYOUTS = {
    "observed": (6, r"^(\d\d)(\d\d)(\d\d)$", "$1:$2:$3"),
    "specified": (5, r"^(\d\d)(\d\d)(\d)$", "$1:$2.$3"),
}


def lap_key(c: Column | str) -> Column:
    """The digits of a normalized lap as a BIGINT whose order is the lap order."""
    return F.regexp_replace(_col(c), r"\D", "").try_cast("long")


def lap_from_key(key: Column | str, style: str = "observed") -> Column:
    """Turn a :func:`lap_key` back into the lap text of ``style``."""
    width, pattern, layout = _LAP_LAYOUTS[style]
    return F.regexp_replace(F.lpad(_col(key).cast("string"), width, "0"), pattern, layout)


def lap_millis(c: Column | str) -> Column:
    """A raw lap ``m:ss.f`` with minutes below 24 in whole milliseconds; null for any other text."""
    c = _col(c)
    minutes, seconds = (F.regexp_extract(c, _LAP, k).try_cast("long") for k in (1, 2))
    millis = F.rpad(F.regexp_extract(c, _LAP, 3), 3, "0").try_cast("long")
    return F.when(c.rlike(_LAP) & (minutes < 24), (minutes * 60 + seconds) * 1000 + millis)
