"""Column expressions for parsing ratings, hashing pairs, scoring and display.

Raw inputs keep every value as text: ratings arrive as ``'8'``, ``' 8'``,
``'8.0'``, ``'N/A'`` or ``''``, keys may carry blanks.  These helpers turn the
text into numbers without ever raising under ANSI mode (they guard casts with a
pattern and use ``try_cast``), and never trim or fold keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, or a bare
# fraction.  Exponents, 'NaN' and 'Infinity' are not decimal numbers.  Patterns
# end in \z (end of input): Java's $ would also match before a final newline.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# A whole rating written as digits, optionally followed by a decimal point and zeros.
WHOLE_RATING_PATTERN = r"^[0-9]+(\.0*)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_label(text: Column | str) -> Column:
    """The rating text, with surrounding blanks removed, as a double when it is a
    decimal number; null otherwise (``' 8'`` and ``'8.0'`` give 8.0, ``'N/A'`` and
    ``''`` give null)."""
    t = F.trim(_col(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def whole_rating(text: Column | str, low: int = 0, high: int = 10) -> Column:
    """The rating text, with surrounding blanks removed, as an int when it is a
    whole number written as digits (``'7'``, ``'7.0'``) between ``low`` and
    ``high``; null otherwise."""
    t = F.trim(_col(text))
    value = t.try_cast("double")
    return F.when(t.rlike(WHOLE_RATING_PATTERN) & value.between(low, high), value.try_cast("int"))


def seeded_bucket(seed: int | str, *keys: Column | str, buckets: int = 10000) -> Column:
    """Bucket in ``[0, buckets)`` from the MD5 digest of ``'<seed>:<key1>:<key2>...'``:
    the first eight hexadecimal digits read as an unsigned integer, modulo
    ``buckets``.  Depends only on the values, never on partitioning or order."""
    text = F.concat_ws(":", F.lit(str(seed)), *[_col(k) for k in keys])
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("long") % F.lit(buckets)).cast("int")


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two numeric arrays in double precision; null when either
    array is null."""
    products = F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def round_half_away(c: Column | str) -> Column:
    """Round to a whole number with exact halves away from zero (2.5 -> 3,
    -2.5 -> -3), without clamping."""
    return F.round(_col(c), 0)


def isbn_normal_form(isbn: Column | str) -> Column:
    """ISBN with blanks and hyphens removed and a lower-case ``x`` upper-cased."""
    return F.translate(F.regexp_replace(_col(isbn), r"[ \-]", ""), "x", "X")


def display_line(title: Column | str, isbn: Column | str, rank: Column | str | None = None) -> Column:
    """``'<rank>. <title> (ISBN: <isbn>)'``, or ``'<title> (ISBN: <isbn>)'`` without
    a rank.  A null title is written as ``None``; titles are inserted unchanged."""
    body = F.concat(F.coalesce(_col(title), F.lit("None")), F.lit(" (ISBN: "), _col(isbn), F.lit(")"))
    if rank is None:
        return body
    return F.concat(_col(rank).cast("string"), F.lit(". "), body)


def utc_date(time: Column | str) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(time)) / 86400).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """The start of a timestamp's UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(time)) / 3600) * 3600)
