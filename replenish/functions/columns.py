"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from replenish.config import TOLERANCE

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The characters Python's str.strip() treats as white space (str.isspace),
# in code-point order: controls 9-13 and 28-31, space, next line, no-break
# space, ogham space, the en quad to hair space range, line and paragraph
# separators, narrow no-break space, medium mathematical space and the
# ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def trim_ws(c: ColumnOrName) -> Column:
    """Drop leading and trailing white space, Unicode spaces included.

    Spark's one-argument ``trim`` only removes the ASCII space; ERP exports
    also carry tabs and no-break spaces. Trimming a fixed character set is a
    plain scan of the string ends, much cheaper than a regular expression.
    """
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def key(c: ColumnOrName) -> Column:
    """The usual join key of SKUs, suppliers and warehouses: upper(trim(x))."""
    return F.upper(trim_ws(c))


def is_blank(c: ColumnOrName) -> Column:
    """True when the text is null or only white space."""
    col = _col(c)
    return col.isNull() | (trim_ws(col) == F.lit(""))


def round_half_away(c: ColumnOrName, digits: int = 0) -> Column:
    """Round a double half away from zero, as the planning formulas define it.

    A tolerance of 1e-9 absorbs the last-bit error of sums and divisions so a
    value such as 2.4999999999 lands on the same side as the exact 2.5 would.
    The trailing ``+ 0.0`` turns a negative zero into zero.
    """
    scale = float(10**digits)
    x = _col(c).cast("double")
    scaled = F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5 + TOLERANCE))
    return F.signum(x) * scaled / F.lit(scale) + F.lit(0.0)


def round_to_long(c: ColumnOrName) -> Column:
    """Round half away from zero to a whole number, as BIGINT."""
    return round_half_away(c, 0).cast("bigint")


def truncate_to_long(c: ColumnOrName) -> Column:
    """Drop the fractional part (toward zero), as BIGINT."""
    x = _col(c).cast("double")
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("bigint")


def at_most(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``a <= b`` with the planning tolerance; null when either side is null."""
    return _col(a) <= _col(b) + F.lit(TOLERANCE)


def read_number(c: ColumnOrName) -> Column:
    """Parse a landed text as a double. Only plain decimals such as ``12``,
    ``-2.50`` or ``.5`` are numbers; any other text becomes null."""
    text = trim_ws(_col(c))
    plain = text.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$")
    return F.when(plain, text.try_cast("double"))


def leading_iso_date(c: ColumnOrName) -> Column:
    """The local date written at the start of an ISO text (``yyyy-MM-dd...``).

    The text is not converted through a timestamp, so an offset such as
    ``-03:00`` does not move the day. Other formats give null.
    """
    col = _col(c)
    head = F.substring(col, 1, 10)
    return F.when(
        col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), head.try_cast("date")
    )


def utc_date(c: ColumnOrName) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(86400)).cast("int"))


def supplier_id_key(c: ColumnOrName) -> Column:
    """Supplier ids are numeric text that sometimes carries ``.0``: compare
    the text before the first dot."""
    return F.substring_index(_col(c), ".", 1)
