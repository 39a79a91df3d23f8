"""Report formatting: aligned share lines with exact one-decimal percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_tenths(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole in tenths of a percent, rounded half to even.

    Integer arithmetic keeps it exact: 1 of 16 is 6.25%, a true tie, and gives
    62 tenths (6.2%), while 7 of 2000 gives 4 tenths (0.4%).  The quotient of
    an exact multiple is exact in a double below 2**53.
    """
    num = _col(part).cast("long") * F.lit(1000)
    den = _col(whole).cast("long")
    r = F.pmod(num, den)
    q = ((num - r) / den).cast("long")
    r2 = r * 2
    return (
        F.when(r2 > den, q + 1)
        .when((r2 == den) & (F.pmod(q, F.lit(2)) == 1), q + 1)
        .otherwise(q)
    )


def percent_text(part: str | Column, whole: str | Column) -> Column:
    """Percentage with exactly one decimal and a '%' sign, such as '49.2%'."""
    t = percent_tenths(part, whole)
    return F.format_string("%d.%d%%", (t / 10).cast("long"), F.pmod(t, F.lit(10)))


def share_line(name: str | Column, width: str | Column, count: str | Column, total: str | Column) -> Column:
    """' <name padded to width> <count in 5> (<percent in 5>)'.

    `rpad` truncates longer values, so callers pass the longest name's length;
    `format_string` right-aligns without truncating wider numbers.
    """
    return F.concat(
        F.lit(" "),
        F.rpad(_col(name), _col(width).cast("int"), " "),
        F.lit(" "),
        F.format_string("%5d", _col(count).cast("long")),
        F.lit(" ("),
        F.format_string("%5s", percent_text(count, total)),
        F.lit(")"),
    )
