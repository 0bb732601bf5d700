"""Scalar column helpers: exact rounding, ISO parsing, defaults and tiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den, digits: int, scale: int = 1) -> Column:
    """``num * scale / den`` rounded half-up to ``digits`` decimals, as double.

    Both are whole numbers, and the quotient is rounded once, in integer
    arithmetic, so that neither doubles nor a decimal's limited scale can push a
    value over a tie.  Null when ``den`` is 0 or null.
    """
    n = _col(num).cast("decimal(20,0)") * F.lit(2 * scale * 10 ** digits).cast("decimal(12,0)")
    d = _col(den).cast("decimal(20,0)")
    units = F.call_function("div", F.abs(n) + F.abs(d), F.when(d != 0, 2 * F.abs(d)))
    return units * F.signum(n.cast("double")) * F.signum(d.cast("double")) / F.lit(float(10 ** digits))


def pct(num, den, digits: int = 1) -> Column:
    """Percentage ``num*100/den`` rounded half-up to ``digits`` decimals."""
    return ratio(num, den, digits, scale=100)


def round_half_up(x, digits: int) -> Column:
    """Round a double half-up at its shortest decimal representation."""
    return F.round(_col(x).cast("double"), digits)


def iso_date(c) -> Column:
    """``YYYY-MM-DD`` text to a date; empty or impossible dates become null."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def iso_local_timestamp(c) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` zone-less text read as a UTC instant; bad text gives null.

    The zone is spelled out in the parsed text, so the result does not depend
    on the session time zone.
    """
    return F.try_to_timestamp(F.concat(_col(c), F.lit("Z")),
                              F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), _col(ts)))


def iso_day_of(c) -> Column:
    """Date of an ISO date or date-time text (``YYYY-MM-DD`` prefix), null when invalid."""
    text = _col(c)
    return F.coalesce(iso_date(text), utc_date(iso_local_timestamp(text)))


def non_blank(c) -> Column:
    """True for text that is neither null nor empty."""
    return _col(c).isNotNull() & (_col(c) != F.lit(""))


def first_given(*cols) -> Column:
    """First value that is neither null nor zero (numbers) nor '' (text), else null."""
    cleaned = []
    for c in cols:
        c = _col(c)
        cleaned.append(F.when(c.cast("string").isin("0", ""), F.lit(None)).otherwise(c))
    return F.coalesce(*cleaned)


def customer_budget(budget_max="budget_max", budget="budget") -> Column:
    """Budget for recommendations: budget_max, else budget (null or 0 skipped), else 0."""
    return F.coalesce(first_given(budget_max, budget), F.lit(0)).cast("bigint")


def tier(c, cuts: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """Label by the first cut the value reaches: ``[(80, 'high'), (60, 'mid')]``, else ``otherwise``.

    Null values get a null label.
    """
    c = _col(c)
    expr = None
    for cut, label in cuts:
        expr = (F.when(c >= F.lit(cut), F.lit(label)) if expr is None
                else expr.when(c >= F.lit(cut), F.lit(label)))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(otherwise)))


def text_before(c, sep: str, missing: str) -> Column:
    """Text before the first ``sep`` (the whole text when absent); ``missing`` for null or ''."""
    c = _col(c)
    return F.when(non_blank(c), F.substring_index(c, sep, 1)).otherwise(F.lit(missing))


def maker_of(vehicle_name) -> Column:
    """Maker = vehicle name before its first space; '' when there is no space or no name."""
    c = _col(vehicle_name)
    return F.when(F.instr(c, " ") > 0, F.substring_index(c, " ", 1)).otherwise(F.lit(""))


def month_start(c) -> Column:
    """First day of the date's calendar month, as a date."""
    return F.trunc(_col(c), "month")
