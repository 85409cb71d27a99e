"""Column expressions for parsing and feature engineering.

Every function returns a ``Column`` built from built-in Spark SQL functions, so the work
stays inside whole-stage code generation. Division is guarded, so ANSI mode never raises.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom import presets

# White space as Python's str.strip sees it, including the non-breaking space.
WHITESPACE = (" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004"
              "\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
_MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines, NBSP).

    ``btrim`` over a character set: a plain scan from both ends, much cheaper per row than
    a regular expression."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so that ``NaN > 0`` can never be true."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def to_double(c: str | Column) -> Column:
    """Decimal text to double; anything else (``12d``, hexadecimal, ``NaN``) gives null."""
    decimal = col_of(c).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(decimal, col_of(c).try_cast(T.DoubleType()))


def parse_percent(c: str | Column, data_type: T.DataType | None = None) -> Column:
    """``' 13.56%'`` to 13.56: strip, remove ``%``, read as a double; no rescaling.

    A column that is already numeric is passed through (NaN becomes null).
    """
    if data_type is not None and isinstance(data_type, T.NumericType):
        return nan_to_null(col_of(c).cast(T.DoubleType()))
    return to_double(strip(F.replace(strip(c), F.lit("%"), F.lit(""))))


def normalize_term(c: str | Column) -> Column:
    """``' 36 months'`` to ``'36'``: strip, then remove the text ``' months'``."""
    return F.replace(strip(col_of(c).cast(T.StringType())), F.lit(" months"), F.lit(""))


def emp_length_years(c: str | Column, data_type: T.DataType | None = None) -> Column:
    """Employment length in years: ``'< 1 year'`` is 0, otherwise the digits (``'10+ years'`` is 10)."""
    if data_type is not None and isinstance(data_type, T.NumericType):
        return nan_to_null(col_of(c).cast(T.DoubleType()))
    c = col_of(c)
    digits = F.regexp_extract(c, r"(\d+)", 1)
    return (F.when(c == "< 1 year", F.lit(0.0))
            .when(digits != "", digits.cast(T.DoubleType())))


def ratio(num: str | Column, den: str | Column, fallback: float | None = None) -> Column:
    """``num / den`` when ``den > 0``; otherwise null (training) or ``fallback`` (serving)."""
    num, den = col_of(num), col_of(den)
    value = F.when(den > 0, F.try_divide(num, den))
    if fallback is not None:
        value = F.coalesce(value, F.lit(float(fallback)))
    return value


def loan_to_income(loan_amnt="loan_amnt", annual_inc="annual_inc", fallback=None) -> Column:
    return ratio(loan_amnt, annual_inc, fallback)


def payment_to_income(installment="installment", annual_inc="annual_inc", fallback=None) -> Column:
    return ratio(col_of(installment) * 12, annual_inc, fallback)


def credit_breadth(open_acc="open_acc", total_acc="total_acc", fallback=None) -> Column:
    return ratio(open_acc, total_acc, fallback)


def credit_utilization(revol_util: str | Column = "revol_util") -> Column:
    """Utilisation clipped to [0, 100] then as a fraction; null stays null."""
    c = col_of(revol_util)
    clipped = F.when(c < 0, F.lit(0.0)).when(c > 100, F.lit(100.0)).otherwise(c)
    return clipped / 100.0


def has_derog(pub_rec="pub_rec", delinq_2yrs="delinq_2yrs") -> Column:
    """1 if any public record or recent delinquency; a null operand counts as not > 0."""
    flag = (col_of(pub_rec) > 0) | (col_of(delinq_2yrs) > 0)
    return F.when(flag, F.lit(1)).otherwise(F.lit(0))


def month_year_date(c: str | Column) -> Column:
    """``'Aug-1987'`` (any case) to 1987-08-01; any other text gives null."""
    c = col_of(c)
    month = F.array_position(F.array(*[F.lit(m) for m in _MONTHS]), F.lower(F.substring(c, 1, 3)))
    ok = c.rlike(r"^[A-Za-z]{3}-[0-9]{4}$") & (month > 0)
    return F.when(ok, F.make_date(F.substring(c, 5, 4).cast("int"), month.cast("int"), F.lit(1)))


def years_between(start: Column, as_of: _dt.date) -> Column:
    """Whole days from ``start`` to ``as_of``, divided by 365.25."""
    return F.datediff(F.lit(as_of), start) / 365.25


def credit_age_years(c: str | Column = "earliest_cr_line", as_of: _dt.date = presets.AS_OF) -> Column:
    """Training-time credit age: only ``Mmm-yyyy`` parses; anything else is null."""
    return years_between(month_year_date(c), as_of)


def serving_credit_age_years(c: str | Column = "earliest_cr_line",
                             as_of: _dt.date = presets.AS_OF,
                             fallback: float = presets.SERVING_CREDIT_AGE_FALLBACK) -> Column:
    """Scoring-time credit age: ISO date, else ``Mmm-yyyy``, else ``MM/dd/yyyy``, else the fallback."""
    c = strip(col_of(c))
    iso = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
    us = F.when(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(c, "MM/dd/yyyy"))
    parsed = F.coalesce(iso, month_year_date(c), us)
    return F.coalesce(years_between(parsed, as_of), F.lit(float(fallback)))


def round_half_up(c: str | Column, digits: int) -> Column:
    """``floor(x * 10^k + 0.5) / 10^k``: the same rounding in Spark and in SQL oracles."""
    scale = float(10 ** digits)
    return F.floor(col_of(c) * scale + 0.5) / scale


def is_missing(c: str | Column, data_type: T.DataType) -> Column:
    """Null, or NaN for floating-point columns."""
    c = col_of(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def band(value: Column, bands) -> Column:
    """Upper-inclusive bands: ``((20, 'low'), (35, 'moderate'), (None, 'high'))``; null stays null."""
    expr = None
    for upper, label in bands:
        cond = value.isNotNull() if upper is None else value <= upper
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
