"""Row-level credit expressions, all built-in Spark Column expressions.

They stay inside whole-stage code generation and never fail a job: a
denominator of zero gives NULL instead of an ANSI division error, and a status
code that is not a lateness band gives NULL instead of a cast error.  A NULL
input gives NULL unless a function says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Monthly bureau status codes that mean the month was paid late; the digit is
# the lateness band: 1-30, 31-60, 61-90, 91-120 and over 120 days.
LATE_STATUSES = ("1", "2", "3", "4", "5")
# Bands of 61 days or more.
SEVERE_STATUSES = ("3", "4", "5")
# DAYS_EMPLOYED value that marks an applicant who is not employed.
NOT_EMPLOYED_DAYS = 365243
DAYS_PER_YEAR = 365


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_late_status(status: str | Column) -> Column:
    """True when a monthly status is exactly one of the late codes (case and blanks count)."""
    return _col(status).isin(*LATE_STATUSES)


def is_severe_status(status: str | Column) -> Column:
    return _col(status).isin(*SEVERE_STATUSES)


def delinquency_band(status: str | Column) -> Column:
    """The lateness band 1-5 of a late status, else NULL (never a cast error)."""
    s = _col(status)
    return F.when(is_late_status(s), s.try_cast("int"))


def payment_delay_days(entry_day: str | Column = "DAYS_ENTRY_PAYMENT",
                       due_day: str | Column = "DAYS_INSTALMENT") -> Column:
    """Days between due date and payment: positive is late, negative early."""
    return _col(entry_day) - _col(due_day)


def payment_shortfall(due: str | Column = "AMT_INSTALMENT",
                      paid: str | Column = "AMT_PAYMENT") -> Column:
    """Amount left unpaid; negative means overpaid."""
    return _col(due) - _col(paid)


def guarded_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator when the denominator is greater than 0, else NULL."""
    den = _col(denominator)
    return F.when(den > 0, _col(numerator) / den)


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator; NULL when the denominator is 0 or an operand is NULL."""
    return F.try_divide(_col(numerator), _col(denominator))


def strict_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator that fails the job on a zero denominator (ANSI mode)."""
    return _col(numerator) / _col(denominator)


def credit_utilization(balance: str | Column = "AMT_BALANCE",
                       limit: str | Column = "AMT_CREDIT_LIMIT_ACTUAL") -> Column:
    """Balance as a share of a positive credit limit; not clamped."""
    return guarded_ratio(balance, limit)


def years_from_days(days: str | Column) -> Column:
    """|days / 365|, fractional."""
    return F.abs(_col(days) / F.lit(DAYS_PER_YEAR))


def is_not_employed(days_employed: str | Column = "DAYS_EMPLOYED") -> Column:
    """1 when DAYS_EMPLOYED is the not-employed marker, else 0 (NULL gives 0)."""
    return F.when(_col(days_employed) == NOT_EMPLOYED_DAYS, 1).otherwise(0)
