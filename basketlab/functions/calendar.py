"""Dataset calendar: weeks counted from an origin date, and split boundaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day 1 of the study is 2017-01-01; week 1 starts on it.
DEFAULT_ORIGIN = dt.date(2017, 1, 1)
# Weeks 1..40 train, 41..46 validation, 47 and later test.
TRAIN_LAST_WEEK = 40
VALID_LAST_WEEK = 46
FIRST_WEEK, LAST_WEEK = 1, 53


def dataset_week(date_col: Column | str, origin: dt.date = DEFAULT_ORIGIN) -> Column:
    """``floor(days from origin / 7) + 1``; a null date gives null."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    days = F.datediff(d, F.lit(origin))
    return (F.floor(days / F.lit(7)) + F.lit(1)).cast("int")


def clip_week(week: Column, lo: int = FIRST_WEEK, hi: int = LAST_WEEK) -> Column:
    """Clip into [lo, hi] while keeping null as null."""
    return F.when(week.isNull(), F.lit(None).cast("int")).otherwise(
        F.least(F.greatest(week, F.lit(lo)), F.lit(hi))).cast("int")


def week_split_label(week: Column | str, train_last: int = TRAIN_LAST_WEEK,
                     valid_last: int = VALID_LAST_WEEK) -> Column:
    """'train' up to ``train_last``, 'valid' up to ``valid_last``, else 'test'."""
    w = F.col(week) if isinstance(week, str) else week
    return (F.when(w <= train_last, F.lit("train"))
            .when(w <= valid_last, F.lit("valid"))
            .otherwise(F.lit("test")))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Signed seconds from ``earlier`` to ``later``, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(1e6)


def days_between(later: Column, earlier: Column) -> Column:
    """Fractional days (seconds / 86400)."""
    return seconds_between(later, earlier) / F.lit(86400.0)
