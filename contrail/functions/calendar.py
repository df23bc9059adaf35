"""Calendar attributes of the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(date: Column) -> Column:
    """The yyyyMMdd integer key of a date."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")


def calendar_columns(date: Column) -> list[Column]:
    """The dim_date columns computed from a date, in table order."""
    return [
        date_key(date).alias("date_key"),
        date.alias("full_date"),
        F.dayofmonth(date).alias("day"),
        F.month(date).alias("month"),
        F.quarter(date).alias("quarter"),
        F.year(date).alias("year"),
        F.date_format(date, "MMMM").alias("month_name"),
        F.date_format(date, "EEEE").alias("day_name"),
    ]
