"""Sequential indexes for time periods, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import hour, minute, month, unix_date, year


def month_number(date: Column) -> Column:
    return year(date) * 12 + month(date)


def day_number(timestamp: Column) -> Column:
    return unix_date(timestamp.cast("date")).cast("bigint")


def hour_number(timestamp: Column) -> Column:
    return day_number(timestamp) * 24 + hour(timestamp)


def minute_number(timestamp: Column) -> Column:
    return hour_number(timestamp) * 60 + minute(timestamp)
