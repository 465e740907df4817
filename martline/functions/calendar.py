"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """Integer yyyymmdd of a date."""
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def iso_day_of_week(d: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(d) + 1


def calendar_columns(d: Column) -> dict[str, Column]:
    """The attributes of one calendar day, in calendar table order.

    ``year`` is the calendar year while ``week`` is the ISO week, so the last
    days of December can fall in week 1.
    """
    quarter = F.quarter(d)
    dow = iso_day_of_week(d)
    return {
        "date_key": date_key(d).cast("int"),
        "full_date": d,
        "year": F.year(d),
        "quarter": quarter,
        "quarter_name": F.concat(F.lit("Q"), quarter.cast("string")),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "month_short": F.date_format(d, "MMM"),
        "week": F.weekofyear(d),
        "day_of_month": F.dayofmonth(d),
        "day_of_week": dow,
        "day_name": F.date_format(d, "EEEE"),
        "is_weekend": F.when(dow >= 6, 1).otherwise(0),
    }


def delivery_days(order_date: Column, ship_date: Column) -> Column:
    """Days from order to shipment, floored at 0."""
    return F.greatest(F.datediff(ship_date, order_date), F.lit(0))
