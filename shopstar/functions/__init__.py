"""Scalar column functions shared by the loaders, the warehouse and reports.

All are compositions of Spark built-ins, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

from shopstar.schema import PRICE, TOTAL

# Text accepted as a decimal number: optional sign, digits, optional point and
# further digits, surrounded by optional white space.
NUMBER_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"


def date_key(ts: Column) -> Column:
    """The calendar date of a wall-clock timestamp, time of day dropped."""
    return ts.cast("date")


def date_parts(d: Column) -> list[Column]:
    """Day of month, month and year of a date, as ints."""
    return [F.dayofmonth(d).alias("day"), F.month(d).alias("month"), F.year(d).alias("year")]


def month_start(d: Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(d.cast("date"), "month")


def line_amount(quantity: Column, price: Column) -> Column:
    """Exact quantity times unit price, decimal(21,2); null if either is null."""
    return quantity.cast("int") * price.cast(PRICE)


def fits(value: Column, dtype: T.DecimalType) -> Column:
    """True when a non-null value can be stored in the decimal type."""
    return value.try_cast(dtype).isNotNull()


def overflows(value: Column, dtype: T.DecimalType = TOTAL) -> Column:
    """True for a non-null value too large for the decimal type."""
    return value.isNotNull() & value.try_cast(dtype).isNull()


def text_key(c: Column) -> Column:
    """Text compared without case or outer white space."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def assignment_cast(text: Column, dtype: T.DecimalType = PRICE) -> Column:
    """Text to a stored decimal as an insert coerces it.

    Rounds half away from zero to the type's scale; null when the text is no
    plain decimal number or the rounded value does not fit.
    """
    return F.when(text.rlike(NUMBER_PATTERN), F.trim(text).try_cast(dtype))


def id_to_string(c: Column) -> Column:
    return c.cast("string")


def customer_labels(customer_id: Column) -> list[Column]:
    """Templated name and email for customers supplied without them."""
    return [F.concat(F.lit("Customer_"), customer_id).alias("name"),
            F.concat(F.lit("customer"), customer_id, F.lit("@example.com")).alias("email")]


def days_before(as_of: Column, n: Column) -> Column:
    """``as_of`` minus ``n`` whole days, keeping a timestamp's time of day."""
    return as_of - F.make_dt_interval(n)


def trailing_trim_to(c: Column, limit: int) -> Column:
    """Cut surplus trailing spaces beyond ``limit`` characters, as a typed write does.

    Text that is too long without them stays whole; refusing it is the caller's part.
    """
    return F.when((F.length(c) > limit) & ~too_long(c, limit), F.substring(c, 1, limit)).otherwise(c)


def too_long(c: Column, limit: int) -> Column:
    """True when text exceeds its limit after trailing spaces are removed."""
    return c.isNotNull() & (F.length(F.regexp_replace(c, " +$", "")) > limit)


