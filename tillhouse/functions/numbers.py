"""Numeric parsing and monetary arithmetic.

Prices and amounts remain decimals in all tables and aggregations, so totals are exact and independent of
partitioning. `cast_decimals_to_double` converts them once, when a result is returned to the caller.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

NUMBER_TYPE = "DECIMAL(27, 18)"
AMOUNT_TYPE = "DECIMAL(23, 2)"

# Plain decimal notation only. Exponents, thousands separators and literals such as NaN are invalid.
_NUMBER_PATTERN = r"\A *[+-]?[0-9]{1,9}(?:\.[0-9]{1,18})? *\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]{1,9}\z"


def is_number(text: Column) -> Column:
    return text.rlike(_NUMBER_PATTERN)


def number(text: Column) -> Column:
    """Parse `text` as an exact decimal. Return null for invalid input."""
    return F.when(is_number(text), text.try_cast(NUMBER_TYPE))


def whole_number(text: Column) -> Column:
    """Parse `text` as an integer, rounding half away from zero ('5.0' -> 5, '2.5' -> 3). Return null if invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int")).otherwise(
        F.round(number(text)).cast("int")
    )


def line_amount(quantity: Column, price: Column) -> Column:
    """Multiply quantity by price, rounding half away from zero to cents."""
    return F.round(quantity * price, 2).cast(AMOUNT_TYPE)


def total(column: Column | str) -> Column:
    """Sum `column`, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null where the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def divide_and_round(numerator: Column, count: Column) -> Column:
    """Divide exactly by an integer count, rounding half away from zero to two decimals. Return null for a count of 0.

    Spark's decimal division keeps only six decimal places, which would double-round 0.0049999 to 0.005 and then
    to 0.01, so the remainder is subtracted before dividing.
    """
    divisor = F.when(count > 0, count.cast("decimal(19, 0)") * 2)
    dividend = F.abs(numerator.cast("decimal(32, 2)")) * 200 + count
    hundredths = (dividend - dividend % divisor) / divisor
    return F.when(numerator < 0, -hundredths).otherwise(hundredths) / 100


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column in `df` to double."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
