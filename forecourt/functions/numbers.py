"""Validation and parsing of prices and coordinates. Spark sorts NaN above every number, so ``NaN > 0`` is true."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A[+-]?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?\z"


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional sign, fraction and exponent as a double; return null for anything else."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def is_finite(number: Column) -> Column:
    return F.abs(number) < float("inf")


def is_valid_price(price: Column) -> Column:
    """Return true if the price is positive and finite."""
    return (price > 0) & (price < float("inf"))


def nan_to_null(number: Column) -> Column:
    return F.when(~F.isnan(number), number)
