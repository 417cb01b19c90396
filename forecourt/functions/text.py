"""Normalization of free-text fields in station records."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def postcode(address: Column) -> Column:
    """Extract the trailing digits of an address as a string; return null if there are none."""
    digits = F.regexp_extract(F.rtrim(address), r"(?<!\d)(\d++)\z", 1)
    return F.when(digits != "", digits)


def normalize_brand(brand: Column) -> Column:
    return F.lower(F.trim(brand))


def tidy_address(address: Column) -> Column:
    return F.regexp_replace(F.lower(F.trim(address)), " +", " ")


def bare_code(code: Column) -> Column:
    """Strip surrounding spaces and leading zeros from a station code, since spreadsheets may add or drop them."""
    return F.regexp_replace(F.trim(code), r"\A0+", "")
