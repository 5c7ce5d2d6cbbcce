"""Accident date parsing from separate year, month and day columns."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit

from kerbstone.functions.numbers import parse_digits

BASE_YEAR = 2000


def accident_year() -> Column:
    """Return the accident year (2000 to 2099), or null if it cannot be parsed."""
    return (parse_digits("an", 2) + BASE_YEAR).cast("int")


def accident_date() -> Column:
    """Return the accident date, or null if a component cannot be parsed or the date is invalid."""
    dash = lit("-")
    text = concat(
        accident_year(), dash, parse_digits("mois", 2), dash, parse_digits("jour", 2)
    )
    return text.try_cast("date")
