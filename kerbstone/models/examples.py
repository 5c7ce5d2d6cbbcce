"""Replicate Spark ML's input validation so that validated regression examples can be cached.

Fitting a tree scans the examples three times: to count them, to choose the bins and to bin them.
Each scan validates every value, which costs more than growing the tree. Caching the raw examples
does not avoid that cost, so the validated examples are cached instead.

Spark only reuses a cache for an equivalent plan, so these expressions must match Spark ML's
exactly, including the error messages. If a Spark release changes them, the cache goes unused and
training gives the same result, only more slowly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    exists,
    isnan,
    lit,
    raise_error,
    unwrap_udt,
    when,
)


def validate_examples(examples: DataFrame) -> DataFrame:
    """Select ``label``, ``weight`` and ``features`` with checks that raise on invalid values."""
    for name in ("label", "weight"):
        examples = examples.withColumn(name, col(name).cast("double"))
    label = col("label").cast("double")
    weight = col("weight").cast("double")
    return examples.select(
        _validate_number(label, "Labels", label == -math.inf, "Infinity"),
        _validate_number(weight, "Weights", weight < 0, "Negative or Infinity"),
        _validate_vector(col("features")),
    )


def _validate_number(
    value: Column, name: str, is_below_min: Column, violation: str
) -> Column:
    range_message = concat(lit(f"{name} MUST NOT be {violation}, but got "), value)
    return (
        when(
            value.isNull() | isnan(value),
            raise_error(f"{name} MUST NOT be Null or NaN"),
        )
        .when(is_below_min | (value == math.inf), raise_error(range_message))
        .otherwise(value)
    )


def _validate_vector(vector: Column) -> Column:
    values = unwrap_udt(vector)["values"]
    has_non_finite = exists(
        values, lambda v: isnan(v) | (v == -math.inf) | (v == math.inf)
    )
    message = lit("Vector values MUST NOT be NaN or Infinity, but got ")
    return (
        when(vector.isNull(), raise_error("Vectors MUST NOT be Null"))
        .when(has_non_finite, raise_error(concat(message, vector.cast("string"))))
        .otherwise(vector)
    )
