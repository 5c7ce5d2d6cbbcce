"""Encode string features as integers, by ordinal encoding or numeric parsing."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    from_json,
    lit,
    try_element_at,
)

from kerbstone.functions.cells import to_category
from kerbstone.functions.numbers import coerce_numeric, truncate_to_int
from kerbstone.functions.sql_text import quoted
from kerbstone.operators.columns import transform_columns, melt
from kerbstone.operators.joins import find_hot_keys, lookup_join
from kerbstone.operators.ranking import row_number_in_group
from kerbstone.runtime import truncate_lineage

# Per-entry overhead, added to each category's byte length when estimating a dictionary's size.
ENTRY_BYTES = 64

# A feature's dictionary is inlined as a literal map up to INLINE_BYTES (about 60 short strings)
# and broadcast up to BROADCAST_BYTES. Larger dictionaries use a shuffle join.
INLINE_BYTES = 4 * 1024
BROADCAST_BYTES = 32 * 1024 * 1024


def count_categories(
    rows: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count ``n`` per ``feature``, ``category`` and ``by`` group, in one scan."""
    melted_df = melt(rows, features, by, name="feature", value="category")
    categories_df = melted_df.withColumn("category", to_category(col("category")))
    return categories_df.groupBy("feature", "category", *by).agg(expr("count(*) AS n"))


def build_dictionary(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's categories with ``n_people`` and ``code`` (zero-based lexical rank)."""
    ranked_df = row_number_in_group(
        count_categories(rows, features), ["feature"], ["category"], "rank"
    )
    return ranked_df.selectExpr(
        "feature", "category", "rank - 1 AS code", "n AS n_people"
    )


class CategoryCodes:
    """Ordinal encoder backed by a saved or checkpointed dictionary.

    Unseen categories get the feature's next unused code, ``sizes[feature]``.
    """

    def __init__(self, dictionary: DataFrame, features: Sequence[str]):
        self.dictionary = dictionary
        self.features = tuple(features)
        self.sizes = dict.fromkeys(self.features, 0)
        self._bytes = dict.fromkeys(self.features, 0)
        size_in_bytes = expr(f"sum(octet_length(category) + {ENTRY_BYTES})")
        sizes_df = dictionary.groupBy("feature").agg(count("*"), size_in_bytes)
        for feature, n_categories, n_bytes in sizes_df.collect():
            self.sizes[feature], self._bytes[feature] = n_categories, n_bytes
        self._inline = self._collect_small_features()

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str]) -> CategoryCodes:
        return cls(truncate_lineage(build_dictionary(rows, features)), features)

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace each feature column with its codes, leaving other columns unchanged."""
        lookup_tables = [
            {"codes": codes, "unseen": self.sizes[name]}
            for name, codes in self._inline.items()
        ]
        lookup_literal = from_json(
            lit(json.dumps(lookup_tables)),
            "ARRAY<STRUCT<codes: MAP<STRING, BIGINT>, unseen: BIGINT>>",
        )

        def encode_inline(value: Column, position: Column) -> Column:
            lookup = lookup_literal[position]
            return coalesce(
                try_element_at(lookup["codes"], to_category(value)), lookup["unseen"]
            )

        encoded_df = rows
        for feature in self.features:
            if feature not in self._inline:
                encoded_df = self._join_codes(encoded_df, feature, source=rows)
        return transform_columns(encoded_df, list(self._inline), encode_inline)

    def count_unseen(self) -> Column:
        """Count the features of an encoded row whose category is not in the dictionary."""
        unseen_flags = [
            f"int({quoted(name)} = {self.sizes[name]})" for name in self.features
        ]
        return expr(" + ".join(unseen_flags))

    def _collect_small_features(self) -> dict[str, dict[str, int]]:
        inline_codes = {
            feature: {}
            for feature in self.features
            if self._bytes[feature] <= INLINE_BYTES
        }
        entries = self.dictionary.filter(
            col("feature").isin(list(inline_codes))
        ).collect()
        # Spark map lookups are linear scans, so put the most frequent categories first.
        for entry in sorted(entries, key=lambda entry: -entry.n_people):
            inline_codes[entry.feature][entry.category] = entry.code
        return inline_codes

    def _join_codes(
        self, rows: DataFrame, feature: str, source: DataFrame
    ) -> DataFrame:
        lookup_df = self.dictionary.filter(col("feature") == feature)
        lookup_df = lookup_df.selectExpr(
            f"category AS {quoted(feature)}", "code AS _code"
        )
        category, hot = to_category(col(feature)), None
        if self._bytes[feature] <= BROADCAST_BYTES:
            lookup_df = broadcast(lookup_df)
        else:
            lookup_df = lookup_df.hint("merge")
            hot = find_hot_keys(source.withColumn(feature, category), [feature])
        joined_df = lookup_join(
            rows.withColumn(feature, category), lookup_df, [feature], "left", hot=hot
        )
        code = expr(f"coalesce(_code, {self.sizes[feature]})")
        return joined_df.withColumn(feature, code).drop("_code")


def coerce_to_integers(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse values as numbers and truncate toward zero. Missing or unparseable values become 0."""
    return transform_columns(rows, columns, coerce_numeric, truncate_to_int)


class NumberCodes:
    """Encoder using ``coerce_to_integers``. Preserves numeric order but loses non-numeric values."""

    def __init__(self, features: Sequence[str]):
        self.features = tuple(features)

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str]) -> NumberCodes:
        """Create the encoder. It needs no fitting, so ``rows`` is unused."""
        return cls(features)

    def encode(self, rows: DataFrame) -> DataFrame:
        return coerce_to_integers(rows, self.features)


ENCODINGS = {"rank": CategoryCodes, "number": NumberCodes}
