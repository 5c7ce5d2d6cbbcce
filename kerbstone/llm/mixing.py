"""Mix sources to target weights by upsampling or downsampling their documents.

Sizes are summed per source, and each source gets a sampling rate. A document is then emitted
``floor(rate)`` times, and once more with a probability equal to the rate's fractional part. The
random draw is a hash of its doc_id, so reruns are deterministic. Only built-in functions are used.

When a few long documents dominate a source, a single sample can deviate widely from the target. As
in rejective sampling (Fuller, "Some design properties of a rejective sampling procedure", 2009),
such a source is resampled with the next seed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from kerbstone.functions.draws import DOUBLE_BITS
from kerbstone.llm.frames import text_or_empty
from kerbstone.operators.columns import unique_column_name
from kerbstone.operators.joins import find_hot_keys, lookup_join
from kerbstone.runtime import truncate_lineage, materialize

MAX_BROADCAST_BYTES = 32 << 20
PLAN_ROW_BYTES = 112

# Number of candidate seeds per source. All are evaluated in a single pass.
N_SEEDS = 32


def word_count() -> Column:
    """Count the words in the text, using ASCII whitespace as the delimiter."""
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def store_word_counts(docs: DataFrame) -> DataFrame:
    """Materialise each row's ``doc_id``, ``source`` and ``size`` in words as a scratch table."""
    return materialize(
        docs.select("doc_id", "source", word_count().alias("size")), "sizes"
    )


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up each source's weight, falling back to ``default`` for unlisted sources."""
    cases = [
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return coalesce(*cases, lit(float(default)))


def cycling_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""
    rank = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[rank % len(weights)]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    *,
    share: float = 1.0,
    max_repeats: float = 3.0,
    size: Column | None = None,
    seed: int = 42,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compute ``source_size``, ``weight``, ``target``, ``rate`` and ``seed`` per ``source``.

    ``weight`` is evaluated on a table with one row per source. A budget of ``share`` times the
    corpus size is allocated by weight. Each target is capped at ``max_repeats`` times its source's
    size, and the excess is redistributed as long as any source is below its cap. ``size`` gives a
    document's size and is evaluated twice; by default, words are counted once and materialised.

    Each source uses the first seed whose sampled size is within the relative ``tolerance`` of its
    target, or else the seed with the smallest error. This only biases the inclusion probabilities
    of documents that are large relative to the tolerance.

    A null source is treated like any other, and a null size counts as 0. A source with zero size,
    or with a null or non-positive weight, has a target and rate of 0.
    """
    if size is None:
        docs = store_word_counts(docs)
        size = col("size")
    doc_sizes = docs.select("doc_id", "source", size.alias("size"))
    totals = doc_sizes.groupBy("source").agg(
        coalesce(F.sum("size"), lit(0)).alias("source_size")
    )
    sources = truncate_lineage(
        totals.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    )
    size_cap = col("source_size") * float(max_repeats)
    target = least(
        size_cap, col("weight") * _solve_size_per_weight(sources, size_cap, share)
    )
    rate = least(try_divide(target, "source_size"), lit(float(max_repeats)))
    rates = sources.withColumns(
        {"target": target, "rate": when(target > 0, rate).otherwise(0.0)}
    )
    seeds = range(seed * N_SEEDS, (seed + 1) * N_SEEDS)
    return truncate_lineage(_choose_seeds(doc_sizes, rates, seeds, tolerance))


def _solve_size_per_weight(sources: DataFrame, size_cap: Column, share: float) -> float:
    """Increase the size per unit of weight until no further source reaches its ``size_cap``."""
    scale = 0.0
    while True:
        is_capped = size_cap <= col("weight") * scale
        total, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, size_cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (new_scale := (share * total - capped_size) / uncapped_weight) <= scale
        ):
            return scale
        scale = new_scale


def _choose_seeds(
    doc_sizes: DataFrame, rates: DataFrame, seeds: Sequence[int], tolerance: float
) -> DataFrame:
    """Add the ``seed`` that minimises each source's deviation from its target.

    All errors within the tolerance count as equal, and ties are broken by the lowest seed.
    """
    trials = _with_mix_plan(doc_sizes, rates, "terms").withColumn(
        "seed", explode(lit(list(seeds)).cast("array<bigint>"))
    )
    sampled_size = F.sum(col("size") * _n_copies(col("terms.rate"), col("seed")))
    target = col("terms.target")
    error = greatest(F.abs(sampled_size - target), target * tolerance).alias("miss")
    errors = trials.groupBy("source", "terms", "seed").agg(error)
    best = errors.groupBy("source", "terms").agg(
        expr("min(struct(miss, seed)).seed AS seed")
    )
    return best.select("source", "terms.*", "seed")


def _n_copies(rate: Column, seed: Column) -> Column:
    """Return ``floor(rate)``, plus one with a probability equal to the fractional part."""
    bits = shiftrightunsigned(xxhash64(lit("mix"), seed, "doc_id"), 64 - DOUBLE_BITS)
    return floor(rate) + (bits / 2.0**DOUBLE_BITS < rate - floor(rate)).cast("long")


def _with_mix_plan(docs: DataFrame, plan: DataFrame, name: str) -> DataFrame:
    """Left join ``plan`` on source, adding its other columns as the struct ``name``."""
    lookup = plan.select("source", struct(*plan.drop("source").columns).alias(name))
    key_bytes = coalesce(octet_length(col("source").cast("string")), lit(0))
    if (
        plan.agg(F.sum(key_bytes + PLAN_ROW_BYTES)).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES:
        lookup, hot_keys = broadcast(lookup), None
    else:
        hot_keys = find_hot_keys(docs, ["source"])
    return lookup_join(
        docs,
        lookup,
        ["source"],
        "left",
        hot=hot_keys,
        spread_by=["doc_id"],
        nullable=["source"],
    )


def emit_copies(docs: DataFrame, plan: DataFrame, name: str) -> DataFrame:
    """Emit one row per copy, with a struct ``name`` of the plan's columns, ``copies`` and ``copy``.

    ``copy`` ranges from 1 to ``copies``. A document excluded from the mix has one row in which both
    are 0. Rows with the same doc_id and source share a random draw, and sources missing from
    ``plan`` are excluded from the mix.
    """
    joined = _with_mix_plan(docs, plan, name)
    plan_col = col(name)
    n_copies = coalesce(_n_copies(plan_col["rate"], plan_col["seed"]), lit(0))
    copy_col = unique_column_name(joined, "copy")
    copies = joined.withColumn(
        copy_col, explode(sequence(least(n_copies, lit(1)), n_copies))
    )
    fields = [
        plan_col[field].alias(field) for field in joined.schema[name].dataType.names
    ]
    mix_struct = struct(*fields, n_copies.alias("copies"), col(copy_col).alias("copy"))
    return copies.withColumn(name, mix_struct).drop(copy_col)


def mix_sources(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Resample ``docs`` according to ``plan``, preserving doc_id and all other columns.

    Any column names are supported. Null, empty and very long texts are sampled at their source's
    rate like any other. Within a source, duplicate rows share a random draw, as do rows with a null
    doc_id. Empty input produces empty output.
    """
    name = unique_column_name(docs, "mix")
    return emit_copies(docs, plan, name).filter(f"{name}.copy > 0").drop(name)
