"""Mix sources to target weights by capped water-filling, using only DataFrame operations.

Sizes are word counts. A null text has size 0, and a null ``source`` is treated as its own source.
Sources with no words or zero weight contribute nothing. Rows with the same ``doc_id`` and ``text``
all count towards their source and get the same repeat count. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from wagewheel.llm.tables import materialize, unnest_columns, nest_columns
from wagewheel.llm.words import word_count
from wagewheel.operators.grouping import summarize
from wagewheel.operators.joins import lookup_join
from wagewheel.operators.ordering import number_rows

# Sampling keys have 63 bits, and each bucketing pass resolves eight more. The final pass sees only
# one in 16 million keys.
BUCKET_SHIFTS = (55, 47, 39, 0)


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    ``weights`` is either a mapping from source to weight (unlisted sources get zero) or a sequence
    assigned cyclically to the sources in code point order, nulls last. The mix targets ``scale``
    times the corpus word count, with each source capped at ``max_epochs`` times its own size.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.scale, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many times each row appears in the mix.

    Returns ``doc_id``, ``source``, ``size``, the source's ``source_size`` and ``target``, and
    ``repeats``. Each source's total size after repetition is within half a document of its target.
    Other columns of ``docs`` are ignored.
    """
    doc_sizes = _compute_doc_sizes(docs, config)
    plan = _with_repeats(doc_sizes, _compute_quotas(doc_sizes, config))
    return plan.select(
        "doc_id", "origin.source", "size", "source_size", "target", "repeats"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row as many times as ``plan_mix`` specifies, preserving all columns."""
    quotas = _compute_quotas(_compute_doc_sizes(docs, config), config)
    plan = _with_repeats(
        nest_columns(docs, origin=struct("source"), draw=_sampling_key(config)), quotas
    )
    return unnest_columns(plan.selectExpr("row", "explode(array_repeat(0, repeats))"))


def allocate_targets(sources: DataFrame, scale: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` column based on each source's ``source_size`` and ``weight``.

    Each source is allocated its weight times a common water level. Each iteration caps the sources
    that reach their limit and raises the level for the rest, until no more sources are capped.
    """
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_epochs)
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * level
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum(size),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * level))
        level = max(level, (scale * total_words - capped_words) / uncapped_weight)
        prev_num_capped = num_capped


def _sampling_key(config: MixConfig) -> Column:
    return shiftrightunsigned(xxhash64(lit(config.seed), "doc_id", "text"), 1)


def _compute_doc_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each document's word count and sampling key.

    The source is wrapped in the ``origin`` struct to make it a null-safe join key.
    """
    columns = {
        "origin": struct("source"),
        "size": word_count("text"),
        "draw": _sampling_key(config),
    }
    return materialize(
        docs.select("doc_id", *(column.alias(name) for name, column in columns.items()))
    )


def _assign_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    source = col("origin.source")
    if isinstance(weights, Mapping):
        weight_cases = (
            when(source.eqNullSafe(name), float(w)) for name, w in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    weight_array = lit([float(weight) for weight in weights])
    ranked = number_rows(sources, [source.asc_nulls_last()], "place")
    return ranked.withColumn(
        "weight", weight_array[(col("place") - 1) % len(weights)]
    ).drop("place")


def _compute_quotas(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's full ``epochs`` and the cutoff (``last_draw``) of its partial epoch."""
    sources = materialize(summarize(doc_sizes, ["origin"], "sum(size) AS source_size"))
    quotas = allocate_targets(
        _assign_weights(sources, config.weights), config.scale, config.max_epochs
    )
    quotas = quotas.selectExpr(
        "*", "CAST(target / greatest(source_size, 1) AS int) AS epochs"
    )
    remainders = quotas.selectExpr("origin", "target - epochs * source_size AS wanted")
    return materialize(
        lookup_join(quotas, _find_sampling_cutoffs(doc_sizes, remainders), "origin")
    )


def _find_sampling_cutoffs(doc_sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find the sampling key at which each source's cumulative size is closest to ``wanted``.

    Each pass sums sizes per key-range bucket, finds the bucket containing the cutoff and subdivides
    it. No task sorts more than a few hundred totals, regardless of source size.
    """
    candidates = lookup_join(doc_sizes, materialize(remainders), "origin").select(
        "origin", "draw", "size", "wanted"
    )
    for shift in BUCKET_SHIFTS:
        bucketed_candidates = candidates.withColumn("slice", shiftright("draw", shift))
        cutoff_buckets = (
            summarize(
                bucketed_candidates, ["origin", "wanted", "slice"], "sum(size) AS words"
            )
            .selectExpr(
                "*", "sum(words) OVER (PARTITION BY origin ORDER BY slice) AS through"
            )
            .filter("through - words < wanted AND wanted <= through")
            .selectExpr(
                "origin", "slice", "words", "wanted - (through - words) AS wanted"
            )
        )
        if shift:
            bucketed_docs = doc_sizes.withColumn("slice", shiftright("draw", shift))
            candidates = lookup_join(
                bucketed_docs,
                materialize(cutoff_buckets.drop("words")),
                "origin",
                "slice",
                how="inner",
            )
    return cutoff_buckets.selectExpr(
        "origin", "IF(words <= 2 * wanted, slice, slice - 1) AS last_draw"
    )


def _with_repeats(df: DataFrame, quotas: DataFrame) -> DataFrame:
    repeats_expr = "epochs + if(draw <= last_draw, 1, 0) AS repeats"
    return lookup_join(df, quotas, "origin").selectExpr("*", repeats_expr)
