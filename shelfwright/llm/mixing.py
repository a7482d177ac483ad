"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source gets a target word count and is copied in full as many times as fit within it. The remainder is
sampled without replacement: every document has an inclusion probability and is ranked by the odds of a
uniform random number divided by the odds of that probability. The sample size is fixed and, like the
targets, measured in words: documents are selected in rank order while that moves the source closer to its target.

To avoid sorting a whole source, word counts are aggregated into rank bins and only the bin that reaches the
target is sorted. This gives one cutoff rank per source, which each document is compared with independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.functions.numbers import coalesce_zero, safe_divide
from shelfwright.llm.texts import ASCII_WHITESPACE, text_or_empty
from shelfwright.operators.joins import broadcast_if_small, null_safe_join
from shelfwright.operators.series import SeriesSpec
from shelfwright.workspace import materialize


@dataclass(frozen=True)
class MixConfig:
    """Settings for the size of the mix and each document's probability of being sampled for an extra copy.

    The mix targets ``share`` times the corpus word count, with at most ``max_copies`` copies of any document.
    Inclusion probabilities within a source are proportional to ``(1 + size) ** length_power``. The default
    slightly favours short documents, which give more variety for the same word count; 0 samples uniformly.
    """

    share: float = 1.0
    max_copies: int = 3
    length_power: float = -0.1
    seed: int = 0


def compute_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Decide how often the mix takes each document, by ``weights(source, weight)`` with one row per source.

    Returns one row per input row: ``doc_id``, ``size`` (words), its source's ``source_size`` and ``target``,
    ``taken`` (words, repeats counted), ``copies`` and ``source``. A source's taken words differ from its
    target by at most half of one document. Equal rows and rules give equal results, however partitioned.

    A null or blank text has size 0, and texts of any length are counted whole. The null source is a source
    like any other, and a source without a weight gets nothing. Rows equal in id, size and source share their
    rank, so they are taken or left together. An empty table gives an empty result.
    """
    sizes = materialize(docs.select(*_size_columns()))
    with_copies = _with_copies(
        sizes, _build_sampling_plan(sizes, weights, config), config
    )
    return with_copies.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def resample_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, as many times as ``compute_mix`` specifies."""
    plan = _build_sampling_plan(
        materialize(docs.select(*_size_columns())), weights, config
    )
    with_copies = _with_copies(
        docs.select(*_size_columns(), F.struct("*").alias("row")), plan, config
    )
    return with_copies.select(F.inline(F.array_repeat("row", F.col("copies"))))


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights round-robin from ``weight_cycle`` to the sources, sorted by code point with nulls last."""
    sources = docs.select("source").distinct()
    numbered = SeriesSpec([], [F.asc_nulls_last("source")]).with_position(
        sources, "position"
    )
    return numbered.select(
        "source",
        F.lit(list(weight_cycle))[(F.col("position") - 1) % len(weight_cycle)].alias(
            "weight"
        ),
    )


def with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a weighted ``target``, capped at ``max_copies`` copies, to materialized ``sources(source_size, weight)``.

    The excess from capped sources is redistributed among the others until no more sources reach their cap.
    """
    capacity = F.col("source_size") * config.max_copies
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > capacity
        remaining_words = config.share * F.sum("source_size") - coalesce_zero(
            F.sum(F.when(is_capped, capacity))
        )
        (next_words_per_weight,) = sources.agg(
            safe_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(capacity.cast("double"), weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _size_columns() -> list[Column | str]:
    word_count = F.regexp_count(text_or_empty(), F.lit(f"[^{ASCII_WHITESPACE}]+"))
    return ["doc_id", "source", word_count.cast("long").alias("size")]


def _sampling_weight(config: MixConfig) -> Column:
    return F.pow(F.col("size") + 1, config.length_power)


def _build_sampling_plan(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return one row per source with the parameters needed to compute each document's number of copies."""
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.sqrt(F.count("*"))).alias("bins"),
        # Sum as decimals so that the total does not depend on row order.
        F.sum((_sampling_weight(config) * F.col("size")).cast("decimal(28, 6)"))
        .cast("double")
        .alias("preferred"),
    )
    weighted = null_safe_join(
        sources, weights.select("source", "weight"), ["source"], "left"
    )
    targets = with_targets(
        materialize(weighted.withColumn("weight", coalesce_zero("weight"))), config
    )
    full_copies = coalesce_zero(
        F.floor(safe_divide(F.col("target"), F.col("source_size")))
    )
    plan = targets.withColumns(
        {
            "certain": full_copies,
            "rest": F.col("target") - full_copies * F.col("source_size"),
        }
    )
    return materialize(
        null_safe_join(
            plan,
            _compute_cutoffs(_with_pareto_rank(sizes, plan, config)),
            ["source"],
            "left",
        )
    )


def _with_pareto_rank(
    sizes: DataFrame, plan: DataFrame, config: MixConfig
) -> DataFrame:
    """Join the source's plan and add the Pareto ``rank``. A probability of 1 or more ranks first; 0 is never sampled."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "doc_id", "size"), 12) + 0.5
    ) / 2.0**52
    probability = coalesce_zero(
        safe_divide(F.col("rest") * _sampling_weight(config), F.col("preferred"))
    )
    odds_against = safe_divide(F.greatest(1 - probability, F.lit(0.0)), probability)
    joined = null_safe_join(sizes, broadcast_if_small(plan), ["source"], "inner")
    return joined.withColumn("rank", uniform / (1 - uniform) * odds_against)


def _compute_cutoffs(ranked: DataFrame) -> DataFrame:
    """Return the ``cutoff`` rank, and whether it is ``inclusive``, for each source with words left to sample."""
    # Rescale by the source's mean odds so that the bins preserve rank order and fill roughly evenly.
    scaled_rank = F.col("rank") * F.col("rest") / (F.col("source_size") - F.col("rest"))
    binned = ranked.filter("rest > 0").select(
        "source",
        "size",
        "rank",
        "rest",
        F.floor((1 - 1 / (1 + scaled_rank)) * F.col("bins")).alias("bin"),
    )
    cutoff_bins = materialize(
        _find_cutoff_step(binned, "bin").select(
            "source", "bin", F.col("open").alias("rest")
        )
    )
    cutoff_rows = null_safe_join(
        binned.drop("rest"), broadcast_if_small(cutoff_bins), ["source", "bin"], "inner"
    )
    return _find_cutoff_step(cutoff_rows, "rank").selectExpr(
        "source", "rank AS cutoff", "2 * open >= size AS inclusive"
    )


def _find_cutoff_step(df: DataFrame, step_col: str) -> DataFrame:
    """Find each source's step where cumulative size reaches ``rest``, with the words still needed as ``open``."""
    steps = df.groupBy("source", "rest", step_col).agg(F.sum("size").alias("size"))
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy(step_col)
    ) - F.col("size")
    return steps.withColumn("open", F.col("rest") - preceding_size).filter(
        "open > 0 AND open <= size"
    )


def _with_copies(sizes: DataFrame, plan: DataFrame, config: MixConfig) -> DataFrame:
    is_sampled = F.expr("rank < cutoff OR rank = cutoff AND inclusive")
    copies = F.col("certain") + F.when(is_sampled, 1).otherwise(0)
    return _with_pareto_rank(sizes, plan, config).withColumn(
        "copies", copies.cast("int")
    )
