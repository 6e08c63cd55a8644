"""Mix sources to target weights by upsampling and downsampling their documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffloom.llm.frames import attach, broadcast_if_small, digest, word_count
from tariffloom.operators.running import row_number, add_window_measures, cumulative_sum
from tariffloom.session import materialize

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Add per-document ``size`` and ``copies``, and per-source ``source_size``, ``target`` and ``rate``.

    Each document gets ``floor(rate)`` copies, plus one with probability equal to the fractional
    part of the rate. Sampling uses a hash of ``seed``, id and text, so it is deterministic across
    reruns and task retries. See :func:`compute_source_rates` for the other arguments.

    Size is the number of words split on ASCII whitespace, or 0 for null text. Null is treated as a
    separate source. Duplicate rows are each counted and sampled identically. Ids may be null. Texts
    are never truncated, empty input gives empty output, and existing columns with the same names
    as the new ones are overwritten.
    """
    rates = compute_source_rates(docs, weights, budget, max_rate)
    lookup = materialize(
        rates.select(_source_key().alias("key"), "source_size", "target", "rate")
    )
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / 2.0**53
    )
    with_draws = docs.withColumns({"size": word_count("text"), "copies": uniform_draw})
    base_copies = F.floor("rate")
    extra_copy = (F.col("copies") < F.col("rate") - base_copies).cast("long")
    with_rates = attach(with_draws, _source_key(), broadcast_if_small(lookup))
    return with_rates.withColumn("copies", base_copies + extra_copy)


def explode_copies(mix_plan: DataFrame) -> DataFrame:
    """Explode the output of :func:`plan_mix` to one row per copy, numbered from 1 in ``copy``."""
    sampled = mix_plan.filter(F.col("copies") > 0)
    return sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))


def compute_source_rates(
    docs: DataFrame, weights: Weights, budget: float = 1.0, max_rate: float = 4.0
) -> DataFrame:
    """Compute ``source_size`` (words), ``weight``, ``target`` and sampling ``rate`` per ``source``.

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a sequence assigned
    round-robin to the sources in code-point order, nulls last. A total of ``budget`` times the
    corpus word count is allocated by weight. Each target is capped at ``max_rate`` times the source
    size, and the excess is redistributed by weight. A source with no words has rate 0.

    Sources are never collected to the driver, so they can be high-cardinality, such as web hosts.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_rate) < 0:
        raise ValueError(
            "A mix needs weights, and no weight, budget or rate may be negative."
        )
    doc_sizes = docs.select("source", word_count("text").alias("size"))
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )

    weight = F.col("weight")
    cap = F.col("source_size") * float(max_rate)
    weighted = _with_weights(sources, weights).withColumn(
        "most", cap * F.signum(weight)
    )
    running_totals = add_window_measures(
        weighted.withColumn("full_at", F.try_divide("most", weight)),
        [],
        ["full_at", "source"],
        most_so_far=cumulative_sum(F.col("most")),
        weight_so_far=cumulative_sum(weight),
    )
    total_words, total_weight = weighted.agg(
        F.sum("source_size"), F.sum(weight)
    ).first()

    # Compute words per unit of weight, assuming only the preceding sources are capped. Assuming
    # the wrong set of capped sources underestimates it, so the maximum is the correct value.
    remaining_budget = budget * (total_words or 0) - (
        F.col("most_so_far") - F.col("most")
    )
    remaining_weight = F.lit(total_weight) - (F.col("weight_so_far") - weight)
    words_per_weight = (
        running_totals.agg(
            F.max(F.try_divide(remaining_budget, remaining_weight))
        ).first()[0]
        or 0.0
    )

    target = F.least("most", weight * words_per_weight)
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return weighted.select(
        "source", "source_size", "weight", target.alias("target"), rate.alias("rate")
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        by_source = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = F.map_from_arrays(
            F.lit([*by_source]).cast("array<string>"), F.lit([*by_source.values()])
        )
        null_weight = F.when(F.col("source").isNull(), float(weights.get(None, 0)))
        return sources.withColumn(
            "weight", F.coalesce(weight_map[F.col("source")], null_weight, F.lit(0.0))
        )
    flagged = sources.withColumn("unnamed", F.col("source").isNull())
    ranked = add_window_measures(flagged, [], ["unnamed", "source"], turn=row_number())
    round_robin_weight = F.lit([float(weight) for weight in weights])[
        (F.col("turn") - 1) % len(weights)
    ]
    return materialize(
        ranked.select("source", "source_size", round_robin_weight.alias("weight"))
    )


def _source_key() -> Column:
    """Return a fixed-width join key that distinguishes a null source from an empty string."""
    return digest(F.concat(F.lit("="), "source"))
