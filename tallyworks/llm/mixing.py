"""Resample sources to target token counts using entropy balancing.

Among all per-document sampling rates in [0, ``max_copies``] that meet each source's token target, the mix
uses those with minimum relative entropy to a uniform rate of 1 (after Hainmueller, "Entropy Balancing for
Causal Effects", 2012). The rates are ``min(max_copies, exp(tilt * size))``, where the tilt is the Lagrange
multiplier of the source's constraint. Long documents contribute the most tokens, so their rates change the most.

The tilts minimise a convex dual whose gradient is each source's expected token count minus its target. Each
document has one source, so the Hessian is diagonal and a Newton step takes a single aggregation. Per-source
state stays in a DataFrame throughout, so there is no limit on the number of sources.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    exists,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    nullifzero,
    pmod,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyworks.llm.rows import wrap_rows_in_struct, with_lookup_columns
from tallyworks.operators.joins import Lookup, build_aggregate_lookup
from tallyworks.operators.ordered import (
    SlicedOrder,
    with_row_number,
    with_running_totals,
)
from tallyworks.plans.lineage import materialize

_TOLERANCE = 1e-4
_MAX_NEWTON_STEPS = 100
_BANDS_PER_LOGIT = 256
_ROUNDING_PASSES = 2
_RANDOM_RESOLUTION = 1 << 40


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    ranked_sources = with_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weights = lit([float(weight) for weight in cycle])
    return ranked_sources.select(
        "source",
        get(weights, ((col("place") - 1) % len(cycle)).cast("int")).alias("weight"),
    )


@dataclass(frozen=True)
class MixPlan:
    """Per-source sampling parameters, from which each document's copy count can be computed independently."""

    sources: Lookup
    max_copies: int
    seed: int

    def assign(self, docs: DataFrame, size: Column) -> DataFrame:
        """Add or overwrite the ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` columns.

        ``copies`` is the sampling rate rounded down or up, and is 0 for documents of null or zero size. Rows
        with the same source, id and size, such as duplicates, are all counted and rounded in the same
        direction. A null id is treated like any other id.
        """
        rate = _sampling_rate(self.max_copies)
        priority = _sampling_priority(rate, self.seed)
        rounded_up = _is_rounded_up(priority) | coalesce(
            priority == col("filler"), lit(False)
        )
        output_columns = {name: col(name) for name in ("size", "source_size", "target")}
        output_columns |= {
            "rate": rate,
            "copies": floor(rate).cast("int") + rounded_up.cast("int"),
        }
        return with_lookup_columns(
            docs, _doc_size_columns(size), self.sources, output_columns
        )

    def draw(self, docs: DataFrame, size: Column) -> DataFrame:
        """Return the resampled corpus with one row per document copy, preserving the input schema."""
        assigned = self.assign(
            wrap_rows_in_struct(docs, *_doc_size_columns(size)), col("size")
        )
        return assigned.select("row", explode(array_repeat(lit(0), "copies"))).select(
            "row.*"
        )


def plan_mix(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total ``size``, allocated to sources in proportion to ``weight``.

    Each target is capped at ``max_copies`` times the source's size, and the excess is redistributed to the
    other sources by weight. A null source is treated like any other, and a source without a weight gets a
    target of 0. Each source's sampled size is within half a document of its target, or within one group of
    rows that are rounded together. The result is deterministic regardless of partitioning, and empty input
    yields an empty mix.
    """
    doc_sizes = materialize(docs.select(_doc_size_columns(size)))
    tokens_by_size = materialize(
        doc_sizes.groupBy("source", "size").agg(F.sum("size").alias("tokens"))
    )
    source_stats = tokens_by_size.groupBy("source").agg(
        F.sum("tokens").alias("source_size"),
        F.min(nullifzero("size")).alias("shortest"),
        F.max("size").alias("longest"),
    )
    weight = greatest(F.max("weight").cast("double"), lit(0.0)).alias("weight")
    weighted_sources = (
        Lookup(weights.groupBy("source").agg(weight), ["source"])
        .attach(source_stats)
        .fillna(0.0, ["weight"])
    )

    tilts = _solve_tilts(
        tokens_by_size,
        _with_targets(materialize(weighted_sources), share, max_copies),
        max_copies,
    )
    return MixPlan(
        Lookup(
            _with_rounding(tilts, doc_sizes, max_copies, seed), ["source"], stored=True
        ),
        max_copies,
        seed,
    )


def _doc_size_columns(size: Column) -> list[Column]:
    return [
        col("doc_id"),
        col("source"),
        greatest(size.cast("bigint"), lit(0)).alias("size"),
    ]


def _exact_sum(values: Column) -> Column:
    """Sum as decimals so that, unlike a floating-point sum, the result does not depend on row order."""
    return coalesce(F.sum(values.cast("decimal(38, 12)")).cast("double"), lit(0.0))


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise tokens per unit weight until uncapped sources use the remaining budget."""
    capacity = max_copies * col("source_size")
    level, prev_capped_count = 0.0, -1
    while True:
        is_capped = level * col("weight") >= capacity
        remaining_tokens = share * _exact_sum(col("source_size")) - _exact_sum(
            when(is_capped, capacity)
        )
        uncapped_weight = _exact_sum(when(~is_capped, col("weight")))
        capped_count, next_level = sources.agg(
            count_if(is_capped), try_divide(remaining_tokens, uncapped_weight)
        ).first()
        if capped_count <= prev_capped_count or next_level is None:
            return sources.withColumn(
                "target", least(level * col("weight"), capacity.cast("double"))
            )
        level = next_level
        prev_capped_count = capped_count


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    return when((col("size") > 0) & (col("target") > 0), capped_rate).otherwise(0.0)


def _solve_tilts(
    tokens_by_size: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's ``tilt`` and compute ``spare``, the token budget left after flooring all rates."""
    tilt = col("tilt")
    target = col("target")
    tokens = col("tokens")
    rate = _sampling_rate(max_copies)
    # The root is bracketed by the tilts obtained if every document had the minimum or the maximum size.
    log_ratio = coalesce(log(try_divide("target", "source_size")), lit(0.0))
    bracket = [
        coalesce(try_divide(log_ratio, size_col), lit(0.0))
        for size_col in ("shortest", "longest")
    ]
    is_capped = target >= max_copies * col("source_size")
    state = targets.select(
        "source",
        "source_size",
        "target",
        when(is_capped, float("inf"))
        .otherwise(_geometric_mean(*bracket))
        .alias("tilt"),
        least(*bracket).alias("low"),
        greatest(*bracket).alias("high"),
    )
    aggregations = [
        (_exact_sum(tokens * rate) - target).alias("gradient"),
        _exact_sum(when(rate < max_copies, rate * tokens * col("size"))).alias(
            "hessian"
        ),
        (target - F.sum(tokens * floor(rate))).alias("spare"),
    ]
    has_converged = F.abs("gradient") <= _TOLERANCE * greatest(target, lit(1.0))
    low = when(col("gradient") < 0, tilt).otherwise(col("low"))
    high = when(col("gradient") > 0, tilt).otherwise(col("high"))
    newton_tilt = tilt - try_divide("gradient", "hessian")
    # The max_copies cap makes the gradient non-smooth, so fall back to bisection if a step leaves the bracket.
    next_tilt = (
        when(has_converged, tilt)
        .when((low < newton_tilt) & (newton_tilt < high), newton_tilt)
        .otherwise(_geometric_mean(low, high))
    )

    for _ in range(_MAX_NEWTON_STEPS):
        joined = Lookup(state, ["source"], stored=True).attach(tokens_by_size)
        evaluated = materialize(joined.groupBy(*state.columns).agg(*aggregations))
        if not evaluated.filter(~has_converged).count():
            return evaluated.select("source", "source_size", "target", "tilt", "spare")
        state = evaluated.withColumns(
            {"tilt": next_tilt, "low": low, "high": high}
        ).select(state.columns)
    raise ArithmeticError(f"The tilts did not settle in {_MAX_NEWTON_STEPS} steps")


def _geometric_mean(a: Column, b: Column) -> Column:
    """Return the signed geometric mean of two numbers with the same sign."""
    return signum(a) * sqrt(a * b)


def _sampling_priority(rate: Column, seed: int) -> Column:
    """Return the Pareto order sampling priority: negative with probability ``frac(rate)``, null for integer rates."""
    uniform = (
        pmod(xxhash64(lit(seed), "doc_id", "size"), lit(_RANDOM_RESOLUTION)) + 0.5
    ) / _RANDOM_RESOLUTION
    fraction = rate - floor(rate)
    return log(uniform / (1 - uniform)) - log(fraction / (1 - fraction))


def _is_rounded_up(priority: Column) -> Column:
    is_selected = exists(
        "sweeps",
        lambda sweep: (priority <= sweep["cutoff"]) & (col("size") <= sweep["spare"]),
    )
    return coalesce(is_selected, lit(False))


def _with_rounding(
    tilts: DataFrame, doc_sizes: DataFrame, max_copies: int, seed: int
) -> DataFrame:
    """Add the columns that select which documents to round up to use each source's remaining token budget.

    Each entry in ``sweeps`` is one pass, in priority order, over the documents that fit the budget, and records
    the cutoff where the budget runs out. ``filler`` is the priority of the document that best fits the remainder.
    """
    size, budget = col("size"), col("spare")

    def get_round_up_candidates(sources: DataFrame) -> DataFrame:
        joined = Lookup(sources, ["source"], stored=True).attach(doc_sizes)
        prioritised = joined.withColumn(
            "priority", _sampling_priority(_sampling_rate(max_copies), seed)
        ).dropna(subset="priority")
        return prioritised.filter(~_is_rounded_up(col("priority"))).select(
            "source", "size", "spare", "priority"
        )

    sources = tilts.withColumn(
        "sweeps", array().cast("array<struct<cutoff double, spare double>>")
    )
    for _ in range(_ROUNDING_PASSES):
        # The priority distribution is wide enough that a band holds at most 0.1% of a source's rows.
        band = floor(col("priority") * _BANDS_PER_LOGIT)
        candidates = (
            get_round_up_candidates(sources)
            .filter(size <= budget)
            .withColumn("band", band)
        )
        running_totals = with_running_totals(
            candidates, SlicedOrder(["source"], "band", ["priority"]), {"extra": size}
        )
        within_budget = running_totals.filter(col("extra_so_far") <= budget)
        cutoffs = build_aggregate_lookup(
            within_budget,
            ["source"],
            F.max("priority").alias("cutoff"),
            F.sum(size).alias("spent"),
        )
        updates = {
            "sweeps": array_append("sweeps", struct("cutoff", budget)),
            "spare": budget - zeroifnull("spent"),
        }
        sources = materialize(
            cutoffs.attach(sources).withColumns(updates).select(sources.columns)
        )

    abs_error = F.abs(size - budget)
    filler = F.min(struct(abs_error, "priority"))["priority"].alias("filler")
    filler_lookup = build_aggregate_lookup(
        get_round_up_candidates(sources).filter(abs_error < budget), ["source"], filler
    )
    return materialize(filler_lookup.attach(sources))
