"""Removal effects in an absorbing Markov chain.

Given the transition probabilities Q among transient states, the fundamental matrix N = (I - Q)^-1 holds the expected
visit counts. The probability of reaching state k is N[start, k] / N[k, k], so removing k reduces the success
probability by that value times the probability of success from k. A single inverse therefore covers every state.

Only the core, a bounded number of the most visited states, is inverted as a dense matrix. Paths through non-core
states are summed with joins and merged into the core's transitions, so the result is exact for any number of states.
Matrices are DataFrames with ``source``, ``target`` and ``share`` columns.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.operators.joins import lookup_join, semi_join, union_all
from tallydock.runtime import materialize

_CONVERGENCE_TOLERANCE = 1e-15


def _compute_product_terms(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the unaggregated terms of a matrix product."""
    joined = lookup_join(
        left.toDF("source", "via", "first"),
        right.toDF("via", "target", "second"),
        ["via"],
        "inner",
    )
    return joined.selectExpr("source", "target", "first * second AS share")


def _sum_matrix_terms(*terms: DataFrame) -> DataFrame:
    return materialize(
        union_all(terms).groupBy("source", "target").agg(F.sum("share").alias("share")),
        "matrix",
    )


def _dense_fundamental_matrix(
    transition_probs: DataFrame, states: Sequence[str]
) -> DataFrame:
    """Compute N for the chain restricted to ``states``. The matrix must be small enough to invert on the driver."""
    edges = transition_probs.where(F.col("target").isin(*states)).toArrow().to_pandas()
    index = pd.Index(states)
    matrix = np.eye(len(states))
    matrix[
        index.get_indexer(edges.source), index.get_indexer(edges.target)
    ] -= edges.share
    fundamental = np.linalg.inv(matrix)
    sources, targets = np.nonzero(fundamental)
    entries = {
        "source": index[sources],
        "target": index[targets],
        "share": fundamental[sources, targets],
    }
    return transition_probs.sparkSession.createDataFrame(pa.table(entries))


def _sparse_fundamental_matrix(transition_probs: DataFrame) -> DataFrame:
    """Compute N over the source states as (I + Q)(I + Q^2)(I + Q^4)... until convergence."""
    fundamental = transition_probs.selectExpr(
        "source", "source AS target", "1D AS share"
    ).distinct()
    power = semi_join(transition_probs, fundamental, ["target"])
    while (power.agg(F.sum("share")).first()[0] or 0) > _CONVERGENCE_TOLERANCE:
        fundamental = _sum_matrix_terms(
            fundamental, _compute_product_terms(fundamental, power)
        )
        power = _sum_matrix_terms(_compute_product_terms(power, power))
    return fundamental


def _fundamental_matrix_terms(
    transition_probs: DataFrame, core_states: Sequence[str], start: str, goal: str
) -> DataFrame:
    """Return terms that sum to the diagonal of N, its ``start`` row and its ``goal`` column."""
    source_in_core = F.col("source").isin(*core_states)
    target_in_core = F.col("target").isin(*core_states)
    from_core = transition_probs.where(source_in_core)
    from_noncore = transition_probs.where(~source_in_core)
    noncore_fundamental = _sparse_fundamental_matrix(from_noncore)
    noncore_to_core = _sum_matrix_terms(
        _compute_product_terms(noncore_fundamental, from_noncore.where(target_in_core))
    )
    core_to_noncore = _sum_matrix_terms(
        _compute_product_terms(from_core, noncore_fundamental)
    )
    core_fundamental = _dense_fundamental_matrix(
        _sum_matrix_terms(
            from_core, _compute_product_terms(from_core, noncore_to_core)
        ),
        core_states,
    )

    cycle_edges = noncore_to_core.toDF("state", "source", "out").join(
        core_to_noncore.toDF("target", "state", "back"), "state"
    )
    cycles_via_core = lookup_join(
        cycle_edges, core_fundamental, ["source", "target"], "inner"
    )
    return union_all(
        [
            core_fundamental,
            _compute_product_terms(
                core_fundamental.where(F.col("source") == start), core_to_noncore
            ),
            _compute_product_terms(
                noncore_to_core, core_fundamental.where(F.col("target") == goal)
            ),
            noncore_fundamental.where("source = target"),
            cycles_via_core.selectExpr(
                "state AS source", "state AS target", "out * share * back AS share"
            ),
        ]
    )


def removal_effects(
    transitions: DataFrame, start: str, goal: str, core_size: int = 1_000
) -> DataFrame:
    """Compute how removing each intermediate state reduces the probability of reaching ``goal`` from ``start``.

    ``transitions`` has one row per observed transition, with string columns ``source`` and ``target``. All paths must
    terminate; a state with no outgoing transitions is absorbing. The result has ``state``, ``visits``,
    ``base_probability``, ``probability_without`` and ``removal_effect``, which is null if the base probability is 0.
    """
    counts = materialize(transitions.groupBy("source", "target").count(), "transitions")
    totals = counts.groupBy("source").agg(F.sum("count").alias("visits"))
    transition_probs = lookup_join(counts, totals, ["source"], "inner").selectExpr(
        "source", "target", "count / visits AS share"
    )
    most_visited = [
        row.source
        for row in totals.orderBy(F.desc("visits"), "source").take(core_size + 1)
    ]
    core_states = sorted({start, goal, *most_visited[:core_size]})
    if len(most_visited) <= core_size:
        fundamental = _dense_fundamental_matrix(transition_probs, core_states)
    else:
        fundamental = _sum_matrix_terms(
            _fundamental_matrix_terms(transition_probs, core_states, start, goal)
        )

    is_success = F.col("target") == goal
    base_probability = F.lit(
        float(
            sum(
                row.share
                for row in fundamental.where(
                    is_success & (F.col("source") == start)
                ).collect()
            )
        )
    )
    entry_filters = {
        "success": is_success,
        "from_start": F.col("source") == start,
        "from_itself": F.expr("source = target"),
    }
    state_metrics = fundamental.groupBy(
        F.when(is_success, F.col("source")).otherwise(F.col("target")).alias("state")
    ).agg(
        *(
            F.sum(F.when(condition, F.col("share")).otherwise(0.0)).alias(name)
            for name, condition in entry_filters.items()
        )
    )
    probability_without = F.greatest(
        base_probability
        - F.col("success") * F.col("from_start") / F.col("from_itself"),
        F.lit(0.0),
    )
    intermediate_states = totals.where(F.col("source") != start).withColumnRenamed(
        "source", "state"
    )
    return intermediate_states.join(state_metrics, "state").select(
        "state",
        "visits",
        base_probability.alias("base_probability"),
        probability_without.alias("probability_without"),
        (1 - F.try_divide(probability_without, base_probability)).alias(
            "removal_effect"
        ),
    )
