"""Estimate the probability of reaching the goal from each page, based on observed page transitions.

Pages are the states of an absorbing Markov chain. Each state has a ``lower`` bound on its probability and a ``gap`` to
the upper bound. Join-based value iteration tightens the bounds until every gap is within the tolerance.

Iteration alone converges slowly on long paths and cycles, so states whose gap fails to halve in a round are also
contracted: transitions into them are replaced by two-step transitions through them, and self-loops are removed.
This preserves the solution and doubles the path length a transition covers, so the number of rounds is logarithmic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
)

from clicktide.operators.joins import lookup_join
from clicktide.session import ScratchSpace, materialize, settings

TOLERANCE = 1e-12

# Ids of the two absorbing states. Page states have non-negative ids.
_GOAL, _SILENCE = -1, -2
_SWEEPS_PER_ROUND = 5
_TRANSITIONS_PER_SALT_BUCKET = 100_000
_TRANSITIONS_PER_TASK = 500_000
# Initial fill-in limit: how many transitions a contraction may add per state. Doubles in each round that has slow states.
_INITIAL_FILL = 16.0


def goal_probabilities(
    transitions: DataFrame, page: str = "page", tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each page with its ``events`` count and goal ``probability``, given the output of ``visits.page_transitions``.

    The probability is at most ``tolerance`` below the exact value, and is exactly 0 if the goal is unreachable.
    """
    with ScratchSpace(transitions.sparkSession) as scratch:
        pages, transition_counts = _index_states(transitions, page, scratch)
        chain, max_fill = _MarkovChain(transition_counts, scratch), _INITIAL_FILL
        bounds = pages.select("state", lit(0.0).alias("lower"), lit(1.0).alias("gap"))
        while True:
            bounds = chain.narrow(bounds)
            is_slow = (col("gap") > tolerance) & (col("gap") > col("gap_before") / 2)
            max_gap, any_slow = bounds.agg(F.max("gap"), bool_or(is_slow)).first()
            if (max_gap or 0.0) <= tolerance:
                break
            if any_slow:
                chain, max_fill = (
                    chain.contracted(bounds.where(is_slow).select("state"), max_fill),
                    2 * max_fill,
                )
        probability = least("lower", lit(1.0)).alias("probability")
        return materialize(
            pages.join(bounds, "state").select(
                col("page.name").alias(page), "events", probability
            )
        )


def _index_states(
    transitions: DataFrame, page: str, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the pages with their ``state`` id and ``events`` count, and the transitions as ``(state, next, weight)``."""
    # Wrap the page in a struct to make the join key null-safe.
    page_key, next_page_key = (
        struct(col(name).alias("name")) for name in (page, "next_page")
    )
    counts = scratch.table(
        transitions.groupBy(
            page_key.alias("page"), "move", next_page_key.alias("next_page")
        ).count()
    )
    page_counts = counts.groupBy("page").agg(F.sum("count").alias("events"))
    pages = scratch.table(
        page_counts.withColumn("state", monotonically_increasing_id())
    )
    states = pages.select("page", "state")
    indexed = lookup_join(
        lookup_join(counts, states, "page"),
        states.toDF("next_page", "next"),
        "next_page",
        "left",
    )
    outcome = col("move")
    target = coalesce(
        when(outcome == "goal", _GOAL).when(outcome == "other", col("next")),
        lit(_SILENCE),
    )
    return pages, indexed.select(
        "state", target.alias("next"), col("count").alias("weight")
    )


class _MarkovChain:
    """Transition probabilities (``chance``) between states. Self-loops are dropped, as they do not affect absorption."""

    def __init__(self, transitions: DataFrame, scratch: ScratchSpace) -> None:
        outgoing = transitions.where(col("state") != col("next")).groupBy(
            "state", "next"
        )
        weights = scratch.table(outgoing.agg(F.sum("weight").alias("weight")))
        endpoints = stack(lit(2), "state", "weight", "next", lit(None)).alias(
            "state", "weight"
        )
        self._scratch = scratch
        self._states = scratch.table(
            weights.select(endpoints)
            .groupBy("state")
            .agg(
                F.sum("weight").alias("total"),
                count("weight").alias("exits"),
                (
                    floor(
                        count_if(col("weight").isNull()) / _TRANSITIONS_PER_SALT_BUCKET
                    )
                    + 1
                ).alias("lanes"),
            )
        )
        # Salt the transitions into popular pages (the ``lane`` column) to avoid skew.
        with_totals = lookup_join(
            weights, self._states.select("state", "total"), "state"
        )
        salt = pmod(xxhash64("state"), col("lanes")).alias("lane")
        with_bucket_counts = lookup_join(
            with_totals,
            self._states.select(col("state").alias("next"), "lanes"),
            "next",
        )
        probability = (col("weight") / col("total")).alias("chance")
        self._moves = scratch.table(
            with_bucket_counts.select("state", "next", salt, probability),
            replacing=weights,
        )

    def narrow(self, bounds: DataFrame) -> DataFrame:
        """Run one round of value iteration and return the new bounds, with each state's previous gap as ``gap_before``."""
        direct_to_goal = self._moves.where(col("next") == _GOAL).select(
            "state", col("chance").alias("lower")
        )
        initial = bounds.join(self._states.select("state", "lanes"), "state")
        constant_terms = initial.select(
            "state", "lanes", col("gap").alias("gap_before")
        ).unionByName(direct_to_goal, True)
        current = initial
        for _ in range(_SWEEPS_PER_ROUND):
            weighted_bounds = [
                (col("chance") * col(bound)).alias(bound) for bound in ("lower", "gap")
            ]
            contributions = self._arriving_at(current, "lower", "gap").select(
                "state", *weighted_bounds
            )
            current = (
                constant_terms.unionByName(contributions, True)
                .groupBy("state")
                .agg(
                    *(
                        coalesce(F.sum(bound), lit(0.0)).alias(bound)
                        for bound in ("lower", "gap")
                    ),
                    *(F.max(name).alias(name) for name in ("lanes", "gap_before")),
                )
            )
        # Disable AQE: salting already balances the tasks, so replanning after each stage has no benefit.
        num_partitions = self._moves.count() // _TRANSITIONS_PER_TASK + 1
        conf_overrides = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(num_partitions),
        }
        with settings(bounds.sparkSession, conf_overrides):
            return self._scratch.table(current.drop("lanes"), replacing=bounds)

    def contracted(self, slow_states: DataFrame, max_fill: float) -> _MarkovChain:
        """Return an equivalent chain with high-probability transitions into ``slow_states`` replaced by two-step ones.

        No state gains more than ``max_fill`` transitions. This chain's tables are freed, so it cannot be used afterwards.
        """
        slow_states = self._scratch.table(
            self._states.join(slow_states, "state").select(
                col("state").alias("next"), "exits"
            )
        )
        joined = lookup_join(self._moves, slow_states, "next", "left")
        should_contract = coalesce(col("chance") * max_fill >= col("exits"), lit(False))
        successors = self._moves.select("state", "next", "chance").toDF(
            "next", "then", "then_chance"
        )
        two_step = lookup_join(
            joined.where(should_contract), successors, "next"
        ).select("state", "then", expr("chance * then_chance"))
        unchanged = joined.where(~should_contract).select(
            "state", "next", col("chance").alias("weight")
        )
        chain = _MarkovChain(unchanged.union(two_step), self._scratch)
        self._scratch.free(slow_states, self._states, self._moves)
        return chain

    def _arriving_at(self, states: DataFrame, *columns: str) -> DataFrame:
        salts = explode(sequence(lit(0), col("lanes") - 1)).alias("lane")
        page_to_page = self._moves.where(col("next") >= 0)
        return page_to_page.join(
            states.select(col("state").alias("next"), salts, *columns), ["next", "lane"]
        )
