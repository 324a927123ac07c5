"""Absorption probabilities of many small Markov chains, one per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    ifnull,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)


def _total(weights: Column) -> Column:
    return aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)


def _eliminate_state(matrix: Column, state: Column) -> Column:
    """Redistribute the weight of every transition into ``state`` across that state's outgoing transitions.

    State elimination uses no subtraction, so it is numerically stable and a state with only a self-loop has an outflow
    of exactly zero. Weight that enters such a state stays there and never reaches the goal state.
    """
    outgoing = transform(
        matrix[state],
        lambda weight, target: when(target == state, 0.0).otherwise(weight),
    )

    def redistribute(outflow: Column) -> Column:
        def update_row(row: Column) -> Column:
            return transform(
                row,
                lambda weight, target: when(target == state, 0.0).otherwise(
                    weight + row[state] * matrix[state][target] / outflow
                ),
            )

        return when(outflow > 0, transform(matrix, update_row)).otherwise(matrix)

    return aggregate(outgoing, lit(0.0), lambda acc, weight: acc + weight, redistribute)


def absorption_probabilities(
    transitions: DataFrame, group_col: str, states: int
) -> DataFrame:
    """Return the transition count (``moves``) and ``probability`` of reaching the goal per group and ``state``.

    Each input row is one observed transition from ``state`` (0 to ``states - 1``) to ``target``, which is another
    state, the goal (``states``) or failure (null). Transitions are counted first, reducing each group to a fixed-size
    matrix. States with no outgoing transitions are omitted.
    """
    width = states + 2
    cell_index = col("state") * width + ifnull("target", lit(states + 1))
    counts = transitions.groupBy(group_col, cell_index.alias("cell")).count()
    chains = counts.groupBy(group_col).agg(
        map_from_entries(collect_list(struct("cell", "count"))).alias("cells")
    )

    state_ids = sequence(lit(0), lit(states - 1))
    target_ids = sequence(lit(0), lit(width - 1))
    count_matrix = transform(
        state_ids,
        lambda state: transform(
            target_ids,
            lambda target: ifnull(col("cells")[state * width + target], lit(0.0)),
        ),
    )
    solved = chains.withColumn("observed", count_matrix).select(
        group_col,
        "observed",
        posexplode(aggregate(state_ids, "observed", _eliminate_state)).alias(
            "state", "outcomes"
        ),
    )
    solved = solved.withColumn(
        "moves", _total(col("observed")[col("state")]).cast("long")
    )
    outcomes = col("outcomes")
    return solved.filter(col("moves") > 0).select(
        group_col,
        "state",
        "moves",
        try_divide(outcomes[states], _total(outcomes)).alias("probability"),
    )
