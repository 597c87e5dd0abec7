"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from seatrack.functions.sql import CUMULATIVE_FRAME, all_of, exprs, over
from seatrack.sources.scratch import materialize

# The relative rank error of percentile_approx is at most 1 / accuracy, so these percentiles always bracket the median.
_ACCURACY = 10_000
_MEDIAN_BRACKET_PERCENTILES = "array(0.499D, 0.501D)"


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    **extra_aggs: str,
) -> DataFrame:
    """Compute each group's median of non-null ``value_col`` as ``output_col``, along with ``extra_aggs``.

    Spark's built-in ``median`` holds a whole group in one task's memory. This function first brackets
    the median with approximate percentiles. Clamping values to that bracket preserves the median and
    collapses all but a fraction of a percent of them, leaving little to sort. An even count gives the
    mean of the two middle values. Keys may be null; all-null groups are omitted. Reads ``df`` twice.
    """
    # Materialize so Spark can broadcast based on the measured size, or otherwise split a skewed group in the join.
    brackets = materialize(
        df.groupBy(*exprs(*(f"{key} AS _{key}" for key in keys))).agg(
            *exprs(
                f"percentile_approx(double({value_col}), {_MEDIAN_BRACKET_PERCENTILES}, {_ACCURACY}) AS _bracket",
                f"count({value_col}) AS _n_values",
                *(
                    f"{aggregate} AS {column}"
                    for column, aggregate in extra_aggs.items()
                ),
            )
        )
    )
    join_condition = expr(all_of(*(f"{key} <=> _{key}" for key in keys)))
    lower_median_rank = "(_n_values + 1) DIV 2"
    upper_median_rank = "_n_values DIV 2 + 1"
    return (
        df.filter(f"{value_col} IS NOT NULL")
        .selectExpr(*keys, value_col)
        .join(brackets, join_condition)
        .groupBy(
            *keys,
            *extra_aggs,
            "_n_values",
            expr(f"least(greatest({value_col}, _bracket[0]), _bracket[1]) AS _value"),
        )
        .count()
        .selectExpr(
            "*", f"sum(count) {over(keys, ['_value'], CUMULATIVE_FRAME)} AS _rank"
        )
        .groupBy(*keys, *extra_aggs)
        .agg(
            expr(
                f"(min(IF(_rank >= {lower_median_rank}, _value, NULL)) + min(IF(_rank >= {upper_median_rank}, _value, NULL))) / 2"
                f" AS {output_col}"
            )
        )
    )
