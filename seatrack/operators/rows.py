"""Generic DataFrame helpers shared by the other operators."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from seatrack.functions.sql import over

# Each item is a batch of complete, sorted groups and an array of their start offsets that ends with the row count.
GroupedBatches = Iterator[tuple[pa.RecordBatch, np.ndarray]]


def with_columns_no_pushdown(rows: DataFrame, **columns: str) -> DataFrame:
    """Add expensive columns while blocking predicate pushdown for later filters on them.

    The optimizer pushes a filter through an ordinary projection by inlining the column's expression
    into every comparison. It does not inline generator output, so these columns are evaluated once.
    """
    if not columns:
        return rows
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return rows.selectExpr("*", f"inline(array(struct({fields})))")


def first_per(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row of each group. Spark applies the limit before the shuffle, so very large groups are safe."""
    return top_n_per_group(rows, keys, order, 1).drop("place")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based row number in ``place``."""
    return rows.selectExpr("*", f"row_number() {over(keys, order)} AS place").filter(
        f"place <= {count}"
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def map_sorted_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    func: Callable[[GroupedBatches], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    partition_keys: Sequence[str] = (),
) -> DataFrame:
    """Stream sorted groups of bounded size through ``func``, batching them to avoid per-group call overhead.

    Keys must be numeric and non-null. ``partition_keys`` is an optional prefix of ``keys``; groups
    that share its values are processed consecutively in the same task.
    """

    def find_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        key_changed = np.any(
            [np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0
        )
        return np.flatnonzero(np.r_[True, key_changed, True])

    def align_batches_to_groups(batches: Iterator[pa.RecordBatch]) -> GroupedBatches:
        buffer = []
        for batch in filter(len, batches):
            last_group_start = find_group_offsets(batch)[-2]
            if last_group_start or (
                buffer and any(buffer[-1][key][-1] != batch[key][0] for key in keys)
            ):
                complete_groups, buffer = (
                    pa.concat_batches([*buffer, batch.slice(0, last_group_start)]),
                    [],
                )
                yield complete_groups, find_group_offsets(complete_groups)
            buffer.append(batch.slice(last_group_start))
        if buffer:
            complete_groups = pa.concat_batches(buffer)
            yield complete_groups, find_group_offsets(complete_groups)

    sorted_rows = rows.repartition(*(partition_keys or keys)).sortWithinPartitions(
        *keys, *order
    )
    return sorted_rows.mapInArrow(
        lambda batches: func(align_batches_to_groups(batches)), schema
    )
