"""Shared training utilities: a train/test split, deterministic partitioning and a classifier."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from seatrack.sources.scratch import materialize

SEED = 7

_HOLD_OUT_EVERY = 5
_ROWS_PER_PARTITION = 100_000
# The upper bound is the maximum tree depth that MLlib supports.
_LEAST_DEPTH, _GREATEST_DEPTH = 8, 30


def assign_split(key: str, label: str) -> str:
    """Return a SQL expression for the split: 'unlabelled' for null labels, 'test' for every fifth key, else 'train'."""
    is_held_out = f"{key} % {_HOLD_OUT_EVERY} = 0"
    return f"CASE WHEN {label} IS NULL THEN 'unlabelled' WHEN {is_held_out} THEN 'test' ELSE 'train' END"


def repartition_deterministically(
    df: DataFrame, key: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition and sort so that partitioning and row order depend only on the keys and the row count.

    MLlib draws random numbers per partition, so a seed alone does not make a model reproducible.
    """
    return df.repartition(
        math.ceil(n_rows / _ROWS_PER_PARTITION), *key
    ).sortWithinPartitions(*key)


def classify(examples: DataFrame, key: str, label: str, prediction: str) -> DataFrame:
    """Fit a random forest on the train split's ``features`` array, and predict ``label`` for all rows.

    Every label in the train split is a class, however rare. Returns ``key``, ``split``, ``label`` and
    ``prediction``, which is null only if there are no training rows.
    """
    examples = materialize(
        examples.selectExpr(
            key, f"{assign_split(key, label)} AS split", label, "features"
        )
    )
    examples = examples.withColumn("features", array_to_vector("features"))
    train = examples.filter("split = 'train'")
    class_index = f"row_number() OVER (ORDER BY count DESC, {label}) - 1D AS class_no"
    classes = materialize(train.groupBy(label).count().selectExpr("*", class_index))
    n_classes, n_rows, only_class = classes.selectExpr(
        "count(*)", "sum(count)", f"min({label})"
    ).first()
    if n_classes < 2:
        return examples.select(
            key, "split", label, lit(only_class).cast("string").alias(prediction)
        )

    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    indexed_train = train.join(classes, label).withMetadata("class_no", label_metadata)
    # Trees must be deep enough to have leaves for all classes.
    depth = min(max(_LEAST_DEPTH, 2 * n_classes.bit_length()), _GREATEST_DEPTH)
    forest = RandomForestClassifier(
        labelCol="class_no",
        predictionCol="guess_no",
        numTrees=40,
        maxDepth=depth,
        seed=SEED,
    )
    predictions = forest.fit(
        repartition_deterministically(indexed_train, [key], n_rows)
    ).transform(examples)
    label_lookup = classes.selectExpr(
        "class_no AS guess_no", f"{label} AS {prediction}"
    )
    return predictions.join(label_lookup, "guess_no", "left").select(
        key, "split", label, prediction
    )
