"""Intermediate tables in the cluster's shared checkpoint directory, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import TimestampType

from seatrack.sources.files import UniqueFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SCRATCH_PREFIX = "/seatrack-scratch-"

# A single task can sort a table of this size, so skew handling is not worth an extra pass.
SMALL_SOURCE_BYTES = 256 * 2**20
# The size Spark reports for a source that has no size statistics.
_UNKNOWN_SIZE_BYTES = 2**63 - 1

# Dictionary encoding and _SUCCESS markers slow down writes and do not pay off for a table read only a few times.
_SCRATCH_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}
# Time series are the exception: Snappy barely compresses their low-cardinality strings and slowly changing numbers.
_TIME_SERIES_WRITE_OPTIONS = {
    "parquet.enable.dictionary": True,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}

_folders_in_scope: ContextVar[list | None] = ContextVar(
    "folders_in_scope", default=None
)
_folder_by_table: WeakKeyDictionary[DataFrame, "ScratchFolder"] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="seatrack-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/seatrack-{purpose}-{uuid.uuid4().hex}"


class ScratchFolder(UniqueFolder):
    """A unique directory for temporary data."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, get_checkpoint_dir(spark) + _SCRATCH_PREFIX)

    def remove_later(self) -> None:
        """Delete the written directory when the enclosing ``scratch_scope`` ends, or otherwise on application exit."""
        scope = _folders_in_scope.get()
        if scope is None:
            self._file_system.deleteOnExit(self._path)
        else:
            scope.append(self)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back without lineage, in ``spark`` or else its own session.

    Unlike a cache, the table survives executor loss. Parquet also enables downstream column pruning
    and gives the planner an actual size on which to base broadcast decisions.
    """
    spark = spark or df.sparkSession
    scratch_dir = ScratchFolder(spark)
    is_time_series = any(
        isinstance(field.dataType, TimestampType) for field in df.schema
    )
    df.write.options(
        **_SCRATCH_WRITE_OPTIONS
        | (_TIME_SERIES_WRITE_OPTIONS if is_time_series else {})
    ).parquet(str(scratch_dir))
    scratch_dir.remove_later()
    materialized_df = spark.read.schema(df.schema).parquet(str(scratch_dir))
    _folder_by_table[materialized_df] = scratch_dir
    return materialized_df


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for cheap reuse, unless it only projects, filters or explodes a scratch table."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "Generate"):
        plan = plan.child()
    files = df._jdf.inputFiles() if plan.nodeName() == "LogicalRelation" else []
    return df if len(files) and _SCRATCH_PREFIX in files[0] else materialize(df)


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        _folder_by_table.pop(df).remove()


def largest_source_bytes(df: DataFrame) -> int:
    """Return the size of the largest source in the plan of ``df``, or a very large value if it is unknown."""
    return max(size for _, size in _iter_source_sizes(df))


def get_max_source_bytes(df: DataFrame) -> int:
    """Return the size of the largest file-based source of ``df``, or 0. Estimated and unknown sizes are ignored."""
    sizes = (
        size
        for kind, size in _iter_source_sizes(df)
        if kind == "LogicalRelation" and size < _UNKNOWN_SIZE_BYTES
    )
    return max(sizes, default=0)


def _iter_source_sizes(df: DataFrame) -> Iterator[tuple[str, int]]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        yield leaf.nodeName(), int(str(leaf.stats().sizeInBytes()))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in this block on exit, so that long-running jobs do not leak them."""
    scratch_dirs: list[ScratchFolder] = []
    token = _folders_in_scope.set(scratch_dirs)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()
