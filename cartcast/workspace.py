"""Manage intermediate data on shared storage, where it survives executor loss."""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cartcast.filesystem import HadoopPath
from cartcast.session import configured

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Lets Spark remove a query's shuffle files as soon as it ends.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Temporary directories created so far within the innermost active `materialize_steps` call.
_step_folders: ContextVar[list[HadoopPath]] = ContextVar("step_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory.

    If none is set, fall back to the system temporary directory. This is only allowed in local
    mode, where all executors share one disk.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch directory on shared storage for the lifetime of the application."""
    return str(_create_temp_folder(spark, label))


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a checkpoint directory, if unset, so iterative algorithms can truncate their lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(create_scratch_folder(spark, "checkpoints"))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to shared storage as Parquet and read it back.

    This truncates the lineage and gives the optimizer the actual size instead of an estimate.
    """
    temp_dir = _create_temp_folder(df.sparkSession, label)
    _step_folders.get([]).append(temp_dir)
    path = f"{temp_dir}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_steps(
    spark: SparkSession, run_steps: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `run_steps` and clean up intermediate tables and shuffle files."""
    temp_dirs: list[HadoopPath] = []
    with configured(spark, SHUFFLE_CLEANUP_CONF):
        token = _step_folders.set(temp_dirs)
        try:
            df = run_steps()
        finally:
            _step_folders.reset(token)
        result_df = materialize(df, label)
    for temp_dir in temp_dirs:
        temp_dir.release()
    return result_df


def _create_temp_folder(spark: SparkSession, label: str) -> HadoopPath:
    return HadoopPath(spark, get_shared_folder(spark)).make_temporary_folder(
        f"cartcast-{label}"
    )
