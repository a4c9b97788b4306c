"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rooftree.runtime.files import Folder
from rooftree.runtime.session import is_local_mode


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder that is accessible to all executors and deleted when the application exits."""
    return Folder(spark, _get_shared_root(spark)).create_temporary(
        f"rooftree-{purpose}"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage, for results that are reused or iterated on.

    A Parquet table is used rather than `checkpoint()` so that later reads benefit from column pruning
    and the optimizer has accurate size statistics.
    """
    return _materialize_as_parquet(
        frame, create_scratch_folder(frame.sparkSession, "step")
    )


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the context exits so they don't accumulate across batches."""
    with Folder(frame.sparkSession, _get_shared_root(frame.sparkSession)).temporary(
        "rooftree-step"
    ) as folder:
        yield _materialize_as_parquet(frame, folder)


def _materialize_as_parquet(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.parquet(f"{folder}/rows")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/rows")


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rooftree-"))
    return sc.getCheckpointDir()
