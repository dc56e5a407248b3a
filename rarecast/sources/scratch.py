"""Intermediate results stored in the shared checkpoint directory to survive executor loss."""

import tempfile
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rarecast.sources.files import HadoopFileSystem

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_checkpoint_dir_lock = threading.Lock()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage. Best for narrow tables read in full."""
    _resolve_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_checkpoint(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a new checkpoint of the DataFrame and delete its files on exit."""
    checkpointed_df = checkpoint(rows)
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    try:
        yield checkpointed_df
    finally:
        HadoopFileSystem(rows.sparkSession).discard_own(checkpoint_path)


@contextmanager
def scratch_table(
    rows: DataFrame, name: str, by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Yield a temporary Parquet copy of the DataFrame. Best for wide tables read only in part.

    The table is partitioned by the columns in ``by``.
    """
    spark = rows.sparkSession
    with HadoopFileSystem(spark).new_folder(
        f"{_resolve_checkpoint_dir(spark)}/{name}", keep=False
    ) as temp_dir:
        rows.write.parquet(f"{temp_dir}/rows", partitionBy=list(by) or None)
        yield spark.read.schema(rows.schema).parquet(f"{temp_dir}/rows")


def new_scratch_dir(spark: SparkSession, name: str) -> str:
    """Return a unique directory path that is accessible to all executors."""
    return f"{_resolve_checkpoint_dir(spark)}/{name}-{uuid4().hex}"


def _resolve_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode may fall back to a temporary one."""
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        current_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or current_dir
        if not checkpoint_dir:
            if sc.master.split("[")[0] != "local":
                raise ValueError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="rarecast-")
        if not current_dir:
            sc.setCheckpointDir(checkpoint_dir)
        return checkpoint_dir.rstrip("/")
