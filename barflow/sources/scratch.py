"""Working storage that outlives any executor: the shared folder in ``spark.checkpoint.dir``."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import wraps

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from barflow.session import is_local_mode
from barflow.sources.files import Location


class _FolderRegistry:
    """Track ``folders`` to clean up for the innermost ``working_data`` block, or else at exit."""

    def __init__(self):
        self.folders: ContextVar[list[Location]] = ContextVar(
            "working folders", default=[]
        )

    def __reduce__(self):
        """Pickle as empty: library code is serialized with tasks, but a ContextVar cannot be."""
        return _FolderRegistry, ()


_folder_registry = _FolderRegistry()


@atexit.register
def _cleanup_working_folders() -> None:
    """Delete remaining working folders, ignoring errors if the JVM has already shut down."""
    with suppress(Py4JError, ConnectionError):
        for folder in _folder_registry.folders.get():
            folder.remove()


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the shared checkpoint folder. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="barflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return Location(spark, folder)


def new_unique_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique location under the shared folder."""
    return get_shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


@contextmanager
def working_data() -> Iterator[None]:
    """Delete the checkpoints and working folders created inside the block when it exits.

    DataFrames that read them must be fully consumed by then. Working data created outside any
    block is deleted when Python exits.
    """
    folders: list[Location] = []
    token = _folder_registry.folders.set(folders)
    try:
        yield
    finally:
        _folder_registry.folders.reset(token)
        for folder in folders:
            folder.remove()


def new_working_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique folder registered for cleanup by the enclosing ``working_data`` block."""
    folder = new_unique_folder(spark, prefix)
    _folder_registry.folders.get().append(folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage.

    This materializes nondeterministic results, such as sampled range boundaries or approximate
    quantiles, so that all consumers see the same values even if an executor is lost.
    """
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    folder = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    _folder_registry.folders.get().append(Location(df.sparkSession, folder))
    return checkpointed_df


def checkpoint_to_parquet(df: DataFrame, folder: Location | None = None) -> DataFrame:
    """Materialize as Parquet, which is smaller than ``checkpoint`` and allows column pruning."""
    folder = folder or new_working_folder(df.sparkSession, "table")
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def keeps_only_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result and delete its intermediate data."""

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        folder = new_working_folder(df.sparkSession, "table")
        with working_data():
            return checkpoint_to_parquet(step(df, *args, **kwargs), folder)

    return wrapper
