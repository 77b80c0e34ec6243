"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table cuts lineage, survives the loss of any executor and gives the optimizer true sizes.
"""

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from fungo.errors import SetupError
from fungo.sources import filesystem

_setup_lock = threading.RLock()
_scratch_scope_folder: ContextVar[str | None] = ContextVar(
    "scratch_scope", default=None
)
_scratch_tables_folder: ContextVar[str | None] = ContextVar(
    "scratch_tables", default=None
)
_applications_with_package: set[str] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if folder is None:
            if not sc.master.startswith("local"):
                raise SetupError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            temp_folder = tempfile.mkdtemp(prefix="fungo-")
            atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
            sc.setCheckpointDir(Path(temp_folder).as_uri())
            folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared folder."""
    parent = (
        _scratch_scope_folder.get()
        or f"{get_shared_folder(spark)}/fungo-{spark.sparkContext.applicationId}"
    )
    return f"{parent}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables and scratch paths created inside the block.

    Write or collect results inside the block; DataFrames backed by those tables are unusable afterwards.
    """
    with _temporary_folder(spark) as folder, _set_context_var(
        _scratch_scope_folder, folder
    ), _set_context_var(_scratch_tables_folder, folder):
        yield


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Like ``scratch_scope``, but only for intermediate tables. Output written to a ``new_scratch_path`` is kept."""
    with _temporary_folder(spark) as folder, _set_context_var(
        _scratch_tables_folder, folder
    ):
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to an intermediate table and return a DataFrame that reads it."""
    return _write_and_reload(rows, _new_table_path(rows.sparkSession))


def keeps_only_result(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its other intermediate tables.

    The function's first argument must be a SparkSession or a DataFrame.
    """

    @wraps(compute)
    def wrapper(spark_or_df: SparkSession | DataFrame, *args, **kwargs) -> DataFrame:
        spark = (
            spark_or_df.sparkSession
            if isinstance(spark_or_df, DataFrame)
            else spark_or_df
        )
        folder = _new_table_path(spark)
        with scratch_tables(spark):
            return _write_and_reload(compute(spark_or_df, *args, **kwargs), folder)

    return wrapper


def get_scan_size_bytes(scan_df: DataFrame) -> int:
    """Return the size of a scan's input files from plan statistics, without running a job."""
    return int(scan_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` to an intermediate table that is deleted on exit."""
    with _temporary_folder(rows.sparkSession) as folder:
        yield _write_and_reload(rows, folder)


@contextmanager
def cached(records: RDD) -> Iterator[RDD]:
    """Cache an RDD, uncompressed while in memory, and unpersist it on exit."""
    try:
        yield records.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        records.unpersist()


@contextmanager
def checkpointed(spark: SparkSession, records: RDD, change: Callable) -> Iterator[RDD]:
    """Cache and checkpoint ``records.map(change)`` for the duration of the block, without repartitioning."""
    with _setup_lock:
        folder = get_shared_folder(spark)
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(folder)
    with cached(records.map(change)) as mapped_rdd:
        mapped_rdd.checkpoint()
        mapped_rdd.count()
        fs, checkpoint_path = filesystem.resolve_path(
            spark, mapped_rdd.getCheckpointFile()
        )
        try:
            yield mapped_rdd
        finally:
            fs.delete(checkpoint_path, True)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the Python workers so that it need not be installed on executors."""
    package_dir = Path(__file__).resolve().parents[1]
    app_id = spark.sparkContext.applicationId
    with _setup_lock:
        # If the package is not a directory, it was imported from an archive that spark-submit already shipped.
        if app_id in _applications_with_package or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{get_shared_folder(spark)}/fungo-{app_id}/fungo-{uuid.uuid4().hex}.zip"
        filesystem.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _applications_with_package.add(app_id)


def _new_table_path(spark: SparkSession) -> str:
    return (
        f"{parent}/{uuid.uuid4().hex}"
        if (parent := _scratch_tables_folder.get())
        else new_scratch_path(spark)
    )


@contextmanager
def _set_context_var(variable: ContextVar, folder: str) -> Iterator[None]:
    token = variable.set(folder)
    try:
        yield
    finally:
        variable.reset(token)


@contextmanager
def _temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique folder path and delete the folder on exit."""
    folder = _new_table_path(spark)
    try:
        yield folder
    finally:
        fs, path = filesystem.resolve_path(spark, folder)
        fs.delete(path, True)


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
