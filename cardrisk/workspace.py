"""Manage intermediate results in the cluster's shared folder, where they survive executor loss."""

import io
import logging
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from cardrisk.folders import Folder, ScratchFolder

log = logging.getLogger(__name__)

_ARCHIVE = "cardrisk-library.zip"
_transient_tables: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "transient_tables", default=None
)


def shared_folder(spark: SparkSession) -> Folder:
    """The folder in ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardrisk-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def work_folder(spark: SparkSession, label: str) -> ScratchFolder:
    """Return a new folder for the outputs of one run."""
    folder = (shared_folder(spark) / "cardrisk" / "runs").scratch(label)
    log.info("writing %s to %s", label, folder.path)
    return folder


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors so Python workers can import it without installing it.

    It is shipped once per application, and skipped if it was already submitted as an archive.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    target = (
        (shared_folder(spark) / "cardrisk" / "code").scratch("library").inner(_ARCHIVE)
    )
    target.write_bytes(buffer.getvalue())
    sc.addPyFile(target.path)


def _track_transient_folder(folder: ScratchFolder) -> ScratchFolder:
    if (tracked_folders := _transient_tables.get()) is not None:
        tracked_folders.append(folder)
    return folder


def _intermediate_folder(spark: SparkSession) -> ScratchFolder:
    return _track_transient_folder(
        (shared_folder(spark) / "cardrisk" / "intermediate").scratch("table")
    )


def _write_and_read_back(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.parquet(folder.path)
    return folder.read(rows.schema)


def save_report(rows: DataFrame, label: str) -> DataFrame:
    """Write rows as a Parquet table in a new work folder, and read them back."""
    return _write_and_read_back(rows, work_folder(rows.sparkSession, label))


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to an intermediate table in the shared folder, and read them back.

    This truncates the lineage, survives executor loss and gives the optimizer the actual data size.
    """
    return _write_and_read_back(rows, _intermediate_folder(rows.sparkSession))


def write_and_count(
    rows: DataFrame, folder: Folder, where: Column | None = None
) -> int:
    """Write rows as Parquet and, in the same pass, count those that satisfy ``where``."""
    observation = Observation()
    count_expr = F.count("*") if where is None else count_if(where)
    rows.observe(observation, count_expr.alias("rows")).write.parquet(folder.path)
    return observation.get["rows"]


def materialize_counted(
    rows: DataFrame, where: Column | None = None, session: SparkSession | None = None
) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the number of rows that satisfy ``where``.

    The table is read back using ``session``, if provided.
    """
    folder = _intermediate_folder(session or rows.sparkSession)
    count = write_and_count(rows, folder, where)
    return folder.read(rows.schema), count


class IterationTable:
    """A materialized table that is replaced on each iteration, keeping only the latest version."""

    def __init__(self) -> None:
        self.count = 0
        self._folder: ScratchFolder | None = None

    def replace(self, rows: DataFrame, where: Column | None = None) -> DataFrame:
        """Replace the table and read it back. ``count`` records how many rows satisfy ``where``."""
        previous_folder, self._folder = self._folder, _intermediate_folder(
            rows.sparkSession
        )
        self.count = write_and_count(rows, self._folder, where)
        if previous_folder is not None:
            previous_folder.discard()
        return self._folder.read(rows.schema)


@contextmanager
def transient_tables() -> Iterator[None]:
    """Delete tables materialized inside the block on exit, so that they don't accumulate.

    Results derived from them must be written or collected before the block exits.
    """
    tracked_folders: list[ScratchFolder] = []
    token = _transient_tables.set(tracked_folders)
    try:
        yield
    finally:
        _transient_tables.reset(token)
        for folder in tracked_folders:
            folder.discard()


def settled[**P](func: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate tables."""

    @wraps(func)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with transient_tables():
            result_df = materialize(func(*args, **kwargs))
            result_folder = _transient_tables.get().pop()
        _track_transient_folder(result_folder)
        return result_df

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions inside the block, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
