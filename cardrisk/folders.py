"""Directory operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Folder:
    """A path wrapper for file system operations that DataFrame readers and writers don't provide."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return hadoop_path.getFileSystem(hadoop_conf), hadoop_path

    def exists(self) -> bool:
        fs, hadoop_path = self._resolve()
        return fs.exists(hadoop_path)

    def is_file(self) -> bool:
        fs, hadoop_path = self._resolve()
        return fs.getFileStatus(hadoop_path).isFile()

    def create(self) -> None:
        fs, hadoop_path = self._resolve()
        fs.mkdirs(hadoop_path)

    def names(self, prefix: str) -> list[str]:
        """Return the sorted names of the entries that start with ``prefix``."""
        fs, hadoop_path = self._resolve()
        if not fs.exists(hadoop_path):
            return []
        names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
        return sorted(name for name in names if name.startswith(prefix))

    def read(self, schema: StructType) -> DataFrame:
        """Read the Parquet files present in the folder at call time."""
        return self.spark.read.schema(schema).parquet(self.path)

    def scratch(self, prefix: str) -> ScratchFolder:
        """Return a unique temporary path under this folder."""
        return ScratchFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)


class ScratchFolder(Folder):
    """A folder this run created with ``Folder.scratch``. Only these can be moved or deleted."""

    def inner(self, name: str) -> ScratchFolder:
        """Return the named subfolder as a ``ScratchFolder``."""
        return ScratchFolder(self.spark, (self / name).path)

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file at this path. Intended for small files."""
        fs, hadoop_path = self._resolve()
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content)

    def publish_as(self, target: Folder) -> None:
        """Publish the folder's files atomically by renaming it to ``target``."""
        fs, source = self._resolve()
        _, destination = target._resolve()
        if fs.exists(destination):
            raise FileExistsError(target.path)
        fs.mkdirs(destination.getParent())
        if not fs.rename(source, destination):
            raise OSError(f"could not rename {self.path} to {target.path}")
        self.path = target.path

    def discard(self) -> None:
        fs, hadoop_path = self._resolve()
        fs.delete(hadoop_path, True)
