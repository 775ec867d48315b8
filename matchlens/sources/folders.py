"""Working directories and checkpoints on the cluster's shared storage."""

import tempfile
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

# Name of the directory that contains all scratch data for this process.
_RUN_FOLDER = f"matchlens-{uuid.uuid4().hex}"


def shared_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without the setting."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="matchlens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared root."""
    return f"{shared_root(spark)}/{_RUN_FOLDER}/{prefix}-{uuid.uuid4().hex}"


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directories. DataFrames backed by them can no longer be read."""
    ScratchFolder(spark, shared_root(spark), _RUN_FOLDER).discard()


def materialise(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    The result survives executor loss, has no lineage to recompute, and has accurate size statistics,
    which Spark uses to plan broadcast joins.
    """
    return _stored(df, new_scratch_path(df.sparkSession, "stage"))


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._to_path(self.path)).toString()

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        path = self._to_path(self.path)
        return (
            self._files.exists(path) and self._files.getFileStatus(path).isDirectory()
        )

    def make(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._to_path(self.path))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        entries = (
            self._files.listStatus(self._to_path(self.path)) if self.exists() else ()
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._to_path(self.path)).getLength()

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._files.exists(self._to_path(f"{self.path}/{name}"))

    def mark(self, name: str) -> None:
        """Write an empty marker file."""
        self.write(name, b"")

    def write(self, name: str, content: bytes) -> None:
        """Write a small file."""
        with closing(
            self._files.create(self._to_path(f"{self.path}/{name}"))
        ) as stream:
            stream.write(content)

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._files.open(self._to_path(f"{self.path}/{name}"))) as stream:
            return bytes(stream.readAllBytes())


class ScratchFolder(Folder):
    """A randomly named directory owned by this process. The library moves or deletes files only in these."""

    def __init__(self, spark: SparkSession, parent: str, name: str | None = None):
        super().__init__(spark, f"{parent}/{name or uuid.uuid4().hex}")

    def move(self, source: str, target: str) -> None:
        """Move a file or subdirectory within this directory."""
        if not self._files.rename(
            self._to_path(f"{self.path}/{source}"),
            self._to_path(f"{self.path}/{target}"),
        ):
            raise OSError(f"could not move {source} to {target} in {self.path}")

    def discard(self, subpath: str = "") -> None:
        """Recursively delete the directory, or only ``subpath`` if given."""
        self._files.delete(self._to_path(f"{self.path}/{subpath}"), True)


class IterationCheckpoint:
    """Like ``materialise``, for iterative algorithms that only need the previous iteration's state."""

    def __init__(self, spark: SparkSession):
        self._root = new_scratch_path(spark, "loop")
        self._latest: ScratchFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint the next state, then delete the previous checkpoint."""
        folder = ScratchFolder(df.sparkSession, self._root)
        checkpointed_df = _stored(df, folder.path)
        if self._latest:
            self._latest.discard()
        self._latest = folder
        return checkpointed_df
