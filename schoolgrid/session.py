"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest table, in rows, that a join may broadcast.  Code books and other
# lookup tables are checked against it before the broadcast hint is given.
BROADCAST_ROW_LIMIT = 100_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    When it is unset and Spark runs in local mode, a fresh folder is made and
    registered as the checkpoint folder; on a cluster an unset folder is an
    error, since a machine-local folder would not be visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="schoolgrid-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


# Row counts (capped) of plans already checked in this process, keyed by the
# plan's semantic hash and the files it reads (a rewritten table has new files).
_checked: dict[tuple, int] = {}


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when the table is proven to hold at most max_rows rows.

    Counting stops after max_rows + 1 rows, so the check is cheap even for a
    large table, which is then joined by a shuffle instead.  A plan checked
    once over the same files is not counted again.
    """
    key = (df.semanticHash(), tuple(sorted(df.inputFiles())), max_rows)
    n = _checked.get(key)
    if n is None:
        n = _checked[key] = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage: write the rows to the checkpoint folder and continue from there.

    The rows are persisted while the checkpoint is written, so the input is
    computed once rather than once for the action and again for the write.
    """
    checkpoint_root(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


class Folder:
    """A folder on any file system that Spark can reach, for the marks that tell finished work from interrupted work."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path(path)
        self._fs = self._root.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path(self._root, name))

    def mark(self, name: str) -> None:
        """Leave an empty file of this name."""
        self._fs.create(self._path(self._root, name), True).close()

    def write(self, name: str, text: str) -> None:
        """Leave a file with this text, which appears under its name only when it is whole; none may be there yet."""
        partial, whole = (self._path(self._root, n) for n in (f"_{uuid.uuid4().hex}", name))
        stream = self._fs.create(partial, False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        if self._fs.exists(whole) or not self._fs.rename(partial, whole):
            raise FileExistsError(str(whole))

    def read(self, name: str) -> str:
        """The text of a file."""
        stream = self._fs.open(self._path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def fingerprint(self) -> str:
        """Names, sizes and times of change of all files in it, as one digest; other content gives another one."""
        files, found = self._fs.listFiles(self._root, True), []
        while files.hasNext():
            file = files.next()
            found.append((str(file.getPath()), file.getLen(), file.getModificationTime()))
        return hashlib.sha256(repr(sorted(found)).encode()).hexdigest()

    def children(self) -> list[str]:
        """Paths of what lies in the folder; none if it does not exist."""
        return [str(f.getPath()) for f in self._fs.listStatus(self._root)] if self._fs.exists(self._root) else []
