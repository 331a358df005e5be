"""Session helpers: shared work folder, table paths and file-system access.

Intermediate tables and checkpoints go under the folder named by the
session's ``spark.checkpoint.dir`` so that every executor can read them and
lineage can be cut safely.  File-system calls go through Hadoop's
``FileSystem`` so the same code runs on local disks, HDFS or object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; raises when none is set."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tierline/{purpose}/{uuid.uuid4().hex}"


# Inputs above this size read in fewer splits than task slots are spread first.
SPREAD_MIN_BYTES = 1 << 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``, spread over the task slots.

    A table stored as a few large, unsplittable units (one file with one row
    group, say) would otherwise run every per-row expression in a handful of
    tasks.  Such inputs are repartitioned round-robin to the default
    parallelism; inputs that already have enough splits are left as read.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    slots = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        fs = FileSystem(spark, path)
        size = fs._fs.getContentSummary(fs._p(path)).getLength()
        if size >= SPREAD_MIN_BYTES:
            df = df.repartition(slots)
    return df


def session_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


class FileSystem:
    """Thin access to Hadoop's FileSystem for listing, markers and times."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(self._conf)

    def _p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._p(path))

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(
            st.getPath().getName() for st in self._fs.listStatus(self._p(path)) if st.isDirectory()
        )

    def write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._p(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._p(path))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self._p(src), self._p(dst)))

    def delete_own(self, path: str) -> None:
        """Delete a path this job created itself in the same run."""
        self._fs.delete(self._p(path), True)

    def set_mtime(self, path: str, epoch_ms: int) -> None:
        self._fs.setTimes(self._p(path), int(epoch_ms), -1)
