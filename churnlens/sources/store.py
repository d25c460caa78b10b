"""Where jobs write their tables, reports and models.

Outputs live under one root folder taken from the session:
``spark.churnlens.output.dir`` if set, otherwise a ``churnlens`` folder inside
``spark.checkpoint.dir`` (the shared folder a cluster names for checkpoints),
otherwise inside ``spark.sql.warehouse.dir``. Each input folder gets its own
namespace, so jobs over different datasets never mix their state.

"Overwrite" is done by writing a new snapshot version next to the old ones and
reading the newest one. A version exists once a small file with its number
names the folder it was written to. The file system creates that file for one writer
only, so of two jobs that write at once neither is lost: the later one takes the
next number, and an update is then made anew from the other's table. Nothing is
deleted, and readers never see half a table.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def output_root(spark: SparkSession) -> str:
    conf = spark.conf
    explicit = conf.get("spark.churnlens.output.dir", None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint.rstrip("/") + "/churnlens"
    return conf.get("spark.sql.warehouse.dir").rstrip("/") + "/churnlens"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the SparkContext a checkpoint folder under the output root if it has none."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(output_root(spark) + "/_rdd_checkpoints")


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder; what follows has a short plan and holds no executor memory."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _run_id() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


@dataclass
class Store:
    """Versioned tables and reports for one dataset."""

    spark: SparkSession
    root: str

    @classmethod
    def for_dataset(cls, spark: SparkSession, data_dir: str) -> "Store":
        tag = hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, f"{output_root(spark)}/{tag}")

    # -- file system -------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath, hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _list_dirs(self, path: str) -> list[str]:
        hpath, fs = self._fs(path)
        if not fs.exists(hpath):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())

    def _list_files(self, path: str) -> list[str]:
        hpath, fs = self._fs(path)
        return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []

    def exists(self, path: str) -> bool:
        hpath, fs = self._fs(path)
        return bool(fs.exists(hpath))

    # -- snapshot tables ---------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def _newest(self, name: str) -> tuple[int, str | None]:
        """Number and folder of the newest version; (0, None) without one."""
        for number in reversed(self._list_files(f"{self.table_dir(name)}/versions")):
            folder = self.spark.read.text(f"{self.table_dir(name)}/versions/{number}").first()
            if folder:  # else its writer was lost just then
                return int(number), f"{self.table_dir(name)}/{folder[0]}"
        return 0, None

    def _claim(self, name: str, number: int, folder: str) -> bool:
        """Make ``folder`` version ``number``, unless another writer has taken that number."""
        path, fs = self._fs(f"{self.table_dir(name)}/versions/{number:012d}")
        try:
            out = fs.create(path, False)
        except Py4JJavaError as error:
            if "AlreadyExists" in error.java_exception.getClass().getName():
                return False
            raise
        out.write(bytearray(folder.encode()))
        out.close()
        return True

    def _write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        folder = f"data-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").partitionBy(*(partition_by or [])).parquet(f"{self.table_dir(name)}/{folder}")
        return folder

    def write_snapshot(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the newest version of table ``name`` and return its path."""
        folder = self._write(name, df, partition_by)
        number = self._newest(name)[0] + 1
        while not self._claim(name, number, folder):
            number += 1
        return f"{self.table_dir(name)}/{folder}"

    def update(self, name: str, change: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
        """Replace table ``name`` by ``change`` of its newest version (None without one), and return what is stored.

        If another job replaces the table meanwhile, ``change`` runs again on that job's result.
        """
        while True:
            number, path = self._newest(name)
            folder = self._write(name, change(self.spark.read.parquet(path) if path else None))
            if self._claim(name, number + 1, folder):
                return self.spark.read.parquet(f"{self.table_dir(name)}/{folder}")

    def read_latest(self, name: str) -> DataFrame | None:
        path = self._newest(name)[1]
        return self.spark.read.parquet(path) if path else None

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Overwrite table ``name`` with ``df`` and return the stored table (lineage cut)."""
        path = self.write_snapshot(name, df, partition_by)
        return self.spark.read.parquet(path)

    # -- append-only tables --------------------------------------------------
    def append_part(self, name: str, df: DataFrame) -> str:
        """Append ``df`` to table ``name`` as a new part folder."""
        path = f"{self.table_dir(name)}/part={_run_id()}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def read_latest_parts(self, name: str) -> DataFrame | None:
        """All committed parts of an append-only table."""
        parts = [p for p in self._list_dirs(self.table_dir(name)) if p.startswith("part=")]
        paths = [f"{self.table_dir(name)}/{p}" for p in parts
                 if self.exists(f"{self.table_dir(name)}/{p}/_SUCCESS")]
        if not paths:
            return None
        return self.spark.read.parquet(*paths)

    # -- reports -----------------------------------------------------------
    def write_report(self, name: str, df: DataFrame, run_ts: str | None = None) -> str:
        """Write a small result as JSON lines under ``reports/<name>/run_ts=<time>``."""
        run_ts = run_ts or time.strftime("%Y-%m-%dT%H-%M-%SZ", time.gmtime())
        path = f"{self.root}/reports/{name}/run_ts={run_ts}-{uuid.uuid4().hex[:6]}"
        df.coalesce(1).write.mode("errorifexists").json(path)
        return path

    def write_json_text(self, name: str, payload: dict) -> str:
        """Write a driver-side dict (fitted parameters, level lists) as one JSON document."""
        path = f"{self.root}/state/{name}/v={_run_id()}"
        self.spark.createDataFrame([(json.dumps(payload, sort_keys=True),)], "doc string") \
            .coalesce(1).write.mode("errorifexists").text(path)
        return path

    def model_dir(self, name: str) -> str:
        return f"{self.root}/models/{name}/v={_run_id()}"

    def model_path(self, run_id: str) -> str:
        """Where the model of a registry entry is saved."""
        return f"{self.root}/models/registered/{run_id}"

    # -- idempotent micro-batch sink ---------------------------------------
    def batch_dir(self, name: str) -> str:
        return f"{self.root}/batches/{name}"

    def write_batch(self, name: str, df: DataFrame, batch_id: int, by: str | None = None,
                    placed: bool = False) -> None:
        """Append one micro-batch, in a folder for each value of ``by``; a replay of the same
        batch id adds a second, identical attempt that readers ignore. Rows that are ``placed`` already lie together by ``by``."""
        path = f"{self.batch_dir(name)}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        if by and not placed:  # a file or a few for each value, instead of one from every task
            df = df.hint("rebalance", by)
        df.write.mode("errorifexists").option("compression", "zstd").partitionBy(*([by] if by else [])).parquet(path)

    def read_batches(self, name: str, schema: str | None = None, ids: range | None = None) -> DataFrame | None:
        """All committed micro-batches (those in ``ids``), one attempt per batch id.

        Tables written ``by`` a column need a ``schema``, as a batch without rows has no files; filters on that
        column then read the matching folders only. Without a batch the result is None, or empty if there is a ``schema``.
        """
        path = self.batch_dir(name)
        done, fs = self._fs(f"{path}/batch_id=*/attempt=*/_SUCCESS")
        chosen: dict[int, str] = {}
        for status in fs.globStatus(done) or []:
            folder = status.getPath().getParent()
            batch = int(folder.getParent().getName().partition("=")[2])
            if ids is None or batch in ids:
                chosen.setdefault(batch, folder.toString())
        reader = self.spark.read.option("basePath", path)
        if schema:
            reader = reader.schema(f"{schema}, batch_id long")
            if not chosen:
                return self.spark.createDataFrame([], f"{schema}, batch_id long")
        return reader.parquet(*chosen.values()).drop("attempt") if chosen else None
