"""A versioned Parquet warehouse with all-or-nothing publication.

Layout under the warehouse root::

    data/<version>/<table>/...      immutable table segments written by a run
    snapshots/<version>.json        manifest of a complete, published state

A snapshot maps every table to the list of segment folders that make it up.
Readers take the newest snapshot, so they keep seeing the previous state until
a run writes its manifest -- the last, single-file write of a run.  A run that
stops before that leaves only an unreferenced ``data/<version>`` folder, and a
restart simply starts a new version.  Insert-only dimensions are published as
the stored segments plus one new segment, so stored rows are never rewritten.
:meth:`Warehouse.clean_up` removes what the newest snapshot no longer needs.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Callable, Sequence
from functools import reduce, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesmart.schemas import WAREHOUSE_TABLES
from salesmart.sources.run_lock import RunLock, RunLockedError

QUARANTINE = "corrupt_lines"


class FileStore:
    """Small file operations through Hadoop, so any cluster store works."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p):
        return p.getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        jp = self._path(p)
        return bool(self._fs(jp).exists(jp))

    def list_names(self, p: str) -> list[str]:
        jp = self._path(p)
        fs = self._fs(jp)
        if not fs.exists(jp):
            return []
        return [s.getPath().getName() for s in fs.listStatus(jp)]

    def write_text(self, p: str, text: str, overwrite: bool = True) -> None:
        jp = self._path(p)
        out = self._fs(jp).create(jp, overwrite)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def write_whole(self, p: str, text: str) -> None:
        """Write a new file under another name, then rename it: readers see all of it or nothing."""
        folder, name = p.rsplit("/", 1)
        aside = f"{folder.rsplit('/', 1)[0]}/_writing-{uuid.uuid4().hex}-{name}"
        self.write_text(aside, text, overwrite=False)
        target = self._path(p)
        if self._fs(target).exists(target) or not self._fs(target).rename(self._path(aside), target):
            self.delete(aside)
            raise FileExistsError(p)

    def create_new(self, p: str, text: str) -> bool:
        """Create a file; False if it exists.  Of several that try at once, one succeeds.

        Local files are created exclusively by the operating system; other stores must
        support that themselves, as HDFS does.
        """
        jp = self._path(p)
        fs = self._fs(jp)
        if fs.getUri().getScheme() == "file":
            local = jp.toUri().getPath()
            os.makedirs(os.path.dirname(local), exist_ok=True)
            try:
                with open(local, "x", encoding="utf-8") as f:
                    f.write(text)
            except FileExistsError:
                return False
            return True
        try:
            self.write_text(p, text, overwrite=False)
        except Exception:
            if self.exists(p):
                return False
            raise
        return True

    def modified(self, p: str) -> float:
        """When a file was last written, in seconds since 1970."""
        jp = self._path(p)
        return self._fs(jp).getFileStatus(jp).getModificationTime() / 1000

    def count_data_files(self, p: str) -> int:
        """Files below ``p`` that hold table data: neither markers nor checksums."""
        jp = self._path(p)
        fs, n = self._fs(jp), 0
        found = fs.listFiles(jp, True) if fs.exists(jp) else None
        while found is not None and found.hasNext():
            n += not found.next().getPath().getName().startswith(("_", "."))
        return n

    def read_text(self, p: str) -> str:
        jp = self._path(p)
        stream = self._fs(jp).open(jp)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def delete(self, p: str) -> None:
        jp = self._path(p)
        self._fs(jp).delete(jp, True)


#: By warehouse root: the files and folders that runs of this process wrote, and may so remove.
_written: dict[str, set[str]] = {}


class StaleRunError(RuntimeError):
    """Another run has published since this one began, so its tables no longer build on the newest ones."""


def read_segments(spark: SparkSession, segments: Sequence[str], schema: StructType) -> DataFrame:
    """The rows of a table's segments; an empty typed table if there are none."""
    if not segments:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema)
    if "order_year" in schema.fieldNames():  # folders by year can't be scanned under several roots at once
        df = reduce(DataFrame.unionByName, [reader.parquet(s).select(*schema.fieldNames()) for s in segments])
    else:
        df = reader.parquet(*segments)
    return df.select(*schema.fieldNames())


class Warehouse:
    """Versioned tables under ``root``; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileStore(spark)
        self.held: RunLock | None = None
        self.written = _written.setdefault(self.root, set())

    # -- reading ---------------------------------------------------------
    def _versions(self, sub: str, suffix: str = "") -> list[int]:
        out = []
        for name in self.fs.list_names(f"{self.root}/{sub}"):
            stem = name[: -len(suffix)] if suffix and name.endswith(suffix) else name
            if stem.isdigit():
                out.append(int(stem))
        return sorted(out)

    def snapshot_version(self) -> int | None:
        """Version of the newest published snapshot, or None."""
        v = self._versions("snapshots", ".json")
        return v[-1] if v else None

    def snapshot(self) -> dict:
        """The newest published snapshot (empty when nothing was published)."""
        v = self.snapshot_version()
        if v is None:
            return {"version": None, "tables": {}, "info": {}}
        return json.loads(self.fs.read_text(f"{self.root}/snapshots/{v:08d}.json"))

    def exists(self, name: str) -> bool:
        return name in self.snapshot()["tables"]

    def read(self, name: str, schema=None) -> DataFrame:
        """The published table ``name``; an empty typed table if it has no rows."""
        segments = self.snapshot()["tables"].get(name)
        schema = schema or WAREHOUSE_TABLES.get(name)
        if schema is not None:
            return read_segments(self.spark, segments or [], schema)
        if not segments:
            raise KeyError(f"table {name} is not in the warehouse")
        return self.spark.read.parquet(*segments)

    def stored_schema(self, name: str) -> StructType:
        """Names and types of the columns in the newest segment of a published table."""
        return self.spark.read.parquet(self.snapshot()["tables"][name][-1]).schema

    def info(self) -> dict:
        return self.snapshot().get("info", {})

    def register_views(self, names=None, prefix: str = "") -> list[str]:
        """Register the published tables as temporary views for ``spark.sql``.

        The views are pinned to the current snapshot, so a query keeps reading
        one consistent state while a later load publishes the next.
        """
        tables = self.snapshot()["tables"]
        names = list(names or [n for n in WAREHOUSE_TABLES if n in tables])
        for name in names:
            self.read(name).createOrReplaceTempView(prefix + name)
        return names

    # -- writing ---------------------------------------------------------
    def begin(self) -> "WarehouseRun":
        """Start a run that writes into a fresh, unpublished version folder."""
        used = set(self._versions("data")) | set(self._versions("snapshots", ".json"))
        version = (max(used) if used else 0) + 1
        return WarehouseRun(self, version)

    def lock(self, owner: str | None = None, ttl_seconds: float = 600) -> RunLock:
        """The warehouse's single-writer lock; see :class:`RunLock`.

        Jobs that write take it themselves.  Within a ``with wh.lock():`` they share
        the one already held through this object.
        """
        return self.held or RunLock(self, owner or uuid.uuid4().hex, ttl_seconds)

    # -- removing --------------------------------------------------------
    def _stored_segments(self) -> list[str]:
        versions = [f"{self.root}/data/{v:08d}" for v in self._versions("data")]
        return [f"{v}/{name}" for v in versions for name in self.fs.list_names(v)]

    def leftovers(self, name: str) -> int:
        """Data files stored for table ``name`` that readers of the newest snapshot don't need."""
        used = set(self.snapshot()["tables"].get(name, []))
        return sum(self.fs.count_data_files(p) for p in self._stored_segments() if p.endswith(f"/{name}") and p not in used)

    def clean_up(self, hook=None) -> list[str]:
        """Remove what the newest snapshot doesn't need; return the removed paths.

        That is: earlier snapshots, the segments that only they use, and what stopped
        runs have left.  Only files and folders that runs of this process wrote are
        removed.  The run lock keeps loads out meanwhile.  Old snapshots go first, so a
        stop at any point leaves the newest one whole and the rest to the next call.
        ``hook(path)`` is called before each removal.
        """
        with self.lock():
            newest = self.snapshot()
            if newest["version"] is None:
                return []
            used = {path for paths in newest["tables"].values() for path in paths}
            current = f"{self.root}/snapshots/{newest['version']:08d}.json"
            snapshots = sorted(p for p in self.written if p.endswith(".json") and p != current)
            segments = sorted(p for p in self.written if not p.endswith(".json") and p not in used)
            removed = []
            for path in snapshots + segments:
                if self.fs.exists(path):
                    if hook is not None:
                        hook(path)
                    self.fs.delete(path)
                    removed.append(path)
                self.written.discard(path)
                version = path.rsplit("/", 1)[0]
                if version.startswith(f"{self.root}/data/") and not self.fs.list_names(version):
                    self.fs.delete(version)  # this process made the version's folder with the segment
            return removed


def exclusive(write: Callable) -> Callable:
    """Run a function that writes to a warehouse, its first argument, under the run lock."""

    @wraps(write)
    def locked(wh: Warehouse, *args, **kwargs):
        with wh.lock():
            return write(wh, *args, **kwargs)

    return locked


class WarehouseRun:
    """The tables of one run; nothing is visible until :meth:`publish`."""

    def __init__(self, wh: Warehouse, version: int):
        self.wh = wh
        self.version = version
        base = wh.snapshot()
        self.tables: dict[str, list[str]] = {k: list(v) for k, v in base["tables"].items()}
        self.info: dict = dict(base.get("info", {}))
        self.base_version = base["version"]

    def _segment(self, name: str) -> str:
        path = f"{self.wh.root}/data/{self.version:08d}/{name}"
        self.wh.written.add(path)
        return path

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Replace table ``name`` with ``df``'s rows (one new segment)."""
        path = self._segment(name)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.tables[name] = [path]
        return path

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Add ``df``'s rows to table ``name`` as a new segment."""
        path = self._segment(name)
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        self.tables[name] = list(self.tables.get(name, [])) + [path]
        return path

    def publish(self, info: dict | None = None) -> int:
        """Make this run's tables the warehouse's current state, atomically.

        Nothing is published if another run has taken the lock or published since this one began.
        """
        if self.wh.held is not None:
            self.wh.held.check()
        if self.wh.snapshot_version() != self.base_version:
            raise StaleRunError(f"warehouse {self.wh.root} is at version {self.wh.snapshot_version()}, not at {self.base_version} any more")
        if info:
            self.info.update(info)
        doc = {"version": self.version, "tables": self.tables, "info": self.info, "published_at": time.time()}
        path = f"{self.wh.root}/snapshots/{self.version:08d}.json"
        self.wh.fs.write_whole(path, json.dumps(doc, default=str))
        self.wh.written.add(path)
        return self.version
