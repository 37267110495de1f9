"""A folder of stored tables, each replaced whole.

Each write goes to a new version folder ``<root>/<table>/v-<millis>-<id>``.
Only after Spark has committed every file does the store add a small commit
marker (written to a temporary name, then renamed into place). Readers take
the newest version that has a marker, so they see either the old table or
the complete new one, never an empty or half-written table. A failed write
leaves the previous version current; the store removes the partial folder it
made itself. Older versions are kept for readers still using them; removing
them is left to the operator's retention policy.

The marker records the row count (taken with an ``Observation`` during the
write, so no second pass is needed) and a fingerprint of what the table was
built from, which lets a rerun skip tables already stored from the same
inputs.

A table can also be changed by key: the new version then holds only the keys
whose rows go and the rows that replace them, and reads the version before it
for all others. After ``MOST_CHANGES`` of these the table is written whole.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MARKER = "_committed"
#: Changes by key that a read combines at most.
MOST_CHANGES = 16
#: Keys of a lookup that every executor gets a copy of at most, and the same as bytes of stored keys.
MOST_COPIED_KEYS = 2_000_000
MOST_COPIED_BYTES = 64 << 20


@dataclass(frozen=True)
class StoredVersion:
    table: str
    version: str
    path: str
    row_count: int
    fingerprint: str | None
    #: The whole version that a changed one builds on and the changes since, as (version, key column).
    layers: tuple[tuple[str, str | None], ...] = ()
    #: Names of the deliveries merged into the table.
    merged: tuple[str, ...] = ()


def matching(df: DataFrame, column: str, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose ``column`` is (or with ``left_anti`` isn't) in the one column of ``keys``; NULL equals NULL."""
    listed = keys.toDF("_key")
    return df.join(listed, df[column].eqNullSafe(listed["_key"]), how)


def copied_if_few(keys: DataFrame) -> DataFrame:
    """The keys, marked to be copied to every executor unless they are too many.

    The table they are looked up in then stays where it is. The planner can't see how few
    the keys of a checkpoint are, and would shuffle the whole table. ``keys`` should be cheap to count.
    """
    few = keys.limit(MOST_COPIED_KEYS + 1).count() <= MOST_COPIED_KEYS
    return F.broadcast(keys) if few else keys


class TableStore:
    """Stored tables under one root folder on the cluster's file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(self._conf)

    # File-system helpers ------------------------------------------------------

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _write_text(self, path: str, text: str) -> None:
        tmp = self._Path(f"{path}.{uuid.uuid4().hex}.tmp")
        out = self._fs.create(tmp, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(tmp, self._Path(path)):
            raise OSError(f"could not publish {path}")

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    # Versions -----------------------------------------------------------------

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def current(self, table: str) -> StoredVersion | None:
        """The newest committed version of ``table``, or None."""
        base = self._Path(self.table_path(table))
        if not self._fs.exists(base):
            return None
        names = sorted(
            (s.getPath().getName() for s in self._fs.listStatus(base) if s.isDirectory()),
            reverse=True,
        )
        for name in names:
            if not name.startswith("v-"):
                continue
            path = f"{self.table_path(table)}/{name}"
            if self._exists(f"{path}/{MARKER}"):
                meta = json.loads(self._read_text(f"{path}/{MARKER}"))
                layers = tuple((version, key) for version, key in meta.get("layers", []))
                merged = tuple(meta.get("merged", []))
                return StoredVersion(table, name, path, int(meta["row_count"]), meta.get("fingerprint"), layers, merged)
        return None

    def tables(self, prefix: str = "") -> list[str]:
        """Names of the tables stored directly under ``<root>/<prefix>``."""
        base = self._Path(f"{self.root}/{prefix}".rstrip("/"))
        if not self._fs.exists(base):
            return []
        names = []
        for st in self._fs.listStatus(base):
            name = st.getPath().getName()
            if st.isDirectory() and not name.startswith(("v-", "_", ".")):
                names.append(f"{prefix.rstrip('/')}/{name}" if prefix else name)
        return sorted(names)

    def _next_version(self, table: str) -> str:
        """A version name that sorts after every existing version of the table."""
        stamp = int(time.time() * 1000)
        base = self._Path(self.table_path(table))
        if self._fs.exists(base):
            for st in self._fs.listStatus(base):
                name = st.getPath().getName()
                if name.startswith("v-"):
                    stamp = max(stamp, int(name.split("-")[1]) + 1)
        return f"v-{stamp:015d}-{uuid.uuid4().hex[:8]}"

    def register_views(self, tables: list[str] | None = None) -> list[str]:
        """Register the current version of each table as a temporary view for ``spark.sql``.

        View names are the table names with ``/`` turned into ``_``. The
        views pin the version current now; call again after a load.
        """
        names = tables if tables is not None else self.tables()
        done = []
        for name in names:
            if self.current(name) is not None:
                self.read(name).createOrReplaceTempView(name.replace("/", "_"))
                done.append(name.replace("/", "_"))
        return done

    def read(self, table: str) -> DataFrame:
        """The current content of ``table``; fails when it was never stored."""
        cur = self.current(table)
        if cur is None:
            raise FileNotFoundError(f"table {table!r} has no committed version under {self.root}")
        return self.rows_of(cur)

    def rows_of(self, stored: StoredVersion) -> DataFrame:
        """The content of one version."""
        if not stored.layers:
            return self.spark.read.parquet(stored.path)
        base = self.table_path(stored.table)
        (first, _), *changes = stored.layers
        df = self.spark.read.parquet(f"{base}/{first}")
        copied = 0
        for version, key in changes:
            keys = self.spark.read.parquet(f"{base}/{version}/keys")
            copied += self._fs.getContentSummary(self._Path(f"{base}/{version}/keys")).getLength()
            if copied <= MOST_COPIED_BYTES:
                keys = F.broadcast(keys)
            df = matching(df, key, keys, "left_anti").unionByName(self.spark.read.parquet(f"{base}/{version}/rows"))
        return df

    def write(
        self,
        table: str,
        df: DataFrame,
        fingerprint: str | None = None,
        partition_by: str | None = None,
        sort_within: list[str] | None = None,
        merged: tuple[str, ...] = (),
    ) -> StoredVersion:
        """Replace ``table`` with ``df`` and return the committed version.

        ``partition_by`` hash-partitions the rows on that column before the
        write, so every file holds whole groups of it; ``sort_within``
        then orders each file.
        """
        version = self._next_version(table)
        path = f"{self.table_path(table)}/{version}"
        obs = Observation(f"rows_{table}_{version[-8:]}")
        # Without a fixed number, adaptive execution sizes the partitions to the data.
        out = df if partition_by is None else df.repartition(F.col(partition_by))
        if sort_within:
            out = out.sortWithinPartitions(*sort_within)
        # Counted after the shuffle, where a recomputed map task can't count rows twice.
        out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
        try:
            out.write.mode("errorifexists").parquet(path)
            rows = int(obs.get["rows"])
            self._commit(StoredVersion(table, version, path, rows, fingerprint, merged=merged))
        except BaseException:
            if self._exists(path):
                self._fs.delete(self._Path(path), True)
            raise
        return StoredVersion(table, version, path, rows, fingerprint, merged=merged)

    def _commit(self, stored: StoredVersion) -> None:
        """Let readers see a version whose files are all written."""
        meta = {
            "row_count": stored.row_count, "fingerprint": stored.fingerprint, "version": stored.version,
            "layers": stored.layers, "merged": stored.merged,
        }
        self._write_text(f"{stored.path}/{MARKER}", json.dumps(meta))

    def change(
        self, table: str, key: str, keys: DataFrame, rows: DataFrame, row_count: int,
        fingerprint: str | None = None, merged: str | None = None,
        partition_by: str | None = None, sort_within: list[str] | None = None,
    ) -> StoredVersion:
        """Replace the rows of ``table`` whose ``key`` is among ``keys`` by ``rows``; writes no others.

        ``row_count`` is the number of rows that the table then holds, and
        ``merged`` names the delivery that the change comes from. The last two
        arguments are those of ``write``, for a table that is due to be written whole.
        """
        old = self.current(table)
        if old is None:
            raise FileNotFoundError(f"table {table!r} has no committed version under {self.root}")
        names = (*old.merged, merged) if merged else old.merged
        if len(old.layers) > MOST_CHANGES:
            whole = matching(self.rows_of(old), key, keys, "left_anti").unionByName(rows)
            return self.write(table, whole, fingerprint, partition_by, sort_within, names)
        version = self._next_version(table)
        path = f"{self.table_path(table)}/{version}"
        layers = (*(old.layers or ((old.version, None),)), (version, key))
        new = StoredVersion(table, version, path, row_count, fingerprint, layers, names)
        try:
            keys.write.parquet(f"{path}/keys")
            rows.write.parquet(f"{path}/rows")
            self._commit(new)
        except BaseException:
            if self._exists(path):
                self._fs.delete(self._Path(path), True)
            raise
        return new


def input_fingerprint(spark: SparkSession, paths: list[str], salt: str = "") -> str:
    """Digest of the files behind ``paths``: names, sizes and modification times."""
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha256(salt.encode("utf-8"))
    for p in sorted(paths):
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        it = fs.listFiles(hpath, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        digest.update(p.encode("utf-8"))
        for e in sorted(entries):
            digest.update(e.encode("utf-8"))
    return digest.hexdigest()
