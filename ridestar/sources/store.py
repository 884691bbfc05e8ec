"""A folder of Parquet tables whose changes become visible all at once.

Every write of a table goes to a new folder ``<root>/<table>/v=<n>``.  A version
counts once its folder holds ``_SUCCESS``, which is made after all tasks have
committed and the check given with the write, if any, has passed.  Readers
therefore never see a half-written or a faulty table, and a job that stops half
way leaves the previous version current.  Old versions stay until an operator
removes them (they are the table's history and the rollback path).

A version is either the whole table or a part: rows that are added to the
versions before it or replace rows of the same key.  A load of new rows thus
writes only those rows; reading puts the parts together.  A part that has grown
as large as the one before it is joined with it, so a table consists of few
parts and every row is rewritten a few times only.

File system access goes through the Hadoop ``FileSystem`` API of the session,
so the same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ridestar.operators.incremental import merge_parts

log = logging.getLogger(__name__)

#: Version, try, first version that a joined part stands for, key and version column of a part, step.
_LEAF = re.compile(r"v=(\d+)(?:\.\d+)?(?:-(\d+))?(?:\+(\w+))?(?:\+(\w+))?(?:@(.*))?")
#: Parts up to this size may be broadcast by their keys.
BROADCAST_BYTES = 32 << 20


def shared_work_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  Only where it is unset (local runs and
    tests) a private folder is made and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="ridestar-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        # Registers the folder for this session; later calls find it via getCheckpointDir().
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    return f"{shared_work_root(spark)}/ridestar/{job}/{uuid.uuid4().hex}"


class Version(NamedTuple):
    """One folder of a table: the whole table, or a part with the ``key`` by which its rows replace others."""

    number: int
    first: int | None
    key: str | None
    order: str | None
    step: str | None
    folder: str
    committed: bool


class TableStore:
    """Versioned tables under one root folder; nothing is ever overwritten or deleted."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- versions ------------------------------------------------------------
    def _at(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _attempts(self, name: str) -> list[Version]:
        """Every attempt of every version, oldest first."""
        fs, base = self._at(self.table_path(name))
        if not fs.exists(base):
            return []
        out = []
        for st in fs.listStatus(base):
            leaf = st.getPath().getName()
            if not (st.isDirectory() and (m := _LEAF.fullmatch(leaf))):
                continue
            folder = f"{self.table_path(name)}/{leaf}"
            done = fs.exists(self._Path(f"{folder}/_SUCCESS"))
            out.append(Version(int(m[1]), None if m[2] is None else int(m[2]), m[3], m[4], m[5], folder, done))
        return sorted(out, key=lambda v: (v.number, v.folder))

    def _committed(self, name: str, below: int | None = None) -> list[Version]:
        return [v for v in self._attempts(name) if v.committed and (below is None or v.number < below)]

    def applied(self, name: str, step: str) -> int | None:
        """The committed version that ``step`` wrote, if it has."""
        return next((v.number for v in self._committed(name) if v.step == step), None)

    def last_step(self, name: str) -> str | None:
        """The step that wrote the newest version with a named step."""
        return next((v.step for v in reversed(self._committed(name)) if v.step), None)

    def versions(self, name: str) -> list[int]:
        return [v.number for v in self._committed(name)]

    def current_version(self, name: str, below: int | None = None) -> int | None:
        return max((v.number for v in self._committed(name, below)), default=None)

    def _chain(self, name: str, below: int | None = None) -> list[Version]:
        """The whole version and the parts after it that make up the table, oldest first."""
        chain: list[Version] = []
        for v in reversed(self._committed(name, below)):
            if chain and v.number >= (chain[-1].number if chain[-1].first is None else chain[-1].first):
                continue
            chain.append(v)
            if v.key is None:
                break
        return chain[::-1]

    # -- reading -------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def in_one_piece(self, name: str) -> bool:
        """Whether the table is read as it was written, without parts to merge."""
        return len(self._chain(name)) == 1

    def _bytes(self, v: Version) -> int:
        fs, path = self._at(v.folder)
        return fs.getContentSummary(path).getLength()

    def _load(self, v: Version) -> DataFrame:
        return self.spark.read.parquet(v.folder)

    def _merged(self, chain: list[Version]) -> DataFrame:
        if len(chain) == 1:
            return self._load(chain[0])
        small = sum(map(self._bytes, chain[1:])) <= BROADCAST_BYTES
        return merge_parts([self._load(v) for v in chain], chain[-1].key, chain[-1].order, small)

    def read(self, name: str, below: int | None = None, before: str | None = None) -> DataFrame | None:
        """Current committed rows, else None.

        ``below`` asks for the newest version under a number, ``before`` for the
        table as it was when the named step began.
        """
        if before is not None:
            below = self.applied(name, before)
        chain = self._chain(name, below)
        return self._merged(chain) if chain else None

    def read_all(self, name: str, column: str) -> DataFrame | None:
        """One column of the current parts, with rows that later parts replace: enough for a greatest value."""
        frames = [self._load(v) for v in self._chain(name)]
        frames = [f.select(column) for f in frames if column in f.columns]
        if not frames:
            return None
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def added_since(self, name: str, version: int) -> DataFrame | None:
        """All rows that parts brought after ``version``; None where the table was written anew since."""
        later = [v for v in self._committed(name) if v.number > version and v.first is None]
        if any(v.key is None for v in later):
            return None
        out = self.read(name).limit(0)
        for v in later:
            out = out.unionByName(self._load(v), allowMissingColumns=True)
        return out

    def written_by(self, name: str, step: str | None) -> DataFrame | None:
        """The rows that the named step wrote, if it has."""
        return next((self._load(v) for v in self._committed(name) if step is not None and v.step == step), None)

    # -- writing -------------------------------------------------------------
    def _put(self, name: str, df: DataFrame, number: int, kind: str = "", step: str | None = None,
             partition_by: list[str] | None = None, check: Callable[[DataFrame], None] | None = None) -> DataFrame:
        """Write one folder, check it, and make it count."""
        tries = sum(v.number == number for v in self._attempts(name))
        leaf = f"v={number:06d}" + (f".{tries}" if tries else "") + kind + (f"@{step}" if step else "")
        path = f"{self.table_path(name)}/{leaf}"
        writer = df.write.mode("errorifexists").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        out = self.spark.read.parquet(path)
        if check is not None:
            check(out)
        fs, done = self._at(f"{path}/_SUCCESS")
        fs.create(done).close()
        return out

    def write(self, name: str, df: DataFrame, version: int | None = None, partition_by: list[str] | None = None,
              step: str | None = None, check: Callable[[DataFrame], None] | None = None) -> DataFrame:
        """Write ``df`` as the whole table ``name`` and return it read back.

        ``version`` pins the version number, which makes a replayed write
        idempotent: a version that is already committed is not written again.
        ``step`` does the same by name and leaves the number open, so a stream or
        a restarted job can write to a table that other jobs also load.
        ``check`` sees the written rows before any reader does; if it raises an
        error, the version never becomes current.  The returned DataFrame reads
        the stored files, which also cuts the lineage.
        """
        for v in self._committed(name):
            if (step is not None and v.step == step) or (version is not None and v.number == version):
                return self._load(v)
        return self._put(name, df, version or self._next(name), "", step, partition_by, check)

    def append(self, name: str, rows: DataFrame, key: str, order: str | None = None, step: str | None = None) -> DataFrame:
        """Add ``rows`` (one per key) to the table and return them read back.

        Of rows with the same key the one with the greatest ``order`` counts, or
        the newest one if ``order`` is None.  The table takes the columns of
        ``rows``.  The first rows of a table are its whole first version.
        """
        chain = self._chain(name)
        if not chain or (step is not None and self.applied(name, step) is not None):
            return self.write(name, rows, step=step)
        kind = f"+{key}" + (f"+{order}" if order else "")
        out = self._put(name, rows, self._next(name), kind, step)
        # Without an order the newest part simply counts, so two parts are cheap to read as they are.
        self._join_parts(name, kind, 2 if order else 3, whole=out.schema != self._load(chain[-1]).schema)
        return out

    def _next(self, name: str) -> int:
        attempts = self._attempts(name)
        return attempts[-1].number + 1 if attempts else 1

    def _join_parts(self, name: str, kind: str, least: int, whole: bool) -> None:
        """Join the newest parts, ``least`` or more, while the one before them is no larger than they are together.

        ``whole`` joins all of them: after a change of columns, dropped ones must not come back later.
        """
        chain = self._chain(name)
        sizes = [self._bytes(v) for v in chain]
        at = len(chain) - 1
        while at and (whole or sizes[at - 1] <= sum(sizes[at:])):
            at -= 1
        if len(chain) - at < (2 if whole else least):
            return
        first = chain[at].number if chain[at].first is None else chain[at].first
        self._put(name, self._merged(chain[at:]), self._next(name), f"-{first}" + (kind if at else ""))

    def row_count(self, name: str) -> int:
        df = self.read(name)
        return 0 if df is None else df.count()
