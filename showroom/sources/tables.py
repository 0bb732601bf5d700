"""Publishing lakehouse tables on plain Parquet.

A published table is a catalog entry, a view, over immutable folders, usually one.
Publishing writes a new version folder next to the old ones, runs the caller's checks on what was written (the write also cuts the plan's
lineage, so checks and later readers do not recompute it), and only then
replaces the entry in one step, whatever changed: rows, columns, comments or
partitions.  Readers never find the table missing, empty or half-written, a
failed check leaves the previous version published, and an upsert can read the
current version while it writes the next one.  Appending adds a folder with the new
rows only, and a table kept in buckets replaces the folders of the buckets it changes.
Old folders are left in place for readers still holding them and for rollback.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import re
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom import defaults
from showroom.sources.notes import TABLE_NOTES

MOST_FOLDERS = 64  # of an appended table; then its rows are written together
_FOLDERS = "showroom.folders"


class CheckFailed(RuntimeError):
    """A key, reference or schema check failed; nothing was published."""


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def database_for(root: str) -> str:
    """Catalog namespace for the lakehouse built from ``root``."""
    clean = root.rstrip("/")
    base = re.sub(r"[^0-9a-zA-Z]+", "_", clean.rsplit("/", 1)[-1]).strip("_").lower() or "root"
    return f"{defaults.DATABASE}_{base}_{hashlib.sha1(clean.encode()).hexdigest()[:6]}"


class TableStore:
    """Versioned Parquet tables registered in one catalog namespace.

    ``location`` is the shared folder that holds the table folders; by default
    the namespace's folder under the session's warehouse directory.
    """

    def __init__(self, spark: SparkSession, database: str = defaults.DATABASE,
                 location: str | None = None):
        self.spark = spark
        self.database = database
        if location is None:
            warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            location = f"{warehouse}/{database}.db"
        self.location = location.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    @classmethod
    def for_root(cls, spark: SparkSession, root: str) -> "TableStore":
        """The store of the lakehouse built from one raw-feed folder.

        Each folder gets its own namespace (``showroom_<folder>_<hash>``), so
        upserts over one set of feeds never see tables built from another.
        """
        return cls(spark, database=database_for(root))

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def _history(self, name: str) -> str:
        return f"{self.location}/{name}/_versions"

    def recover(self, name: str) -> bool:
        """Whether ``name`` exists, re-registering it from its pointer when this
        session's catalog does not know it (tables kept with ``keep_pointer``,
        such as those maintained by streams across restarts)."""
        if self.exists(name):
            return True
        try:
            last = self.spark.read.text(self._history(name)).agg(F.max("value")).first()[0]
        except AnalysisException:
            return False
        if last is None:
            return False
        self.point(name, json.loads(last)[1])
        return True

    def folders(self, name: str) -> list[str]:
        """Folders that hold the current version, none for a table that doesn't exist."""
        if not self.recover(name):
            return []
        properties = {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()}
        return json.loads(properties[_FOLDERS])

    def new_folder(self, name: str) -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{self.location}/{name}/version-{stamp}-{uuid.uuid4().hex[:8]}"

    def publish(self, df: DataFrame, name: str, *, comment: str | None = None,
                column_comments: dict[str, str] | None = None,
                partition_by: Iterable[str] = (),
                checks: Iterable[Callable[[DataFrame], None]] = (),
                keep_pointer: bool = False) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and switch the table to it.

        Each check receives the written data and raises :class:`CheckFailed` to
        stop the publication.  Comments come from :data:`TABLE_NOTES` unless given.
        With ``keep_pointer`` the location of the new version is also recorded next to
        the table, so :meth:`recover` can register it again from another session.  Returns the published table.
        """
        partition_by = list(partition_by)
        path = self.new_folder(name)
        if partition_by:
            # Rebalance on the partition columns lets adaptive execution size the
            # output files (hot values split, small ones merged); each task then
            # writes one partition value after another.
            df = df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        staged = self.spark.read.parquet(path)
        for check in checks:
            check(staged)
        self.point(name, [path], comment, column_comments, keep_pointer)
        return self.read(name)

    def append(self, df: DataFrame, name: str, *, comment: str | None = None) -> DataFrame:
        """Add the rows of ``df`` to the table, writing only them; without rows the version
        stays.  After ``MOST_FOLDERS`` appends all rows are written together once."""
        held = self.folders(name)
        path = self.new_folder(name)
        df.write.parquet(path)
        if held and self.spark.read.schema(df.schema).parquet(path).isEmpty():
            return self.read(name)
        if len(held) >= MOST_FOLDERS:
            return self.publish(self.spark.read.parquet(*held, path), name, comment=comment)
        self.point(name, [*held, path], comment)
        return self.read(name)

    def point(self, name: str, folders: Sequence[str], comment: str | None = None,
              column_comments: dict[str, str] | None = None, keep_pointer: bool = False) -> None:
        """Make the Parquet folders the current version of ``name``, in one step.

        Several folders must lie in the table's own."""
        noted, notes = TABLE_NOTES.get(name, (None, {}))
        comment, notes = comment or noted, column_comments or notes
        own = f"{self.location}/{name}/"
        path = folders[0] if len(folders) == 1 else f"{own}{{{','.join(f.removeprefix(own) for f in folders)}}}"
        columns = ", ".join(f"`{c}`" + (f" COMMENT {_quote(notes[c])}" if c in notes else "")
                            for c in self.spark.read.parquet(path).columns)
        text = f" COMMENT {_quote(comment)}" if comment else ""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} ({columns}){text} TBLPROPERTIES ('{_FOLDERS}' = "
                       f"{_quote(json.dumps(list(folders)))}) AS SELECT * FROM parquet.`{path}`")
        if keep_pointer:
            # Added, not replaced, so that at any moment the last whole entry is valid.
            stamp = _dt.datetime.now(_dt.timezone.utc).isoformat(timespec="microseconds")
            self.spark.createDataFrame([(json.dumps([stamp, list(folders)]),)], "value string").coalesce(1).write.mode("append").text(
                self._history(name))
