"""Versioned Parquet tables with atomic commits.

Overwriting a directory deletes the old rows before the new ones exist, and a table cannot be
overwritten by a query that reads it. Each write therefore goes to a new version directory, along
with a manifest of the directories that make up the table, and is committed by a marker file::

    measures/00000001/part=202401/    full load, with one subdirectory per partition
    measures/00000002/_PUBLISHED      upsert: only the new rows, merged on read
    measures/00000003/                interrupted or failed its audit; ignored

Nothing is deleted here, so readers of older snapshots are unaffected. Each table supports only one
writer at a time.
"""

import dataclasses
import json
import posixpath
import uuid
from collections.abc import Callable, Collection, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doortime.operators.frames import (
    null_safe_join,
    create_empty_df,
    prefilter_by_keys,
    union_by_name,
)
from doortime.session import bounded_tasks, stored_bytes
from doortime.sources.files import Location, join

Audit = Callable[[DataFrame], object]

#: Compact a partition into a single directory after this many appends or upserts.
COMPACT_AFTER = 32

#: Spark broadcasts the keys of upserts up to this size. Above it, readers prefilter the base rows.
SIFT_ABOVE_BYTES = 2**20

_PUBLISHED = "_PUBLISHED"
_MANIFEST_FILE = "_contents.json"
_PARTITION_COLUMN = "part"
_UNPARTITIONED_LABEL = "all"


class Release:
    """Context manager that commits writes to multiple tables atomically via a shared marker.

    Tables opened with the release can read its uncommitted writes. If the block raises, the writes
    never become visible to other readers.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.marker = Location(spark, join(folder, "_releases", uuid.uuid4().hex))

    def __enter__(self) -> "Release":
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None:
            self.marker.create_marker()


@dataclasses.dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version. Directory paths are relative to the table root."""

    partition: str | None
    id: str = ""
    release: str | None = None
    types: dict[str, str] = dataclasses.field(default_factory=dict)
    first_written: dict[str, str] = dataclasses.field(default_factory=dict)
    parts: dict[str, list[str]] = dataclasses.field(default_factory=dict)
    upserts: Sequence[str] = ()
    key: Sequence[str] = ()
    precedence: Sequence[str] = ()

    @property
    def label(self) -> Column:
        return (
            F.expr(self.partition).cast("string")
            if self.partition
            else F.lit(_UNPARTITIONED_LABEL)
        )

    def settled(self, labels: Collection[str] | None = None) -> list[str]:
        return list(
            chain(
                *[self.parts.get(label, []) for label in sorted(labels or self.parts)]
            )
        )

    def one_row_per_key(self, settled: str, recent: str) -> str:
        """Build SQL that merges upserts into the base relation, sorting only the upserted keys."""
        columns = ", ".join(self.types)
        key = ", ".join(self.key)
        join_condition = " AND ".join(f"s.{name} <=> r.{name}" for name in self.key)
        order_by = ", ".join(
            f"{term} NULLS LAST" for term in [*self.precedence, "_upsert DESC"]
        )
        candidates = f"SELECT {columns}, _upsert FROM {recent}"
        if self.precedence:
            candidates += f" UNION ALL SELECT {columns}, NULL FROM {settled} s"
            candidates += f" SEMI JOIN {recent} r ON {join_condition}"
        return f"""
            SELECT {columns} FROM {settled} s ANTI JOIN {recent} r ON {join_condition}
            UNION ALL
            SELECT {columns} FROM (
                SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) _at
                FROM ({candidates})
            ) WHERE _at = 1"""


class StoredTable:
    """A versioned Parquet table rooted at ``path``.

    ``partition`` is a low-cardinality, non-null integer SQL expression. It takes effect on the next
    :meth:`replace`, which writes one subdirectory per value. Later writes reuse that partitioning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: str | None = None,
        release: Release | None = None,
    ):
        self.spark = spark
        self._root = Location(spark, path)
        self._partition = partition
        self._release = release and posixpath.relpath(
            release.marker.uri, self._root.uri
        )

    def exists(self) -> bool:
        return self.version() is not None

    def version(self) -> str | None:
        """Return the version ID, which changes on every write, or None if nothing is published."""
        manifest = self._find_current()
        return manifest and manifest.id

    def folders(self) -> list[str]:
        """Return the version directories that contain the current snapshot's data files."""
        manifest = self._find_current()
        names = [*manifest.settled(), *manifest.upserts] if manifest else []
        return sorted({join(self._root.uri, name.partition("/")[0]) for name in names})

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._rows(self._current())

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of ``df`` belong to, pruning all others."""
        manifest = self._current()
        return self._rows(manifest, _get_partition_labels(manifest, df))

    def key_counts(
        self, key: Sequence[str], partitions_of: DataFrame | None = None
    ) -> DataFrame:
        """Return the row ``count`` per key in the current snapshot, scanning each file once.

        ``partitions_of`` prunes partitions as in :meth:`read_partitions_of`.
        """
        manifest = self._current()
        labels = (
            None
            if partitions_of is None
            else _get_partition_labels(manifest, partitions_of)
        )
        return self._key_counts(manifest, key, labels)

    def upserted_since(self, folders: Collection[str]) -> DataFrame | None:
        """Return the current rows for keys upserted since the version with these :meth:`folders`.

        All other rows are unchanged since that version. Returns None if any later write was not an
        upsert.
        """
        manifest = self._current()
        new_dirs = [
            name
            for name in manifest.upserts
            if join(self._root.uri, name) not in folders
        ]
        expected = {*folders, *(join(self._root.uri, name) for name in new_dirs)}
        if expected != set(self.folders()):
            return None
        written = self._scan(manifest, new_dirs)
        if len(new_dirs) <= 1 and not manifest.precedence:
            return written
        # Some upserted rows may be superseded by another row with the same key.
        keys = written.select(*manifest.key)
        return null_safe_join(self._rows(manifest), keys, manifest.key, "left_semi")

    def as_sql(self) -> str:
        """Return a SQL query equivalent to :meth:`read` that selects directly from the files."""
        manifest = self._current()

        def build_select(folder: str) -> str:
            columns = [
                (
                    name
                    if manifest.first_written[name] <= folder
                    else f"CAST(NULL AS {dtype}) {name}"
                )
                for name, dtype in manifest.types.items()
            ]
            path = join(self._root.uri, folder).replace("`", "``")
            return (
                f"SELECT {', '.join(columns)}, '{folder}' _upsert FROM parquet.`{path}`"
            )

        base_sql, upserts_sql = (
            f"({' UNION ALL '.join(map(build_select, folders))})"
            for folders in (manifest.settled(), manifest.upserts)
        )
        if manifest.upserts:
            return manifest.one_row_per_key(base_sql, upserts_sql)
        return f"SELECT {', '.join(manifest.types)} FROM {base_sql}"

    def replace(self, df: DataFrame, audit: Audit | None = None) -> DataFrame:
        """Atomically overwrite the table with ``df`` and return the written rows.

        ``audit`` receives the written rows before commit. If it raises, the table is unchanged.
        """
        return self._add(df, _Manifest(self._partition), audit)

    def seed(self, df: DataFrame) -> DataFrame:
        """Initialize the table from ``df`` if it does not exist, and return its current rows."""
        return self.read() if self.exists() else self.replace(df)

    def append(self, df: DataFrame, audit: Audit | None = None) -> DataFrame:
        """Append ``df`` without modifying existing files, and return the written rows."""
        return self._add(df, self._compact_if_due(), audit)

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        precedence: Sequence[str] = (),
        audit: Audit | None = None,
    ) -> DataFrame:
        """Upsert rows with unique keys using merge-on-read, and return the written rows.

        Readers see one row per key: the first when ordered by ``precedence``, such as
        ``["version DESC"]``, with nulls last and ties broken by the latest write. New columns are
        added to the schema. Before commit, ``audit`` receives the post-upsert :meth:`key_counts` of
        the affected partitions.
        """
        merge_config = {"key": list(key), "precedence": list(precedence)}
        manifest = self._current()
        manifest = self._compact_if_due(
            dataclasses.replace(manifest, **merge_config) != manifest
        )
        name, manifest = self._next_folder(df, manifest)
        df.write.parquet(join(self._root.uri, name))
        manifest = dataclasses.replace(
            manifest, upserts=[*manifest.upserts, name], **merge_config
        )
        written = self._scan(manifest, [name])
        if audit:
            audit(
                self._key_counts(
                    manifest, key, _get_partition_labels(manifest, written)
                )
            )
        self._publish(name, manifest)
        return written

    def _add(
        self, df: DataFrame, manifest: _Manifest, audit: Audit | None
    ) -> DataFrame:
        name, manifest = self._next_folder(df, manifest)
        folder, added = self._root / name, {}
        if manifest.partition:
            # Each task sorts its rows by partition value, and integers sort faster than strings.
            with bounded_tasks(df):
                with_partition = df.withColumn(
                    _PARTITION_COLUMN, F.expr(manifest.partition)
                )
                with_partition.write.parquet(folder.uri, partitionBy=_PARTITION_COLUMN)
            subdirs = (
                subdir
                for subdir in folder.child_names()
                if subdir.startswith(f"{_PARTITION_COLUMN}=")
            )
            added = {subdir.partition("=")[2]: join(name, subdir) for subdir in subdirs}
            # Even an empty table needs a file so that SQL queries can infer its schema.
            df = df.limit(0)
        if not added:
            df.write.parquet(folder.uri, mode="append")
            added = {_UNPARTITIONED_LABEL: name}
        updated = {
            label: [*manifest.parts.get(label, []), path]
            for label, path in added.items()
        }
        written = self._scan(manifest, list(added.values()))
        if audit:
            audit(written)
        self._publish(
            name, dataclasses.replace(manifest, parts=manifest.parts | updated)
        )
        return written

    def _compact_if_due(self, merge_config_changed: bool = False) -> _Manifest:
        """Compact affected partitions after too many writes or a change of key or precedence."""
        manifest = self._current()
        due = {
            label
            for label, folders in manifest.parts.items()
            if len(folders) > COMPACT_AFTER
        }
        if not due and len(manifest.upserts) < (
            1 if merge_config_changed else COMPACT_AFTER
        ):
            return manifest
        due |= _get_partition_labels(manifest, self._scan(manifest, manifest.upserts))
        retained = {
            label: folders
            for label, folders in manifest.parts.items()
            if label not in due
        }
        base_manifest = dataclasses.replace(manifest, parts=retained, upserts=[])
        self._add(self._rows(manifest, due), base_manifest, None)
        return self._current()

    def _rows(
        self, manifest: _Manifest, labels: Collection[str] | None = None
    ) -> DataFrame:
        base = self._scan(manifest, manifest.settled(labels))
        if not manifest.upserts:
            return base
        upserts = self._recent(manifest, labels)
        query = manifest.one_row_per_key("{settled}", "{recent}")
        if stored_bytes(upserts) <= SIFT_ABOVE_BYTES:
            return self.spark.sql(query, settled=base, recent=upserts)
        candidates, unmatched = prefilter_by_keys(base, upserts.select(*manifest.key))
        return union_by_name(
            [self.spark.sql(query, settled=candidates, recent=upserts), unmatched]
        )

    def _key_counts(
        self, manifest: _Manifest, key: Sequence[str], labels: Collection[str] | None
    ) -> DataFrame:
        if not manifest.upserts or set(key) != set(manifest.key):
            return self._rows(manifest, labels).groupBy(*key).count()
        # An upserted key always resolves to exactly one row, so the merge join can be skipped.
        count = F.when(F.count("_upsert") > 0, 1).otherwise(F.count("*"))
        versions = [
            self._scan(manifest, manifest.settled(labels)),
            self._recent(manifest, labels),
        ]
        return union_by_name(versions).groupBy(*key).agg(count.alias("count"))

    def _recent(self, manifest: _Manifest, labels: Collection[str] | None) -> DataFrame:
        upserts = union_by_name(
            self._scan(manifest, [name]).withColumn("_upsert", F.lit(name))
            for name in manifest.upserts
        )
        return upserts.filter(manifest.label.isin(*labels)) if labels else upserts

    def _scan(self, manifest: _Manifest, folders: Sequence[str]) -> DataFrame:
        schema = ", ".join(f"{name} {dtype}" for name, dtype in manifest.types.items())
        paths = [join(self._root.uri, folder) for folder in folders]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _next_folder(self, df: DataFrame, manifest: _Manifest) -> tuple[str, _Manifest]:
        """Return the next version directory name and the manifest with ``df``'s schema merged."""
        name = f"{int(max(self._folder_names(), default=0)) + 1:08d}"
        types = manifest.types | dict(df.dtypes)
        first_written = dict.fromkeys(types, name) | manifest.first_written
        return name, dataclasses.replace(
            manifest, types=types, first_written=first_written
        )

    def _publish(self, name: str, manifest: _Manifest) -> None:
        manifest = dataclasses.replace(
            manifest, id=uuid.uuid4().hex, release=self._release
        )
        (self._root / name / _MANIFEST_FILE).write_text(
            json.dumps(dataclasses.asdict(manifest))
        )
        (self._root / name / _PUBLISHED).create_marker()

    def _current(self) -> _Manifest:
        manifest = self._find_current()
        if manifest is None:
            raise FileNotFoundError(f"No table has been published at {self._root.uri}")
        return manifest

    def _find_current(self) -> _Manifest | None:
        for name in reversed(self._folder_names()):
            if (self._root / name / _PUBLISHED).exists():
                manifest = _Manifest(
                    **json.loads((self._root / name / _MANIFEST_FILE).read_text())
                )
                release = manifest.release
                if release in (None, self._release) or (self._root / release).exists():
                    return manifest
        return None

    def _folder_names(self) -> list[str]:
        return [name for name in self._root.child_names() if name.isdigit()]


def _get_partition_labels(manifest: _Manifest, df: DataFrame) -> set[str]:
    """Return the distinct partition labels of ``df``, always including the unpartitioned label."""
    label_rows = (
        df.select(manifest.label).distinct().collect() if manifest.partition else []
    )
    return {_UNPARTITIONED_LABEL, *(label for (label,) in label_rows)}
