"""Parquet tables with atomic commits."""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quartercast.functions.literals import create_literal_df
from quartercast.sources.files import OwnedFolder, SharedPath
from quartercast.sources.journal import JournalEntry, Journal

MAX_SEGMENTS = 8
MAX_LOOKUPS = 8192
LOOKUPS_PER_SCAN = 512
# Minimum table size per scan for data skipping to outweigh the planning cost of extra scans.
BYTES_PER_SCAN = 256 << 20

_ROWS_PER_PAGE = 200
_HASH = "_index_hash"
_SEGMENT = "_segment"


class BatchId(NamedTuple):
    """Idempotency key for a write. Batch numbers increase monotonically per writer."""

    writer: str
    number: int


@dataclass(frozen=True)
class _TableManifest:
    """Metadata for one table version, as stored in a journal entry."""

    schema: dict[str, Any] | None
    key: list[str]
    index: list[str]
    segments: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)


class StoredTable:
    """A versioned table made of Parquet directories (segments) tracked by a journal.

    ``mode("overwrite")`` deletes the old files before the new ones exist, and ``mode("append")``
    duplicates rows when a job is retried. Here each write creates a new segment and then commits
    it, so readers see either the old or the new snapshot, and write cost scales with the rows
    written. Earlier versions stay readable until the writer that created them calls ``expire``.

    The options below apply to new tables; an existing table keeps those of its first write.

    Args:
        schema: DDL schema string. Only needed to read a table before its first write.
        key: Upsert key. If set, ``add`` replaces all stored rows whose key matches an incoming row.
        index: Columns whose hash determines each segment's sort order, used by ``read_near``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        *,
        key: Sequence[str] = (),
        index: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._journal = Journal(spark, f"{path}/journal")
        self._written: list[OwnedFolder] = []
        self._blank = _TableManifest(
            schema=StructType.fromDDL(schema).jsonValue() if schema else None,
            key=list(key),
            index=list(index),
        )

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        return self._journal.latest().number

    def folders(self) -> list[str]:
        """Return the segment paths of the current version."""
        return [
            self._folder(name) for name in self._layout(self._journal.latest()).segments
        ]

    def obsolete_folders(self, keep: Iterable[int] = ()) -> list[str]:
        """Return segment paths not referenced by the current version or any version in ``keep``."""
        current_version = self.version()
        unreferenced = self._segments(range(current_version)) - self._segments(
            [current_version, *keep]
        )
        folders = sorted(map(self._folder, unreferenced))
        return [
            folder for folder in folders if SharedPath(self._spark, folder).exists()
        ]

    def expire(self, keep: Iterable[int] = ()) -> None:
        """Delete superseded segments written by this instance.

        Segments of the previous version are retained for active readers, as are those of the
        versions in ``keep``. Segments written by other runs are never deleted; use
        ``obsolete_folders`` to list them.
        """
        current_version = self.version()
        retained = self._segments([current_version, max(current_version - 1, 0), *keep])
        for segment in [
            segment for segment in self._written if segment.name not in retained
        ]:
            segment.remove()
            self._written.remove(segment)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at the given version, defaulting to the latest."""
        return self._rows(self._layout(self._journal.entry(version)))

    def read_near(self, lookup_df: DataFrame) -> DataFrame:
        """Read a superset of the rows that match the ``index`` values in ``lookup_df``.

        Parquet statistics narrow each lookup to about one small page per segment, regardless of
        table size. Adjacent hashes share a scan, which skips files outside their range. Falls back
        to a full scan for more than ``MAX_LOOKUPS`` values, or too many for the table's size.
        """
        layout = self._layout(self._journal.latest())
        hashes = (
            lookup_df.select(F.xxhash64(*layout.index))
            .distinct()
            .limit(MAX_LOOKUPS + 1)
            .collect()
        )
        predicates = [f"{_HASH} = {value}L" for (value,) in sorted(hashes)] or ["false"]
        scans = [
            predicates[i : i + LOOKUPS_PER_SCAN]
            for i in range(0, len(predicates), LOOKUPS_PER_SCAN)
        ]
        prefer_full_scan = (
            len(scans) > 1 and sum(self._sizes(layout)) < len(scans) * BYTES_PER_SCAN
        )
        if len(hashes) > MAX_LOOKUPS or prefer_full_scan:
            return self._rows(layout)
        return self._rows(layout, [F.expr(_build_or_predicate(scan)) for scan in scans])

    def overwrite(self, df: DataFrame) -> int:
        """Replace all rows and return the new version."""
        entry = self._journal.latest()
        layout = replace(self._layout(entry), schema=df.schema.jsonValue())
        return self._commit(replace(layout, segments=[self._write(df, layout)]), entry)

    def add(self, df: DataFrame, batch_id: BatchId | None = None) -> int:
        """Append rows, or upsert them if the table has a key, and return the new version."""
        entry = self._journal.latest()
        layout = self._layout(entry)
        if batch_id:
            if batch_id.number <= layout.batches.get(batch_id.writer, -1):
                return entry.number
            layout = replace(
                layout, batches={**layout.batches, batch_id.writer: batch_id.number}
            )
        layout = replace(layout, schema=layout.schema or df.schema.jsonValue())
        layout = replace(layout, segments=[*layout.segments, self._write(df, layout)])
        return self._commit(self._compacted(layout), entry)

    def _layout(self, entry: JournalEntry) -> _TableManifest:
        return _TableManifest(**entry.content) if entry.content else self._blank

    def _segments(self, versions: Iterable[int]) -> set[str]:
        layouts = [self._layout(self._journal.entry(version)) for version in versions]
        return {segment for layout in layouts for segment in layout.segments}

    def _commit(self, layout: _TableManifest, after: JournalEntry) -> int:
        return self._journal.record(asdict(layout), after).number

    def _folder(self, segment: str) -> str:
        return f"{self._path}/segments/{segment}"

    def _sizes(self, layout: _TableManifest) -> list[int]:
        return [
            SharedPath(self._spark, self._folder(name)).size()
            for name in layout.segments
        ]

    def _write(self, df: DataFrame, layout: _TableManifest) -> str:
        segment = OwnedFolder(self._spark, f"{self._path}/segments", "rows")
        projected_df = df.select(StructType.fromJson(layout.schema).names)
        if layout.index:
            # The second range partitioning column spreads a skewed key across several files.
            hashed_df = projected_df.withColumn(_HASH, F.xxhash64(*layout.index))
            partitioned_df = hashed_df.repartitionByRange(
                _HASH, F.xxhash64(*projected_df.columns)
            )
            writer = partitioned_df.sortWithinPartitions(_HASH).write
            writer = writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
        else:
            writer = projected_df.write
        writer.parquet(str(segment))
        self._written.append(segment)
        return segment.name

    def _rows(
        self, layout: _TableManifest, predicates: Sequence[Column] = ()
    ) -> DataFrame:
        if layout.schema is None:
            raise FileNotFoundError(f"Nothing has been stored at {self._path}")
        schema = StructType.fromJson(layout.schema)
        if not layout.segments:
            return create_literal_df(self._spark, [], schema)
        reader = self._spark.read.schema(
            StructType.fromJson(layout.schema).add(_HASH, "long")
        )
        segment_dfs = [
            reader.parquet(self._folder(segment)).withColumn(
                _SEGMENT, F.lit(segment_number)
            )
            for segment_number, segment in enumerate(layout.segments)
        ]
        if predicates:
            segment_dfs = [
                reduce(DataFrame.union, map(df.where, predicates)) for df in segment_dfs
            ]
        if layout.key and len(segment_dfs) > 1:
            segment_dfs = [
                _drop_superseded_rows(segment_dfs[:-1], segment_dfs[1:], layout.key),
                segment_dfs[-1],
            ]
        return reduce(DataFrame.union, segment_dfs).select(schema.names)

    def _compacted(self, layout: _TableManifest) -> _TableManifest:
        """Compact the newest segments if over ``MAX_SEGMENTS``, stopping at a much larger one."""
        if len(layout.segments) <= MAX_SEGMENTS:
            return layout
        sizes = self._sizes(layout)
        start = len(sizes) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        compacted_segment = self._write(
            self._rows(replace(layout, segments=layout.segments[start:])), layout
        )
        return replace(layout, segments=[*layout.segments[:start], compacted_segment])


def _drop_superseded_rows(
    older_dfs: list[DataFrame], newer_dfs: list[DataFrame], key: list[str]
) -> DataFrame:
    """Return rows from the older segments whose key does not appear in a later segment.

    Uses an outer join because the optimizer would repeat an anti-join for every segment.
    """
    latest_segment_df = (
        reduce(DataFrame.union, newer_dfs)
        .groupBy(key)
        .agg(F.max(_SEGMENT).alias("_last"))
    )
    df = reduce(DataFrame.union, older_dfs)
    is_current = F.col(_SEGMENT) >= F.zeroifnull("_last")
    return df.join(latest_segment_df, key, "left").filter(is_current).select(df.columns)


def _build_or_predicate(predicates: list[str]) -> str:
    """Combine predicates into a balanced OR tree, as Parquet skips no pages for a long IN list."""
    if len(predicates) == 1:
        return predicates[0]
    mid = len(predicates) // 2
    return f"({_build_or_predicate(predicates[:mid])} OR {_build_or_predicate(predicates[mid:])})"
