"""Versioned Parquet tables with atomic upserts for streaming and incremental jobs.

Plain Parquet supports neither row updates nor atomic overwrites. Each commit is therefore written
to a versioned subfolder (a *part*) and becomes visible only once Spark adds its ``_SUCCESS``
marker, so an interruption leaves either the old or the new version. Rewriting a version overwrites
that commit, which makes micro-batch replays idempotent. Assumes a single writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.operators.columns import create_literal_df
from rollbook.operators.duplicates import keep_first
from rollbook.operators.joins import anti_join, fits_broadcast, semi_join
from rollbook.operators.sieves import BloomPrefilter, should_prefilter
from rollbook.sources.folders import Folder

# Every CHANGES_PER_COMPACTION commits, a keyed table is compacted into a snapshot if its deltas
# have reached COMPACTION_RATIO of the base size. This keeps the amortized cost of a commit
# proportional to the delta rather than the table. Tables without keys use tiered compaction:
# that many deltas are merged into one folder, that many merged folders into one, and so on.
CHANGES_PER_COMPACTION = 16
COMPACTION_RATIO = 0.25

_CHANGE = "change"
_WHOLE = "whole"
_SINCE = "since"


def _first_version(part: tuple[int, str]) -> int:
    """Return the earliest version covered by a part."""
    version, kind = part
    return (
        version
        if kind == _CHANGE
        else 0 if kind == _WHOLE else int(kind.removeprefix(_SINCE))
    )


class VersionedTable:
    """A table stored in ``folder`` as a sequence of versioned commits.

    Without ``keys``, commits append rows. With ``keys``, the table keeps one row per key: the
    latest written or, if ``lowest`` names a column, the row with the minimum value in it.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        keys: Sequence[str] = (),
        lowest: str | None = None,
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.lowest = lowest
        self._own_parts: set[tuple[int, str]] = set()

    def _parts(self) -> list[tuple[int, str]]:
        split_names = [name.partition("-") for name in self.folder.finished_writes()]
        return [(int(version), kind) for version, _, kind in split_names]

    def _folder_of(self, part: tuple[int, str]) -> Folder:
        return self.folder / "{:012d}-{}".format(*part)

    def _live_parts(self, version: int | None) -> list[tuple[int, str]]:
        """Return the parts needed to read ``version``, excluding those superseded by then."""
        live_parts = []
        for part in reversed(self._parts()):
            is_visible = version is None or part[0] <= version
            if is_visible and (
                not live_parts or part[0] < _first_version(live_parts[-1])
            ):
                live_parts.append(part)
        return live_parts[::-1]

    def _scan(self, parts: Sequence[tuple[int, str]]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_deleted", "boolean")
            .add("_version", "long")
        )
        if not parts:
            return create_literal_df(self.folder.spark, [], schema)
        paths = [self._folder_of(part).path for part in parts]
        return self.folder.spark.read.schema(schema).parquet(*paths)

    def _merge(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge to one row per key. For large deltas, shuffle only likely duplicate keys."""
        combined_df = base_df.union(changes_df)
        if fits_broadcast(changes_df.select(*self.keys)) or not should_prefilter(
            combined_df
        ):
            return self._winners(base_df, changes_df)
        bloom = BloomPrefilter.of_repeats(combined_df, self.keys)
        _, unique_df = bloom.split(combined_df)
        return unique_df.union(
            self._winners(bloom.caught(base_df), bloom.caught(changes_df))
        )

    def _winners(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Upsert changes into the base, deduplicating only the keys present in ``changes_df``."""
        if self.lowest:
            matched_df = semi_join(base_df, changes_df, self.keys, null_safe=True)
            upserts_df = keep_first(
                changes_df.unionByName(matched_df), self.keys, self.lowest
            )
        else:
            upserts_df = keep_first(changes_df, self.keys, -F.col("_version"))
        return anti_join(base_df, changes_df, self.keys, null_safe=True).unionByName(
            upserts_df
        )

    def _write(
        self, part: tuple[int, str], rows: DataFrame, deleted: DataFrame | None
    ) -> None:
        output_df = rows.to(self.schema).withColumn("_deleted", F.lit(False))
        if deleted is not None:
            output_df = output_df.union(
                deleted.to(self.schema).withColumn("_deleted", F.lit(True))
            )
        if not self._folder_of(part).exists():
            self._own_parts.add(part)
        writer = output_df.withColumn(
            "_version", F.lit(part[0]).cast("long")
        ).write.mode("overwrite")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(self._folder_of(part).path)

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((version for version, _ in self._parts()), default=-1)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: the latest)."""
        parts = self._live_parts(version)
        if self.keys and len(parts) > 1:
            df = self._merge(self._scan(parts[:1]), self._scan(parts[1:]))
        else:
            df = self._scan(parts)
        return df.where("NOT _deleted").select(*self.schema.names)

    def change(self, version: int) -> DataFrame:
        """Return the rows written by one ``commit``, with a boolean ``deleted`` column."""
        df = self._scan([(version, _CHANGE)])
        return df.select(*self.schema.names, F.col("_deleted").alias("deleted"))

    def replace(self, version: int, rows: DataFrame) -> None:
        """Overwrite the table by writing ``rows`` as a full snapshot at ``version``."""
        self._write((version, _WHOLE), rows, None)
        self._remove_superseded(version - 1)

    def _superseded(self, version: int) -> set[tuple[int, str]]:
        return {part for part in self._parts() if part[0] <= version} - {
            *self._live_parts(version)
        }

    def _remove_superseded(self, version: int) -> None:
        """Delete parts created by this instance that are not needed from ``version`` onward."""
        for part in self._superseded(version) & self._own_parts:
            self._folder_of(part).remove()
            self._own_parts.remove(part)

    def leftovers(self) -> list[str]:
        """Return the folders that the last two versions do not need and that are safe to delete.

        A run only cleans up its own writes, so each restart leaves a few stale folders.
        """
        return [
            self._folder_of(part).path
            for part in sorted(self._superseded(self.version() - 1))
        ]

    def commit(
        self, version: int, rows: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Append or upsert ``rows`` and remove ``deleted``. Keys must be unique within a commit."""
        # Compact only up to the previous version, since the current one may still be replayed.
        # Folders superseded by compaction are retained temporarily for in-flight readers.
        if not self.keys:
            self._merge_appends(version)
        elif self._needs_compaction(version - 1):
            self.replace(version - 1, self.read(version - 1))
        self._write((version, _CHANGE), rows, deleted)

    def _merge_appends(self, version: int) -> None:
        """Compact appends in tiers to keep the folder count logarithmic in the commit count."""
        span = 1
        while version and version % (span * CHANGES_PER_COMPACTION) == 0:
            span *= CHANGES_PER_COMPACTION
        if span > 1:
            parts = [
                part
                for part in self._live_parts(version - 1)
                if part[0] >= version - span
            ]
            if len(parts) > 1:
                compacted_part = version - 1, f"{_SINCE}{_first_version(parts[0])}"
                self._write(
                    compacted_part, self._scan(parts).where("NOT _deleted"), None
                )
        elif version % CHANGES_PER_COMPACTION == 1:
            self._remove_superseded(version - 1)

    def _needs_compaction(self, version: int) -> bool:
        parts = self._live_parts(version)
        if len(parts) <= 1 or (len(parts) - 1) % CHANGES_PER_COMPACTION:
            return False
        base_part, *change_parts = parts
        changed_bytes = sum(self._folder_of(part).size() for part in change_parts)
        return changed_bytes >= COMPACTION_RATIO * self._folder_of(base_part).size()
