"""A keyed, merge-on-read Parquet table that supports upserts without full rewrites.

Each upsert writes only its changed rows as a new part, then creates a commit marker. Readers see
only committed parts and take each key from the latest part that contains it. Upserts are therefore
atomic and idempotent, and their cost is proportional to the changed rows. Multiple writers are
supported, but must not write concurrently.
"""

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartscore.operators.skew import key_filter
from cartscore.session import create_small_df
from cartscore.sources.folders import (
    create_marker,
    list_names,
    validate_overwrite_path,
    size_in_bytes,
)

_MANAGED_NAME_PATTERN = re.compile(r"(\d+-\d+|_commits)$")
_REPLACEMENT = "replacement"
_COMPACTION = "compaction"


class BatchId(NamedTuple):
    """Identifies an upsert by its writer, such as a stream, and a zero-based sequence number."""

    writer: str
    number: int


class _Part(NamedTuple):
    """A folder with the changes for a range of versions, as recorded in its commit marker."""

    first: int
    last: int
    kind: str
    batch: BatchId

    @classmethod
    def of_marker(cls, name: str) -> "_Part":
        first, last, kind, writer, number = name.split("+")
        return cls(int(first), int(last), kind, BatchId(writer, int(number)))

    @property
    def marker(self) -> str:
        return "_commits/" + "+".join(
            map(str, (self.first, self.last, self.kind, *self.batch))
        )

    def __str__(self) -> str:
        return f"{self.first}-{self.last}"


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per non-null `key`. Upserts must match the stored table's `kind`."""

    spark: SparkSession
    folder: str
    key: str
    schema: StructType | str
    kind: str = "rows"
    most_parts: int = 16

    def next_version(self) -> int:
        """Return the next version, which is the number of committed overwrites and upserts."""
        return max((part.last + 1 for part in self._committed_parts()), default=0)

    def holds_plain_files(self) -> bool:
        """Return whether the folder contains data that is not managed by this class."""
        names = list_names(self.spark, self.folder)
        return any(
            not (name.startswith(("_", ".")) or _MANAGED_NAME_PATTERN.match(name))
            for name in names
        )

    def batches(self) -> set[BatchId]:
        """Return the batch IDs of the upserts committed since the last overwrite."""
        parts = self._committed_parts()
        base_version = max(
            (part.last for part in parts if part.batch.writer == _REPLACEMENT),
            default=-1,
        )
        return {part.batch for part in parts if part.last > base_version} - {
            BatchId(_COMPACTION, 0)
        }

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table. Readers see the previous version until the commit."""
        validate_overwrite_path(self.spark, self.folder, _MANAGED_NAME_PATTERN)
        self._commit(
            rows, _Part(0, self.next_version(), self.kind, BatchId(_REPLACEMENT, 0))
        )

    def needs(self, batch_id: BatchId) -> bool:
        """Return whether a batch still needs to be committed.

        Raises ValueError if the table kind differs or the writer's previous batch is missing.
        """
        stored_kinds = {part.kind for part in self._live_parts()}
        if not stored_kinds and self.holds_plain_files():
            stored_kinds = {"a plain table"}
        if other_kinds := stored_kinds - {self.kind}:
            raise ValueError(
                f"{self.folder} can't be continued: it holds {other_kinds.pop()}, not {self.kind}."
            )
        committed_ids = self.batches()
        if (
            batch_id.number
            and batch_id._replace(number=batch_id.number - 1) not in committed_ids
        ):
            raise ValueError(
                f"{self.folder} can't be continued: it lacks the previous batch of {batch_id.writer}."
            )
        return batch_id not in committed_ids

    def upsert(self, rows: DataFrame, batch_id: BatchId) -> None:
        """Upsert rows, which must be unique by key. Skip the batch if it is already committed."""
        if self.needs(batch_id):
            version = self.next_version()
            self._commit(rows, _Part(version, version, self.kind, batch_id))
            self._compact()

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._merged(self._live_parts())

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows for the given keys, possibly with a few false positives.

        All other rows are filtered out before the shuffle.
        """
        parts = self._live_parts()
        filtered_df = key_filter(keys_df, self.key)(self._read(parts))
        return self._newest(filtered_df) if len(parts) > 1 else filtered_df

    def superseded(self) -> list[str]:
        """List the markers and folders that are no longer read, for a retention job to expire."""
        parts = sorted(set(self._committed_parts()) - set(self._live_parts()))
        return [
            f"{self.folder}/{path}" for part in parts for path in (part.marker, part)
        ]

    def _compact(self) -> None:
        """Compact the latest parts, skipping leading parts larger than all later ones combined."""
        parts = self._live_parts()
        if len(parts) <= self.most_parts:
            return
        sizes = [size_in_bytes(self.spark, f"{self.folder}/{part}") for part in parts]
        while len(parts) > 2 and sizes[0] > sum(sizes[1:]):
            parts, sizes = parts[1:], sizes[1:]
        compacted_part = _Part(
            parts[0].first, parts[-1].last, self.kind, BatchId(_COMPACTION, 0)
        )
        self._commit(self._merged(parts), compacted_part)

    def _commit(self, rows: DataFrame, part: _Part) -> None:
        # Sort large parts by key so that `near` can skip most of their files.
        if part.batch.writer in (_REPLACEMENT, _COMPACTION):
            rows = rows.orderBy(self.key)
        rows.write.parquet(f"{self.folder}/{part}", mode="overwrite")
        create_marker(self.spark, f"{self.folder}/{part.marker}")

    def _committed_parts(self) -> list[_Part]:
        return [
            *map(_Part.of_marker, list_names(self.spark, f"{self.folder}/_commits"))
        ]

    def _live_parts(self) -> list[_Part]:
        live_parts: list[_Part] = []
        for part in sorted(
            self._committed_parts(), key=lambda part: (part.first, -part.last)
        ):
            if not live_parts or part.first > live_parts[-1].last:
                live_parts.append(part)
        return live_parts

    def _read(self, parts: list[_Part]) -> DataFrame:
        """Read the given parts in a single scan, so that a filter on them is built only once."""
        if not parts:
            return create_small_df(self.spark, [], self.schema)
        folders = (f"{self.folder}/{part}" for part in parts)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _merged(self, parts: list[_Part]) -> DataFrame:
        """Merge parts by key. The oldest, usually the largest, is anti-joined, not deduplicated."""
        base_df = self._read(parts[:1])
        if len(parts) < 2:
            return base_df
        updates_df = self._read(parts[1:])
        unchanged_df = base_df.join(updates_df.select(self.key), self.key, "anti")
        return unchanged_df.unionByName(self._newest(updates_df)).selectExpr(
            *base_df.columns
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        """Return the latest row per key, ranked by the first version in its part's folder name."""
        version_expr = "bigint(substring_index(substring_index(_metadata.file_path, '/', -2), '-', 1))"
        rank_expr = (
            f"row_number() OVER (PARTITION BY {self.key} ORDER BY _part DESC) AS _age"
        )
        ranked_df = rows.selectExpr("*", f"{version_expr} AS _part").selectExpr(
            "*", rank_expr
        )
        return ranked_df.filter("_age = 1").drop("_age", "_part")
