"""An append-only, partitioned message log stored in a folder, with the schema and offsets of a broker topic."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, zeroifnull

from shelfwise.functions.temporal import timestamp_literal
from shelfwise.operators.ordered import row_number, scan
from shelfwise.sources import filesystem, snapshots

# A position in each partition: earliest, latest, an explicit offset, or the first message at or after a timestamp.
Bound = Literal["earliest", "latest"] | Mapping[int, int] | datetime

_COLUMNS = {
    "topic": "string",
    "partition_no": "int",
    "offset_no": "bigint",
    "message_key": "string",
    "message_value": "string",
    "sent_at": "timestamp_ntz",
}
_MAX_OFFSET = 2**63 - 1


@dataclass(frozen=True)
class Topic:
    """The topic `name` stored under `location`. Supports one writer at a time; appends are atomic."""

    spark: SparkSession
    location: str
    name: str
    partitions: int

    def append(self, messages: DataFrame, load_id: str | None = None) -> None:
        """Publish (key, value, sent_at, message_id) rows, unless this `load_id` has already been committed.

        Messages are partitioned by their integer key; null keys go to partition 0. Offsets continue from each
        partition's end offset, ordered by `sent_at` and then `message_id`.
        """
        marker = f"_LOAD-{hashlib.sha256((load_id or '').encode()).hexdigest()}"
        if load_id and set(
            filesystem.list_folders_containing(self.spark, self._folder, marker)
        ) & set(self._segments()):
            return
        partitioned = messages.withColumn(
            "partition_no", pmod(zeroifnull("key"), lit(self.partitions)).cast("int")
        )
        numbered = scan(
            partitioned,
            ["partition_no"],
            ["sent_at", "message_id"],
            position=row_number(),
        )
        fields = {
            "topic": lit(self.name),
            "offset_no": self._per_partition(self.end_offsets(), 0)
            + col("position")
            - 1,
            "message_key": col("key").cast("string"),
            "message_value": col("value"),
        }
        with snapshots.new_version(self.spark, self._folder) as segment:
            filesystem.write_text(self.spark, f"{segment}/{marker}", load_id or "")
            numbered.withColumns(fields).select(*_COLUMNS).write.parquet(
                f"{segment}/messages"
            )

    def read(self, start: Bound = "earliest", end: Bound = "latest") -> DataFrame:
        """Read messages from `start` (inclusive) to `end` (exclusive). Offsets missing from a mapping default to 0."""
        offset = col("offset_no")
        return self._messages().filter(
            (offset >= self._offset(start)) & (offset < self._offset(end))
        )

    def end_offsets(self) -> dict[int, int]:
        """Return the next offset to be assigned in each non-empty partition."""
        return dict(
            self._messages()
            .groupBy("partition_no")
            .agg(F.max("offset_no") + 1)
            .collect()
        )

    @property
    def _folder(self) -> str:
        return f"{self.location}/{self.name}"

    def _segments(self) -> list[str]:
        return snapshots.all_versions(self.spark, self._folder)

    def _messages(self) -> DataFrame:
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _COLUMNS.items()
        )
        return self.spark.read.schema(schema).parquet(
            *(f"{segment}/messages" for segment in self._segments())
        )

    def _offset(self, bound: Bound) -> Column:
        if isinstance(bound, datetime):
            messages_since = self._messages().filter(
                col("sent_at") >= timestamp_literal(bound.isoformat())
            )
            first_offsets = messages_since.groupBy("partition_no").agg(
                F.min("offset_no")
            )
            return self._per_partition(dict(first_offsets.collect()), _MAX_OFFSET)
        if isinstance(bound, Mapping):
            return self._per_partition(bound, 0)
        if bound not in ("earliest", "latest"):
            raise ValueError(f"unknown bound: {bound}")
        return lit(0 if bound == "earliest" else _MAX_OFFSET)

    def _per_partition(self, offsets: Mapping[int, int], default: int) -> Column:
        offset_array = lit(
            [offsets.get(partition, default) for partition in range(self.partitions)]
        )
        return offset_array[col("partition_no")]
