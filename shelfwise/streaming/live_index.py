"""An inverted index that is updated incrementally from a stream of article changes.

Each batch adds a segment with the postings and lengths of the articles it changed, so its cost scales with the
batch rather than the collection. An article is read from the latest segment that changed it. Periodically a
batch compacts the index into a complete segment, which supersedes all earlier ones and limits read amplification.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from shelfwise.operators.key_ranges import KeyRanges
from shelfwise.operators.topk import latest_per_key
from shelfwise.search.analyzer import Analyzer
from shelfwise.search.index import (
    LENGTHS_SCHEMA,
    PACKED_SCHEMA,
    InvertedIndex,
    build_index,
    pack_postings,
    unpack_postings,
)
from shelfwise.session import create_small_dataframe
from shelfwise.sources import filesystem
from shelfwise.sources.tables import SCHEMAS
from shelfwise.streaming.jobs import BatchLog, JobPaths, StreamJob
from shelfwise.warehouse.changes import (
    CHANGE_ORDER,
    get_invalid_changes,
    get_latest_changes,
)
from shelfwise.workspace import LoopState

_COMPLETE = "_COMPLETE"
_VERSIONS_SCHEMA = "doc_id bigint, changed_at timestamp_ntz, change_id bigint"


@dataclass(frozen=True)
class LiveIndex:
    """A segmented index under a job's output path: one segment for the initial collection, plus one per batch."""

    spark: SparkSession
    folders: JobPaths
    analyzer: Analyzer

    @property
    def _segments(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.folders.output}/segments")

    @property
    def _rejects(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.folders.output}/quarantine")

    def start_from(self, articles: DataFrame) -> None:
        """Index the initial collection as segment 0, unless that segment already exists."""
        if not self._segments.has(0):
            empty_versions = create_small_dataframe(self.spark, [], _VERSIONS_SCHEMA)
            self._write(
                0, build_index(articles, self.analyzer), empty_versions, complete=True
            )

    def follow(self, changes: DataFrame, compact_every: int = 100) -> StreamJob:
        """Build the job that applies a stream of changes; its results are the postings (term, doc_id, tf)."""
        scratch = LoopState(self.spark, "changed-articles")

        def add_segment(batch: DataFrame, batch_id: int) -> None:
            segment_id = batch_id + 1
            if self._segments.has(segment_id):
                return
            self._rejects.append(get_invalid_changes(batch), batch_id)
            new_changes = scratch.save(
                self.analyzer.count_terms(
                    self._newer_than_stored(get_latest_changes(batch))
                )
            )
            index = InvertedIndex.from_term_counts(
                new_changes.filter(col("op") == "upsert")
            )
            versions = new_changes.select("doc_id", *CHANGE_ORDER)
            should_compact = segment_id % compact_every == 0
            if should_compact:
                index, versions = self._with_unchanged(index, versions)
            self._write(segment_id, index, versions, should_compact)

        return StreamJob(
            self.spark,
            self.folders,
            changes.writeStream.foreachBatch(add_segment),
            self._postings,
        )

    def read(self) -> InvertedIndex:
        """Return the current snapshot of the index."""
        lengths = self._current(self._read("lengths", LENGTHS_SCHEMA))
        return InvertedIndex.from_tables(self._postings(), lengths)

    def quarantine(self) -> DataFrame:
        """Return the invalid changes, each with its rejection `reason`."""
        return self._rejects.read(f"{SCHEMAS['article_changes']}, reason string")

    def _postings(self) -> DataFrame:
        return self._current(
            unpack_postings(self._read("postings", PACKED_SCHEMA))
        ).select("term", "doc_id", "tf")

    def _write(
        self, segment_id: int, index: InvertedIndex, versions: DataFrame, complete: bool
    ) -> None:
        sorted_versions = versions.orderBy("doc_id")
        tables = {
            "postings": pack_postings(index.postings),
            "lengths": index.lengths,
            "versions": sorted_versions,
        }
        with self._segments.commit(segment_id) as folder:
            for name, df in tables.items():
                df.withColumn("segment", lit(segment_id).cast("bigint")).write.parquet(
                    f"{folder}/{name}"
                )
            if complete:
                filesystem.write_text(self.spark, f"{folder}/{_COMPLETE}", "")

    def _read(self, table: str, schema: str) -> DataFrame:
        """Read a table from the latest complete segment and all later segments."""
        paths = []
        for folder in self._segments.folders():
            paths.append(f"{folder}/{table}")
            if filesystem.exists(self.spark, f"{folder}/{_COMPLETE}"):
                break
        return self.spark.read.schema(f"{schema}, segment bigint").parquet(*paths)

    def _versions(self) -> DataFrame:
        """Return the latest applied version of each changed article, with its `segment`."""
        return latest_per_key(
            self._read("versions", _VERSIONS_SCHEMA), ["doc_id"], ["segment"]
        )

    def _current(self, df: DataFrame) -> DataFrame:
        latest_segments = self._versions().select(
            "doc_id", col("segment").alias("last")
        )
        is_current = col("last").isNull() | (col("last") == col("segment"))
        return (
            df.join(latest_segments, "doc_id", "left")
            .filter(is_current)
            .drop("segment", "last")
        )

    def _newer_than_stored(self, changes: DataFrame) -> DataFrame:
        """Filter out stale and duplicate changes. Deletes leave tombstones, so stale upserts can't undo them.

        Versions are stored sorted by `doc_id`, so only the Parquet pages within the batch's id ranges are read.
        """
        version = struct(*CHANGE_ORDER)
        doc_id = col("doc_id")
        versions_in_range = self._read("versions", _VERSIONS_SCHEMA).filter(
            KeyRanges.of(changes, doc_id).hold(doc_id)
        )
        stored_versions = versions_in_range.join(
            changes.select("doc_id"), "doc_id", "left_semi"
        )
        joined = (
            stored_versions.groupBy("doc_id")
            .agg(F.max(version).alias("stored"))
            .join(changes, "doc_id", "right")
        )
        return joined.filter(col("stored").isNull() | (version > col("stored"))).drop(
            "stored"
        )

    def _with_unchanged(
        self, batch_index: InvertedIndex, versions: DataFrame
    ) -> tuple[InvertedIndex, DataFrame]:
        """Merge a batch's index and versions with the stored rows of the articles it didn't change."""

        def union_unchanged(updates: DataFrame, stored: DataFrame) -> DataFrame:
            return updates.union(
                stored.join(versions, "doc_id", "left_anti").select(*updates.columns)
            )

        snapshot = self.read()
        index = InvertedIndex(
            union_unchanged(batch_index.postings, snapshot.postings),
            union_unchanged(batch_index.lengths, snapshot.lengths),
        )
        return index, union_unchanged(versions, self._versions())
