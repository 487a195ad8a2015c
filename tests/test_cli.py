"""Tests for the CLI and the shared workspace."""

from datetime import datetime
from types import SimpleNamespace

import pytest

from shelfwise.cli import main
from shelfwise.sources import filesystem
from shelfwise.sources.snapshots import read_published
from shelfwise.workspace import (
    CHECKPOINT_SETTING,
    LoopState,
    materialize,
    get_shared_folder,
)
from tests.support import assert_rows_equal, write_tables


def test_word_count_counts_words_in_text_files(spark, tmp_path):
    (tmp_path / "text.txt").write_bytes(b"a  b\r\na\n")
    main(["word-count", f"{tmp_path}/text.txt", "--save", f"{tmp_path}/result"])
    assert_rows_equal(
        read_published(spark, f"{tmp_path}/result"), [("a", 2), ("", 1), ("b", 1)]
    )


def test_stream_words_processes_only_new_files_on_restart(spark, tmp_path):
    (tmp_path / "source").mkdir()
    for i in range(2):
        (tmp_path / "source" / f"{i}.txt").write_text("x a\n")
        main(
            [
                "stream-words",
                *(f"{tmp_path}/{name}" for name in ("source", "checkpoint", "output")),
                "--exclude",
                "a",
                "--save",
                f"{tmp_path}/result",
            ]
        )
    assert_rows_equal(read_published(spark, f"{tmp_path}/result"), [("x", 2, 2)])


def test_follow_streams_new_files_from_table_directory(spark, tmp_path):
    source_dir = tmp_path / "tables" / "page_views.parquet"
    for minute in (0, 5):
        (source_dir / str(minute)).mkdir(parents=True)
        write_tables(
            source_dir / str(minute),
            page_views=[{"ts": datetime(2024, 3, 10, 2, minute)}],
        )
        folders = [f"{tmp_path}/{name}" for name in ("tables", "checkpoint", "output")]
        main(
            [
                "follow",
                "stream_watermark_counts",
                *folders,
                "--save",
                f"{tmp_path}/result",
            ]
        )
    assert_rows_equal(
        read_published(spark, f"{tmp_path}/result").select("views"), [(2,)]
    )


def test_scratch_tables_are_written_to_shared_folder(spark):
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialize(spark.range(3), "test").inputFiles()
    )


def test_shared_folder_must_be_configured_on_cluster():
    fake_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(fake_session)


def test_loop_state_keeps_only_latest_checkpoint(spark):
    state = LoopState(spark, "test")
    first_df = state.save(spark.range(3))
    second_df = state.save(first_df.selectExpr("id + 1 AS id"))
    assert_rows_equal(second_df, [(1,), (2,), (3,)])
    assert not any(filesystem.exists(spark, path) for path in first_df.inputFiles())
