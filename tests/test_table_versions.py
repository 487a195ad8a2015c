"""Tests for time travel, version diffs, and incremental refresh of summary tables."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from shelfwise.cli import main
from shelfwise.session import create_small_dataframe
from shelfwise.sources import filesystem, snapshots
from shelfwise.warehouse import summaries, transforms
from shelfwise.warehouse.compaction import compact
from shelfwise.warehouse.listed import ManifestTable
from shelfwise.warehouse.queries import article_merge_changes, rolling_rating_totals
from shelfwise.warehouse.summaries import SummarySpec
from shelfwise.warehouse.transforms import MATCH_ALL, IsIn, Where
from shelfwise.warehouse.versions import describe_versions, diff_rows
from tests.support import assert_rows_equal

SALES = [
    (1, "a", 5),
    (1, "a", 5),
    (1, None, 2),
    (2, "b", 7),
    *((day, "a", None) for day in range(3, 9)),
]
SHOP_SUMMARY = SummarySpec(["shop"], {"price": "price"})


def sales(spark, rows):
    return create_small_dataframe(spark, rows, "day int, shop string, price int")


@pytest.fixture
def first(spark, tmp_path):
    return ManifestTable.create(
        sales(spark, SALES), f"{tmp_path}/odd [name]", [transforms.values("day")]
    )


def test_diff_reads_only_changed_files(spark, first):
    updated = first.update(IsIn("day", [1]) & Where("shop = 'a'"), {"price": lit(6)})
    diff_df = diff_rows(first, updated)
    assert_rows_equal(diff_df, [(1, "a", 5, -2), (1, "a", 6, 2)])
    assert len(diff_df.inputFiles()) == 2

    appended = updated.append(sales(spark, [(2, "b", 7)]))
    compacted = compact(spark, first.location)
    assert compacted.number == 4 and diff_rows(appended, compacted).isEmpty()
    assert_rows_equal(
        diff_rows(compacted, first), [(1, "a", 5, 2), (1, "a", 6, -2), (2, "b", 7, -1)]
    )
    with pytest.raises(ValueError, match="another copies_column"):
        diff_rows(first, updated, "PRICE")


def test_restore_rolls_back_delete_without_rewriting_data(spark, first, capsys):
    first.delete(MATCH_ALL)
    assert_rows_equal(ManifestTable.open(spark, first.location, 1).read(), SALES)
    main(["restore", first.location, "1"])
    restored = ManifestTable.open(spark, first.location)
    assert_rows_equal(restored.read(), SALES)
    assert set(restored.read().inputFiles()) == set(first.read().inputFiles())
    assert_rows_equal(
        describe_versions(restored).drop("bytes"), [(1, 8, 10), (2, 0, 0), (3, 8, 10)]
    )
    assert restored.superseded_files().isEmpty()

    main(["versions", first.location])
    main(["changes", first.location, "1", "--to", "2"])
    assert "-2" in capsys.readouterr().out
    with pytest.raises(FileNotFoundError, match="no version 9"):
        restored.restore(9)
    replaced = ManifestTable.create(spark.range(1), first.location)
    with pytest.raises(ValueError, match="another layout"):
        replaced.restore(1)
    with pytest.raises(ValueError, match="same columns"):
        diff_rows(first, replaced)


def test_adopt_skips_restored_files(spark, tmp_path):
    location = f"{tmp_path}/plain"
    spark.range(4, numPartitions=2).write.parquet(location)
    restored = ManifestTable.adopt(spark, location).delete(Where("id = 0")).restore(1)
    assert ManifestTable.adopt(spark, location).number == restored.number
    assert_rows_equal(restored.read(), [(0,), (1,), (2,), (3,)])


def test_incremental_refresh_reads_only_changed_files(
    spark, first, tmp_path, monkeypatch
):
    location = f"{tmp_path}/totals [1]"
    file_counts = []
    signed_rows = summaries.signed_rows
    monkeypatch.setattr(
        summaries,
        "signed_rows",
        lambda *args: file_counts.append(len(args[1])) or signed_rows(*args),
    )
    initial_totals = [("a", 8, 2, 10), ("b", 1, 1, 7), (None, 1, 1, 2)]
    assert_rows_equal(SHOP_SUMMARY.refresh(first, location), initial_totals)

    # The delete removes the null group's only row and all non-null prices for shop "a".
    updated = first.delete(IsIn("day", [1])).append(
        sales(spark, [(9, "b", -7), (9, "c", 2**31 - 1)])
    )
    for _ in range(2):
        assert_rows_equal(
            SHOP_SUMMARY.refresh(updated, location),
            [("a", 6, 0, None), ("b", 2, 2, 0), ("c", 1, 1, 2**31 - 1)],
        )
    assert_rows_equal(
        SHOP_SUMMARY.refresh(restored := updated.restore(1), location), initial_totals
    )
    assert_rows_equal(
        SHOP_SUMMARY.refresh(restored, location, rebuild=True), initial_totals
    )
    assert SHOP_SUMMARY.refresh(restored.delete(MATCH_ALL), location).isEmpty()
    assert file_counts == [8, 2, 2, 8, 0]


def test_refresh_is_atomic_and_rebuilds_on_spec_change(
    spark, first, tmp_path, monkeypatch
):
    def failing_write(*_):
        raise OSError("stopped")

    location = f"{tmp_path}/totals"
    global_summary = SummarySpec([], {"tax": "price * 0.19"})
    SHOP_SUMMARY.refresh(first, location)
    schema = global_summary.refresh(first, location).schema
    updated = first.delete(IsIn("day", [2]))
    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(filesystem, "write_text", failing_write)
        global_summary.refresh(updated, location)
    assert_rows_equal(
        snapshots.read_published(spark, location), [(10, 4, Decimal("3.61"))]
    )
    assert_rows_equal(
        refreshed := global_summary.refresh(updated, location),
        [(9, 3, Decimal("2.28"))],
    )
    assert refreshed.schema == schema

    with pytest.raises(ValueError, match="cast it"):
        SummarySpec(["shop"], {"half": "price / 2"}).refresh(updated, location)
    with pytest.raises(ValueError, match="different names"):
        SummarySpec(["price_sum"], {"price": "price"})


def test_merge_diff_excludes_no_op_changes(check):
    articles = [
        {"doc_id": doc_id, "text": "old", "featured": 1} for doc_id in (1, 2, 3, 4)
    ]
    feed = [
        (1, "upsert", "new"),
        (2, "upsert", "old"),
        (3, "delete", None),
        (8, "upsert", "born"),
        (9, "delete", None),
    ]
    feed = [
        dict(zip(("doc_id", "op", "text"), change), changed_at=datetime(2024, 3, 8))
        for change in feed
    ]
    expected = [
        (1, "old", None, 1, -1),
        (1, "new", None, 1, 1),
        (3, "old", None, 1, -1),
        (8, "born", None, None, 1),
    ]
    check(article_merge_changes, expected, articles=articles, article_changes=feed)


def test_rolling_totals_expire_ratings_after_three_days(check):
    expired = datetime(2024, 3, 8, 23, 59, 59)
    cutoff = datetime(2024, 3, 9)
    latest = datetime(2024, 3, 11, 5)
    rows = [
        (1, 1, expired),
        (2, 5, expired),
        (1, 4, cutoff),
        (1, 5, latest),
        (1, 9, latest),
        (None, None, None),
    ]
    reviews = [dict(zip(("doc_id", "rating", "arrived_at"), row)) for row in rows]
    check(
        rolling_rating_totals,
        [(1, 3, 2, 9, 4.5), (None, 1, 0, None, None)],
        reviews=reviews,
    )
