"""Tracking row lineage through compaction does not shuffle file paths with the rows."""

import re
from datetime import datetime

from shelfwise.warehouse.queries import small_file_compaction
from tests.support import to_sorted_pandas, write_tables


def test_file_paths_are_added_after_rows_are_joined(
    spark, tmp_path, without_broadcast, capsys
):
    views = [
        {"msg_id": i, "arrived_at": datetime(2024, 3, 8 + i % 2, i % 3)}
        for i in range(60)
    ]
    output = str(tmp_path / "stored views")
    lineage_df = small_file_compaction(
        spark, write_tables(tmp_path, page_views=views), output, target_bytes=1 << 20
    )
    lineage_df.explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert exchanges and all(
        set(re.findall(r"(\w+)#\d+[],]", exchange)) <= {"day", "url"}
        for exchange in exchanges
    )

    lineage_pdf = to_sorted_pandas(lineage_df, "msg_id")
    assert (
        lineage_pdf.msg_id.tolist() == list(range(60))
        and (lineage_pdf.bytes_before > 0).all()
    )
    assert (lineage_pdf.file_before.nunique(), lineage_pdf.file_after.nunique()) == (
        4,
        2,
    ) and lineage_pdf.file_after.notna().all()
