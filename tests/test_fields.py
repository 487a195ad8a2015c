"""Tests for row-level parsing and cleaning, checked against Python's standard library and hand-written edge cases."""

import base64
import hashlib
import re
import zlib
from datetime import datetime, timedelta
from decimal import Decimal
from urllib.parse import unquote_plus

import pytest
from pyspark.sql.functions import col, map_from_entries

from shelfwise.functions import privacy, temporal, text
from shelfwise.functions.arrays import parse_settings, value_counts
from shelfwise.plans import accounts, enrichment, measures
from shelfwise.session import create_small_dataframe
from tests.support import assert_rows_equal, collect_rows, select, write_tables


def evaluate(spark, expression, values, data_type="string"):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [result for (result,) in collect_rows(df.select(expression))]


def split_url(url):
    if url is None or " " in url or not url.startswith(("http://", "https://")):
        return (False, *[None] * 6)
    rest, has_fragment, fragment = url.partition("#")
    rest, _, query = rest.partition("?")
    scheme, _, rest = rest.partition("://")
    authority, slash, path = rest.partition("/")
    host, port = re.fullmatch(r"(?s)(.*?)(?::([0-9]{1,5}))?", authority).groups()
    search_term = next(
        (param[2:] for param in query.split("&") if param.startswith("q=")), None
    )
    decoded = (
        None
        if search_term is None or re.search("%(?![0-9a-fA-F]{2})", search_term)
        else unquote_plus(search_term)
    )
    return (
        True,
        scheme,
        host.lower(),
        port and int(port),
        slash + path,
        fragment if has_fragment else None,
        decoded,
    )


def test_url_breakdown(spark, data_dir, tmp_path):
    edge_case_urls = [
        "http://",
        "https://H:1:80?q=#",
        "http://h:123456/a?aq=1&q=%ff%C3+%c3%a9&q=2#x#y?z",
        "http://h#?q=1",
        "http://h/?q=%+1",
        "http://h/?q=%E2%82",
        "http://h/é://b?q=ü\n",
        "HTTP://h",
    ]
    urls = edge_case_urls + [
        url for (url,) in select(data_dir, "SELECT DISTINCT url FROM page_views")
    ]
    input_dir = write_tables(
        tmp_path, page_views=[{"msg_id": i, "url": url} for i, url in enumerate(urls)]
    )
    assert_rows_equal(
        enrichment.url_breakdown(spark, input_dir),
        [(i, *split_url(url)) for i, url in enumerate(urls)],
    )


def test_profile_xml_extract(spark, tmp_path):
    malformed = (False, None, None, None, None)
    cases = {
        '<profile level="07"><bio>a &amp; b</bio><bio>c</bio><badge points="4">x</badge></profile>': (
            True,
            7,
            "a & b",
            ["x"],
            4,
        ),
        '<profile level="high"><bio/><badge points="2"/><badge points="-1">y</badge><badge>y</badge></profile>': (
            True,
            None,
            None,
            ["y", "y"],
            2,
        ),
        '<?xml version="1.0"?><profile><x><badge points="9">deep</badge></x></profile>': (
            True,
            None,
            None,
            [],
            0,
        ),
        "<Profile/>": malformed,
        "<profile><bio>cut": malformed,
        "<profile/><profile/>": malformed,
        "": malformed,
        None: malformed,
    }
    input_dir = write_tables(
        tmp_path,
        readers=[{"user_id": i, "profile": xml} for i, xml in enumerate(cases)],
    )
    assert_rows_equal(
        accounts.profile_xml_extract(spark, input_dir),
        [(i, *fields) for i, fields in enumerate(cases.values())],
    )


def test_masks_digests_and_encryption(spark, tmp_path):
    # Synthetic email addresses, for testing only.
    emails = ["Ann.Léa7@mail.example", "Ann.Léa7@mail.example", "", "x" * 200]
    input_dir = write_tables(
        tmp_path,
        readers=[
            {"user_id": i, "email": email} for i, email in enumerate([*emails, None])
        ],
    )
    *rows, null_email_row = sorted(
        collect_rows(accounts.reader_masks_and_digests(spark, input_dir))
    )
    assert (
        null_email_row == (4, *[None] * 6)
        and rows[0][1] == "Xxx.Xxxn@xxxx.xxxxxxx"
        and rows[0][5] != rows[1][5]
    )
    for email, (_, _, md5, sha256, crc32, encrypted, decrypted) in zip(
        emails, rows, strict=True
    ):
        email_bytes = email.encode()
        assert (md5, sha256, crc32, decrypted) == (
            hashlib.md5(email_bytes).hexdigest(),
            hashlib.sha256(email_bytes).hexdigest(),
            zlib.crc32(email_bytes),
            email,
        )
        assert (
            len(base64.b64decode(encrypted, validate=True))
            == 12 + len(email_bytes) + 16
        )


def test_wrong_key_decrypts_to_null_and_short_key_is_rejected(spark):
    # Dummy keys, for testing only.
    assert evaluate(
        spark, privacy.decrypt(privacy.encrypt("value", b"a" * 16), b"b" * 16), ["text"]
    ) == [None]
    with pytest.raises(ValueError):
        privacy.encrypt("value", b"short")


def test_text_functions(spark):
    assert evaluate(spark, text.tokens("value"), ["Ça-va, l'ÉTÉ 2024 мир", None]) == [
        ["ça", "va", "l", "été", "2024"],
        [],
    ]
    assert evaluate(
        spark, text.ngrams(text.tokens("value"), 3), ["a b c d", "a b"]
    ) == [["a b c", "b c d"], []]
    assert evaluate(spark, text.sentences("value"), [" Hi!\r\n. v1.2? ", "\t"]) == [
        ["Hi!", ".", "v1.2?"],
        [],
    ]
    assert evaluate(
        spark, text.clean_name("value"), [" éVA \t o'NEIL-x ", " ", None]
    ) == ["Éva O'neil-x", None, None]
    assert evaluate(spark, text.fully_matches("value", "a|b"), ["a", "ab", "a\n"]) == [
        True,
        False,
        False,
    ]


def test_array_functions(spark):
    counts = evaluate(
        spark, value_counts(col("value")), [[3, None, 1, 3], [], None], "array<int>"
    )
    assert counts == [[{"value": 1, "count": 1}, {"value": 3, "count": 2}], [], None]
    settings = map_from_entries(parse_settings("value", {"theme": "light"}))
    assert evaluate(spark, settings, ["b=1;=2;x;theme=;b=a=c", None]) == [
        [("b", "a=c"), ("theme", "")],
        [("theme", "light")],
    ]


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    new_york_dst_gap_ts = datetime(2024, 3, 10, 2, 30, 0, 999_999)
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 59, 1)
    timestamps = [new_york_dst_gap_ts, pre_epoch_ts]
    hour = timedelta(hours=1)
    assert (
        evaluate(
            spark,
            temporal.as_utc_timestamp_ntz(temporal.as_instant("value")),
            timestamps,
            "timestamp_ntz",
        )
        == timestamps
    )
    floored = evaluate(
        spark,
        temporal.slot_start(temporal.time_bucket("value", hour), hour),
        timestamps,
        "timestamp_ntz",
    )
    assert floored == [datetime(2024, 3, 10, 2), datetime(1969, 12, 31, 23)]


def test_decimal_order_totals_rounding(spark, tmp_path):
    columns = ("l_orderkey", "l_extendedprice", "l_discount", "l_tax", "l_quantity")
    line_items = [
        (1, 0.25, 0.5, 0.125, 3.0),
        (2, -1.005, 0.0, 0.5, 0.0),
        (2, float("nan"), 0.0, 0.0, 1.0),
        (3, 1e10, 0.0, 0.0, 1.0),
    ]
    totals_df = measures.decimal_order_totals(
        spark,
        write_tables(
            tmp_path, lineitem=[dict(zip(columns, item)) for item in line_items]
        ),
    )
    assert_rows_equal(
        totals_df,
        [
            (1, 1, 0, *map(Decimal, ("0.12", "0.02", "0.14", "0.04"))),
            (2, 1, 1, *map(Decimal, ("-1.01", "-0.51", "-1.52")), None),
            (3, 0, 1, *map(Decimal, "000"), None),
        ],
    )


def test_unpivot_optionally_keeps_nulls(spark, tmp_path):
    input_dir = write_tables(tmp_path, lineitem=[{"l_orderkey": 1, "l_tax": 0.0}])
    assert_rows_equal(
        measures.unpivot_line_measures(spark, input_dir), [(1, None, "l_tax", 0.0)]
    )
    assert (
        measures.unpivot_line_measures(spark, input_dir, keep_nulls=True).count() == 4
    )
