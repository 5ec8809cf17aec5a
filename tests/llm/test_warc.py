import base64
import gzip
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.llm.files import open_file
from fleetlens.llm.warc import read_warc, with_response, write_warc
from fleetlens.llm.warc_records import ArchiveRange, encode_record
from tests.helpers import sort_rows, collect_sorted
from tests.llm.corpus import generate_prose

PAGES_SCHEMA = "page_id long, url string, html string"
# A complete synthetic WARC record to embed inside payloads.
DECOY_RECORD = encode_record(
    {"WARC-Type": "response", "Page-ID": 666}, b"decoy", compress=False
)


@pytest.mark.parametrize("compress", [False, True])
def test_round_trip_preserves_pages(spark, tmp_path, compress):
    rng = random.Random(1)
    pages = [
        (page_id, f"http://example.com/{page_id}", generate_prose(rng, 40))
        for page_id in range(10, 30)
    ]
    pages += [
        (1, None, None),
        (2, "", ""),
        (3, "http://example.com/é", "twice 😀"),
        (4, "http://example.com/" + "long" * 9000, "twice 😀"),
        (None, "u", "twice 😀"),
        (5, "u", DECOY_RECORD.decode() * 90),
        (
            6,
            "u",
            "ends with a record whose successor is real: "
            + DECOY_RECORD.decode().removesuffix("\r\n\r\n"),
        ),
        (7, "u", generate_prose(rng, 20_000)),
        *[(8, "u", "a repeated row")] * 2,
    ]
    pages_df = (
        spark.createDataFrame(pages, PAGES_SCHEMA)
        .withColumn("original", F.lit(0))
        .coalesce(2)
    )
    assert write_warc(pages_df, str(tmp_path / "my archive"), compress=compress) == len(
        pages
    )
    records_df = with_response(
        read_warc(spark, str(tmp_path / "my archive"), range_bytes=5000)
    )

    def make_expected_row(page_id, url, html):
        payload = (html or "").encode()
        response_page_id = {1: 2, 3: 4, None: 4}.get(page_id, page_id)
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            url,
            "response" if response_page_id == page_id else "revisit",
            response_page_id,
            payload,
            digest,
        )

    columns = (
        "page_id",
        "url",
        "record_type",
        "response.page_id",
        "response.payload",
        "fields.warc-payload-digest",
    )
    assert collect_sorted(records_df, *columns) == sort_rows(
        make_expected_row(*page) for page in pages
    )


def test_small_payloads_are_not_deduplicated_and_urls_are_escaped(spark, tmp_path):
    pages = [
        (1, "a b\r\nPage-ID: 9", "tiny"),
        (2, "u", "tiny"),
        (3, "u", "large"),
        (4, "u", "large"),
    ]
    write_warc(
        spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(1),
        str(tmp_path),
        revisit_bytes=5,
    )
    assert collect_sorted(
        read_warc(spark, str(tmp_path)), "page_id", "record_type", "url"
    ) == [
        (1, "response", "a%20b%0D%0APage-ID:%209"),
        (2, "response", "u"),
        (3, "revisit", "u"),
        (4, "response", "u"),
    ]
    with pytest.raises(FileExistsError):
        write_warc(spark.createDataFrame(pages, PAGES_SCHEMA), str(tmp_path))


def test_nested_gzip_members_are_candidates_but_not_records(spark, tmp_path):
    nested_members = gzip.compress(DECOY_RECORD) * 8
    records = [
        encode_record(
            {"WARC-Type": "resource", "Page-ID": page_id},
            nested_members,
            compress=False,
        )
        for page_id in range(4)
    ]
    path = tmp_path / "nested.warc.gz"
    size = path.write_bytes(
        b"".join(gzip.compress(record, compresslevel=0) for record in records)
    )
    with open_file(f"file:{path}") as file:
        assert len(list(ArchiveRange(file, 0, size).candidates())) == 36
    records_df = read_warc(spark, str(tmp_path), range_bytes=size // 4 - 200)
    assert collect_sorted(records_df, "page_id", "payload") == [
        (page_id, nested_members) for page_id in range(4)
    ]


def test_truncated_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(DECOY_RECORD * 3 + DECOY_RECORD[:-7])
    (tmp_path / "empty.warc").touch()
    assert (
        read_warc(
            spark, str(tmp_path), range_bytes=2 * len(DECOY_RECORD), strict=False
        ).count()
        == 3
    )
    with pytest.raises(Exception, match=f"damaged at offset {3 * len(DECOY_RECORD)}"):
        read_warc(spark, str(tmp_path)).collect()
