"""Write pages to WARC archives, and read archives of any size in parallel.

A task that starts mid-archive cannot distinguish a record from a false positive inside a payload, such as
a nested archive. Tasks therefore only emit candidates, each with the offset of its successor. The real records
are the candidates reachable from offset 0, and pointer jumping finds them in a logarithmic number of
steps: first within each task's byte range, then with joins across ranges.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetlens.folders import Folder, materialize
from fleetlens.llm.arrays import find_in_sorted
from fleetlens.llm.columns import look_up, text_or_empty
from fleetlens.llm.files import open_file, write_file
from fleetlens.llm.warc_records import (
    ArchiveRange,
    MalformedRecordError,
    encode_record,
    extract_payload,
)

# Standard WARC profile for a revisit whose payload is identical to another record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def sha1_base32(payload: Column | str) -> Column:
    """Return the Base32-encoded SHA-1 digest of ``payload``, as used in WARC headers."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    compress: bool = True,
    revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) into the new folder ``path``.

    The payload is the UTF-8 HTML, or empty for null. Payloads of at least ``revisit_bytes`` are deduplicated: every
    row with the largest id is written as a response and the rest as revisits of it. A null id sorts lowest.
    The header field for a null id or URL is omitted, and spaces and control characters in a URL are
    percent-encoded. Each task writes one file atomically. Returns the number of records.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.make().names():
        raise FileExistsError(f"{path} is not empty")
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    duplicates = (
        hashed_pages.where(F.length("payload") >= revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    original_id = F.when(
        ~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")
    )
    records = look_up(
        hashed_pages,
        F.col("content"),
        materialize(duplicates.drop("copies")),
        "original",
    ).select(
        "page_id",
        "url",
        F.hex("content").alias("content"),
        sha1_base32("payload").alias("digest"),
        F.length("payload").alias("size"),
        original_id.alias("original"),
        F.when(original_id.isNull(), F.col("payload")).alias("payload"),
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    record_counts = records.mapInArrow(
        partial(_write_part_file, folder.uri, date, compress), "records long"
    )
    return record_counts.agg(F.sum("records")).first()[0] or 0


def read_warc(
    spark: SparkSession, path: str, *, range_bytes: int = 4 << 20, strict: bool = True
) -> DataFrame:
    """Read all records from the ``.warc`` and ``.warc.gz`` files at ``path``, in ranges of ``range_bytes``.

    Returns ``file``, ``offset``, ``fields`` (keyed by lowercase name) and ``payload``, plus ``record_type``,
    ``record_id``, ``refers_to_id``, ``url`` and ``page_id`` extracted from the fields. A malformed record
    is an error if ``strict`` is set; otherwise the records that precede it in its file are returned.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    files = materialize(
        files.select(F.col("path").alias("file"), "length").where(F.col("length") > 0)
    )
    ranges_per_file = F.ceil(F.col("length") / range_bytes)
    max_ranges, total_ranges = (
        count or 1
        for count in files.agg(F.max(ranges_per_file), F.sum(ranges_per_file)).first()
    )
    num_partitions = max(
        total_ranges // 16, min(total_ranges, 2 * spark.sparkContext.defaultParallelism)
    )

    range_starts = files.select(
        "file", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes)))
    )
    candidates = range_starts.repartition(num_partitions).mapInArrow(
        partial(_find_candidate_records, range_bytes),
        "file string, offset long, successor long, exit long",
    )
    entry_offsets = _find_range_entry_offsets(
        files.select("file", F.lit(0).cast("long").alias("offset")),
        candidates,
        max_ranges - 1,
    )
    records = entry_offsets.repartition(num_partitions).mapInArrow(
        partial(_read, range_bytes, strict), from_arrow_schema(_RECORD_SCHEMA)
    )
    fields = F.col("fields")
    return records.withColumns(
        {
            "record_type": fields["warc-type"],
            "record_id": fields["warc-record-id"],
            "refers_to_id": fields["warc-refers-to"],
            "url": fields["warc-target-uri"],
            "page_id": fields["page-id"].try_cast("long"),
        }
    )


def with_response(
    records: DataFrame, columns: Sequence[str] = ("page_id", "payload")
) -> DataFrame:
    """Add a ``response`` struct with ``columns`` from the record itself or the one it revisits, or null if missing."""
    responses = records.where(F.col("record_type") == "response").select(
        "record_id", F.struct(*columns)
    )
    join_key = F.when(
        F.col("record_type") == "revisit", F.col("refers_to_id")
    ).otherwise(F.col("record_id"))
    return look_up(
        records,
        join_key,
        responses.dropna(subset="record_id").dropDuplicates(["record_id"]),
        "response",
    )


def _write_part_file(
    uri: str, date: str, compress: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(start, 64)
        for batch in batches
        for start in range(0, len(batch), 64)
    )
    pages, count = (page for chunk in chunks for page in chunk.to_pylist()), 0

    def encode_pages(first_page: dict) -> Iterator[bytes]:
        nonlocal count
        for page in chain([first_page], pages):
            count += 1
            yield encode_record(*_build_page_record(date, **page), compress)

    if first_page := next(pages, None):
        write_file(
            f"{uri}/part-{TaskContext.get().partitionId():05d}.warc{'.gz' * compress}",
            encode_pages(first_page),
        )
    yield pa.record_batch({"records": [count]})


def _build_page_record(
    date: str, page_id, url, content, digest, size, original, payload
) -> tuple[dict, bytes]:
    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{target_page_id}/{content}').urn}>"

    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if original is not None:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(original),
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    return fields, http_header.encode() + (payload or b"")


def _iter_file_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int]]:
    return (
        location
        for batch in batches
        for location in zip(batch[0].to_pylist(), batch[1].to_pylist())
    )


def _find_candidate_records(
    range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each range's candidate records with their ``exit``: the first offset in their chain beyond the range."""
    for uri, start in _iter_file_offsets(batches):
        with open_file(uri) as file:
            candidates = list(
                ArchiveRange(file, start, start + range_bytes).candidates()
            )
        offsets, successors = np.array(candidates, np.int64).reshape(-1, 2).T
        next_idx = find_in_sorted(offsets, successors)
        tail_idx = np.where(next_idx < 0, np.arange(len(offsets)), next_idx)
        for _ in range(len(offsets).bit_length()):
            tail_idx = tail_idx[tail_idx]
        yield pa.record_batch(
            {
                "file": pa.repeat(uri, len(candidates)),
                "offset": offsets,
                "successor": successors,
                "exit": successors[tail_idx],
            }
        ).filter(pa.array(successors[tail_idx] >= start + range_bytes))


def _find_range_entry_offsets(
    start_offsets: DataFrame, candidates: DataFrame, max_hops: int
) -> DataFrame:
    """Find where the record chains from ``start_offsets`` enter each range, doubling the jump length every step."""
    if not max_hops:
        return start_offsets
    candidates = materialize(candidates)
    jump_targets = start_offsets.union(candidates.select("file", "exit")).distinct()
    jumps = materialize(
        candidates.select("file", "offset", "exit").join(
            jump_targets, ["file", "offset"], "left_semi"
        )
    )
    reachable = start_offsets
    for step in range(max_hops.bit_length()):
        if step:
            doubled = jumps.toDF("file", "origin", "offset").join(
                jumps, ["file", "offset"]
            )
            jumps = materialize(
                doubled.select("file", F.col("origin").alias("offset"), "exit")
            )
        reachable = materialize(
            reachable.union(
                reachable.join(jumps, ["file", "offset"]).select("file", "exit")
            )
        )
    return reachable


def _read(
    range_bytes: int, strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for uri, offset in _iter_file_offsets(batches):
        records = []
        with open_file(uri) as file:
            stop = min((offset // range_bytes + 1) * range_bytes, file.size())
            archive = ArchiveRange(file, offset, stop)
            try:
                while offset < stop:
                    fields, block, successor = archive.record(offset)
                    records.append(
                        dict(
                            zip(
                                _RECORD_SCHEMA.names,
                                (uri, offset, fields, extract_payload(fields, block)),
                            )
                        )
                    )
                    offset = successor
            except MalformedRecordError as error:
                if strict:
                    raise ValueError(
                        f"{uri} is damaged at offset {offset}: {error}"
                    ) from error
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
