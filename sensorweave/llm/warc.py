"""Write pages to WARC archives and read captures back, including records segmented across multiple files.

All I/O uses Spark's built-in readers and writers, so archives can use any storage that Spark supports
and task retries leave no partial files.
"""

import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.llm.batches import flatten_bytes, map_batches, map_rows
from sensorweave.llm.joins import left_join_with_bloom_filter
from sensorweave.llm.warc_format import (
    RESPONSE_HEAD,
    build_chunked_response,
    parse_records,
    build_record,
    record_id,
    parse_response_payload,
    build_segmented_records,
    parse_int64,
)
from sensorweave.operators.skew import join_summary, salted_join
from sensorweave.sources.folders import Folder
from sensorweave.workspace import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_DESCRIPTION = "record_id string, record_type string, page_id long, url string, date string, refers_to_record string"
RECORD_FIELDS = (
    f"{_DESCRIPTION}, origin_id string, segment long, total_length long, block binary"
)
CAPTURE_FIELDS = f"{_DESCRIPTION}, n_segments int, status string, payload binary"


def write_archives(
    pages: DataFrame,
    archive_dir: str,
    *,
    captured_at: datetime | None = None,
    revisit_bytes: int = 100,
    segment_bytes: int = 16_384,
    chunk_bytes: int = 4_096,
    records_per_file: int = 100_000,
) -> None:
    """Write one capture per row of ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new directory.

    The payload is the UTF-8 HTML (empty if null) with HTTP chunked transfer encoding. Responses larger than
    ``segment_bytes`` are segmented using continuation records. Identical payloads of at least ``revisit_bytes`` are
    deduplicated: the page with the smallest ID is written as a response and the others as revisits that refer to it.

    Rows tied for the smallest ID are all written as responses. Null IDs rank last, and a null URL is written as
    ``about:blank``. Other columns are ignored, and empty input produces a directory with no records.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    key = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.sha2(payload, 256).alias("digest"),
    )
    captures = pages.select(key.alias("key"), "url", payload.alias("payload"))
    revisits = _find_revisits(
        captures.where(F.length("payload") >= revisit_bytes).select("key", "key.digest")
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def build_gzip_members(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            for record in _capture_records(row, warc_date, segment_bytes, chunk_bytes):
                yield {"member": _gzip_without_last_byte(record)}

    members = map_rows(
        left_join_with_bloom_filter(captures, revisits),
        build_gzip_members,
        "member binary",
    ).select(F.col("member").cast("string"))
    members.write.option("maxRecordsPerFile", records_per_file).text(
        archive_dir, compression="none", lineSep="\0"
    )
    Folder(pages.sparkSession, archive_dir).change_extension(".txt", ".warc.gz")


def _find_revisits(payloads: DataFrame) -> DataFrame:
    """Return the ``key`` of each capture with a duplicate payload and the page ID of its ``original``."""
    digest_stats = payloads.groupBy("digest").agg(
        F.min("key.page_id").alias("original"), F.count("*").alias("copies")
    )
    duplicate_digests = materialize(
        digest_stats.where("copies > 1"), "repeated-payloads"
    )
    revisits = join_summary(payloads, duplicate_digests, ["digest"], "copies").where(
        "NOT key.page_id <=> original"
    )
    return materialize(revisits.select("key", "original").distinct(), "revisits")


def _capture_records(
    row: dict, warc_date: str, segment_bytes: int, chunk_bytes: int
) -> Iterable[bytes]:
    page_id = row["key"]["page_id"]
    digest = row["key"]["digest"]
    headers = {
        "WARC-Type": "response" if row["original"] is None else "revisit",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": re.sub(
            r"[\s\x00-\x1f\x7f]",
            lambda match: quote(match[0]),
            row["url"] or "about:blank",
        ),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if row["original"] is None:
        return build_segmented_records(
            headers, build_chunked_response(row["payload"], chunk_bytes), segment_bytes
        )
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": record_id(row["original"], digest),
    }
    return [build_record(headers | revisit_headers, RESPONSE_HEAD)]


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Compress a record as its own gzip member, as WARC tools expect, omitting the trailing zero byte.

    The text writer restores that byte as its line separator. A gzip member ends with the most significant byte of
    its uncompressed size, which is zero below 16 MiB. Larger records are followed by an empty member so that the
    output still ends in zero.
    """
    member = zlib.compress(record, 1, wbits=31)
    return (member + zlib.compress(b"", 1, wbits=31) if member[-1] else member)[:-1]


def read_records(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all WARC records in a directory as ``RECORD_FIELDS`` rows. ``block`` is null for truncated records.

    A ``.warc.gz`` file is streamed through a task in batches of lines, so it can be any size. An uncompressed
    ``.warc`` file must fit in a task's memory.
    """
    archive_id = F.xxhash64("_metadata.file_path").alias("archive")
    lines = spark.read.text(archive_dir, lineSep="\n", pathGlobFilter="*.warc.gz")
    files = spark.read.format("binaryFile").load(archive_dir, pathGlobFilter="*.warc")
    content = F.concat(F.col("value").cast("binary"), F.lit(b"\n")).alias("content")
    return map_batches(
        lines.select(archive_id, content).union(files.select(archive_id, "content")),
        _parse_record_batches,
        RECORD_FIELDS,
    )


def _parse_record_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for _, chunks in groupby(_pieces_by_archive(batches), itemgetter(0)):
        for headers, block in parse_records(map(itemgetter(1), chunks)):
            yield {
                "record_id": headers.get("warc-record-id"),
                "record_type": headers.get("warc-type"),
                "page_id": parse_int64(headers.get("warc-page-id")),
                "url": headers.get("warc-target-uri"),
                "date": headers.get("warc-date"),
                "refers_to_record": headers.get("warc-refers-to"),
                "origin_id": headers.get("warc-segment-origin-id"),
                "segment": parse_int64(headers.get("warc-segment-number")),
                "total_length": parse_int64(headers.get("warc-segment-total-length")),
                "block": block,
            }


def _pieces_by_archive(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        archive_ids, (data, offsets) = batch["archive"].to_numpy(), flatten_bytes(
            batch["content"]
        )
        for start, stop in pairwise(
            [
                0,
                *np.flatnonzero(archive_ids[1:] != archive_ids[:-1]) + 1,
                len(archive_ids),
            ]
        ):
            yield archive_ids[start], data[offsets[start] : offsets[stop]]


def reassemble_segments(records: DataFrame) -> DataFrame:
    """Join each first segment with its continuation records, regardless of source file or order.

    Adds ``n_segments`` and ``status``. ``block`` is null unless the status is ``ok``. The error statuses are:

    - ``truncated``: the record or one of its segments is incomplete;
    - ``bad_sequence``: a segment is missing, or two different segments have the same number;
    - ``bad_length``: the segment lengths do not sum to the total declared by the last segment;
    - ``orphan``: continuation records with no first segment, returned as one row under their origin ID.

    Continuation records are deduplicated. All other records produce one row per occurrence.
    """
    is_segment = F.expr("segment IS NOT NULL OR origin_id IS NOT NULL")
    segments = materialize(records.where(is_segment), "warc-segments")
    first_segments = segments.where("origin_id IS NULL")
    continuations = (
        segments.where("origin_id IS NOT NULL")
        .groupBy(F.col("origin_id").alias("record_id"))
        .agg(
            F.sort_array(
                F.collect_set(F.struct("segment", "total_length", "block"))
            ).alias("tail")
        )
    )
    status_sql = """CASE
        WHEN block IS NULL OR exists(tail, part -> part.block IS NULL) THEN 'truncated'
        WHEN try_element_at(tail, -1).total_length IS NULL
          OR array_prepend(tail.segment, segment) <> sequence(1L, size(tail) + 1L) THEN 'bad_sequence'
        WHEN aggregate(tail, bigint(length(block)), (total, part) -> total + length(part.block))
          <> try_element_at(tail, -1).total_length THEN 'bad_length'
        ELSE 'ok' END"""
    joined = salted_join(
        first_segments, continuations, ["record_id"], "left"
    ).withColumns(
        {
            "n_segments": F.expr("1 + coalesce(array_size(tail), 0)"),
            "status": F.expr(status_sql),
        }
    )
    # Only string arrays can be concatenated in a single pass. The casts preserve the underlying bytes.
    continuation_bytes = F.expr(
        "binary(array_join(CAST(tail.block AS array<string>), ''))"
    )
    reassembled_block = F.when(
        F.col("status") == "ok", F.concat("block", continuation_bytes)
    )
    orphans = continuations.selectExpr(
        "record_id",
        "'continuation' AS record_type",
        "size(tail) AS n_segments",
        "'orphan' AS status",
    ).join(first_segments.select("record_id").distinct(), "record_id", "left_anti")
    return (
        records.where(~is_segment)
        .selectExpr(
            "*", "1 AS n_segments", "if(block IS NULL, 'truncated', 'ok') AS status"
        )
        .unionByName(joined.withColumn("block", reassembled_block).drop("tail"))
        .unionByName(orphans, allowMissingColumns=True)
        .drop("origin_id", "segment", "total_length")
    )


def read_captures(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read and reassemble all WARC records in a directory, returning ``CAPTURE_FIELDS`` rows.

    ``payload`` is the dechunked body for an HTTP response, null for a revisit, and the raw block for any other
    record. ``status`` is either one of the ``reassemble_segments`` statuses or ``bad_framing``.
    """
    return map_rows(
        reassemble_segments(read_records(spark, archive_dir)),
        _with_payloads,
        CAPTURE_FIELDS,
    )


def _with_payloads(rows: Iterator[dict]) -> Iterator[dict]:
    for row in rows:
        block = row.pop("block")
        if row["record_type"] == "response" and block and block.startswith(b"HTTP/"):
            payload = parse_response_payload(block)
            yield row | {
                "payload": payload,
                "status": "bad_framing" if payload is None else "ok",
            }
        else:
            yield row | {"payload": None if row["record_type"] == "revisit" else block}


def resolve_revisits(
    captures: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's ``columns`` from the referenced response, and add that page ID as ``refers_to``.

    These columns are null if the response is not in ``captures``. Materialize ``captures`` first, as it is
    scanned multiple times.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = (
        captures.where("record_type = 'response' AND status = 'ok'")
        .select(
            F.col("record_id").alias("refers_to_record"),
            F.col("page_id").alias("refers_to"),
            *columns,
        )
        .dropDuplicates(["refers_to_record"])
    )
    resolved = salted_join(
        captures.where(is_revisit).drop(*columns),
        originals,
        ["refers_to_record"],
        "left",
    )
    return captures.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)
