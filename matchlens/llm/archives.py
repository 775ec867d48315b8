"""Convert legacy ARC crawls to WARC, and read WARC files as a DataFrame.

File I/O uses Spark's built-in readers and writers, so any Spark-supported storage works and task retries leave no
partial output. A task holds one file in memory at a time, by convention 100 MB for ARC; Spark's limit is 2 GB.
"""

import hashlib
import zlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    length,
    struct,
    substring,
    to_timestamp,
    unix_seconds,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchlens.functions.columns import record
from matchlens.llm.archive_records import (
    parse_sha1_digest,
    parse_arc,
    parse_warc,
    split_http,
    build_warc_record,
)
from matchlens.operators.joins import look_up
from matchlens.sources.folders import ScratchFolder, materialise

_RECORD_SCHEMA = (
    "path string, record_id string, record_type string, url string, date string, http_headers string, "
    "payload_bytes long, payload_digest string"
)
_BATCH_BYTES = 4 * 2**20


def index_arc(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per ARC record at ``source``, with the ``read_warc`` columns through ``payload_digest``."""

    def parse_file(path: str, content: bytes) -> Iterator[tuple]:
        for capture in parse_arc(path, content):
            summary = _summarise_http_message(capture.http_headers, capture.payload)
            yield path, capture.record_id, capture.record_type, capture.url, capture.date, *summary

    return flat_map_rows(_files(spark, source), parse_file, _RECORD_SCHEMA)


def convert_arc(
    spark: SparkSession,
    source: str,
    target: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 1000,
    compression_level: int = 1,
) -> str:
    """Convert every ARC record at ``source`` to WARC in a new folder under ``target``, and return the folder's path.

    HTTP responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated. The one with the highest
    ``precedence`` keeps its payload and the others become revisit records. ``precedence`` is an expression over the
    ``index_arc`` columns and prefers the earliest capture by default; the record id breaks ties. A first pass finds
    duplicates by digest, so payloads are never compared directly.

    Empty payloads and repeated records are converted like any other. No input files, or empty ones, yield no records.
    """
    precedence = (
        -unix_seconds(to_timestamp("date")) if precedence is None else precedence
    )
    responses = index_arc(spark, source).where(
        (col("record_type") == "response") & (col("payload_bytes") >= min_revisit_bytes)
    )
    ranked = record(precedence=precedence, capture=struct("record_id", "url", "date"))
    responses = materialise(
        responses.select("path", "payload_digest", ranked.alias("ranked"))
    )
    originals = responses.groupBy("payload_digest").agg(
        F.max("ranked").capture.alias("original")
    )
    revisits = (
        look_up(responses, originals, ["payload_digest"])
        .where(col("ranked.capture.record_id") != col("original.record_id"))
        .groupBy("path")
        .agg(
            collect_list(struct("ranked.capture.record_id", "original")).alias(
                "revisits"
            )
        )
    )

    def convert_file(
        path: str, content: bytes, revisits: list[dict] | None
    ) -> Iterator[tuple]:
        original_by_record_id = {
            revisit["record_id"]: revisit["original"] for revisit in revisits or ()
        }
        for capture in parse_arc(path, content):
            yield (
                gzip_member(
                    build_warc_record(
                        capture, original_by_record_id.get(capture.record_id)
                    ),
                    compression_level,
                ),
            )

    files = _files(spark, source).join(materialise(revisits), "path", "left")
    return write_members(
        flat_map_rows(files, convert_file, "member binary"), target, ".warc.gz"
    )


def read_warc(spark: SparkSession, source: str, with_payload: bool = True) -> DataFrame:
    """Read the WARC files at ``source`` into one row per record. A corrupt file fails the job.

    The columns are ``path``, ``record_id``, ``record_type``, ``url``, ``date``, ``http_headers``, ``payload_bytes``,
    ``payload_digest`` (SHA-1, hexadecimal), ``refers_to`` and ``payload``. Size and digest are computed from the
    payload. A revisit record has no payload and uses its declared digest; its ``refers_to`` is the id of the record
    that holds the payload.
    """

    def parse_file(path: str, content: bytes) -> Iterator[tuple]:
        for fields, block in parse_warc(path, content):
            is_http = fields.get("content-type", "").startswith("application/http")
            headers, payload = split_http(block) if is_http else (b"", block)
            summary = _summarise_http_message(headers, payload)
            if fields.get("warc-type") == "revisit":
                summary = (
                    summary[0],
                    None,
                    parse_sha1_digest(fields.get("warc-payload-digest")),
                )
                payload = None
            metadata = map(
                fields.get,
                ("warc-record-id", "warc-type", "warc-target-uri", "warc-date"),
            )
            yield path, *metadata, *summary, fields.get("warc-refers-to"), (
                payload if with_payload else None
            )

    records = flat_map_rows(
        _files(spark, source),
        parse_file,
        f"{_RECORD_SCHEMA}, refers_to string, payload binary",
    )
    return records if with_payload else records.drop("payload")


def gzip_member(content: bytes, level: int) -> bytes:
    """Compress one record as its own gzip member, per archive convention. The result always ends with a zero byte."""
    member = zlib.compress(content, level, wbits=31)
    # A member ends with the high byte of its uncompressed size. That is non-zero from 16 MB, so append an empty member.
    return member + zlib.compress(b"", wbits=31) if member[-1] else member


def write_members(members: DataFrame, target: str, suffix: str) -> str:
    """Write each partition's ``member`` values to one file in a new folder under ``target``; return the folder path."""
    folder = ScratchFolder(members.sparkSession, target)
    # The text writer preserves raw bytes but requires a separator, so strip the trailing zero and write it as lineSep.
    trimmed_member = substring("member", 1, length("member") - 1)
    members.select(trimmed_member.cast("string")).write.text(
        folder.path, compression="none", lineSep="\0"
    )
    for name in folder.names():
        if name.endswith(".txt"):
            folder.move(name, name.removesuffix(".txt") + suffix)
    return folder.path


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over each row's values, flushing the output in Arrow batches of a few megabytes."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        )
        buffer, buffer_size = [], 0
        for output_row in (
            output_row
            for row in input_rows
            for output_row in func(*(value.as_py() for value in row))
        ):
            buffer.append(output_row)
            buffer_size += sum(
                len(value) for value in output_row if isinstance(value, str | bytes)
            )
            if buffer_size >= _BATCH_BYTES:
                yield pa.record_batch(
                    list(zip(*buffer, strict=True)), schema=arrow_schema
                )
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema=arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _files(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.format("binaryFile").load(source).select("path", "content")


def _summarise_http_message(
    http_headers: bytes, payload: bytes
) -> tuple[str, int, str]:
    return (
        http_headers.decode("latin-1"),
        len(payload),
        hashlib.sha1(payload).hexdigest(),
    )
