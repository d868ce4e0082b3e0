"""Write pages to WARC archives, normalize archives for random access, and read them back.

An archive compressed as a single gzip stream is not splittable: one task must read it from the
start. Normalization decompresses it once, rewrites each record as a separate gzip member, and
writes a sidecar index of offsets. Any number of tasks can then read it in parallel, and records
can be fetched individually. Tasks stream their files and hold one record at a time.

Folders must be absolute paths or URIs accessible to all executors through ``pyarrow.fs``. Output
folders must be empty or not yet exist; existing files are never overwritten.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
import json
import string
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.llm import warc_format
from stayline.llm.tables import broadcast_if_small, deduplicate_by_id, store
from stayline.llm.tasks import Batches, Columns, map_batches, rows_of, rows_to_columns
from stayline.llm.warc_format import ArchiveError, Record
from stayline.sources import files
from stayline.sources.small import create_small_dataframe

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".index.jsonl"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = (
    "archive string, offset long, length long, record_type string, url string"
)
RECORD_SCHEMA = (
    "archive string, offset long, record_id string, record_type string, url string, page_id long, "
    "refers_to_record string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary"
)
# Compressed bytes per read split, and decompressed bytes per output batch.
SPLIT_BYTES = 4 << 20
_BATCH_BYTES = 8 << 20
_LISTING_SCHEMA = "archive string, records long, bytes long"


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: dt.datetime,
    min_revisit_bytes: int = 0,
    compression_level: int = 1,
) -> DataFrame:
    """Write one single-stream gzip archive per partition and return a listing of the archives.

    ``pages_df`` must have ``page_id``, ``url`` and ``html``; other columns are ignored. Rows are
    deduplicated by id, keeping the greatest row, and each page becomes one record. The payload is
    the UTF-8 encoded HTML, with no size limit; null HTML is written as an empty payload.

    Among identical payloads of at least ``min_revisit_bytes``, the page with the highest id is
    written as the response and the others as revisit records with no payload. A page with a null
    id is always a response, and a null URL defaults to ``about:blank``. Empty input produces no
    archives.
    """
    url = F.make_valid_utf8(F.col("url").cast("string"))
    typed_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.coalesce(url, F.lit("about:blank")).alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    )
    pages_df = deduplicate_by_id(typed_df, "page_id")
    revisits_df = broadcast_if_small(_find_revisits(pages_df, min_revisit_bytes))
    joined_df = pages_df.join(revisits_df, "page_id", "left").withColumn(
        "html", F.col("html").cast("binary")
    )
    warc_date = captured_at.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    write = partial(
        _write_partition,
        _prepare_output_folder(pages_df.sparkSession, folder),
        warc_date,
        compression_level,
    )
    return store(map_batches(joined_df, write, _LISTING_SCHEMA))


def normalize_archives(
    spark: SparkSession, source: str, target: str, compression_level: int = 6
) -> DataFrame:
    """Rewrite each ``*.warc.gz`` in ``source`` to ``target`` with an index, and return a listing.

    Record bytes and order are preserved regardless of the source's gzip member boundaries. Each
    index has one JSON line per record. A corrupt archive fails the job with the file's name.
    """
    names = [
        name
        for name in files.list_directory(spark, source)
        if name.endswith(ARCHIVE_SUFFIX)
    ]
    archives_df = create_small_dataframe(
        spark, enumerate(names), "task int, archive string"
    )
    partitioned_df = archives_df.repartitionById(
        max(len(names), 1), F.col("task")
    ).drop("task")
    folders = files.qualify_path(spark, source), _prepare_output_folder(spark, target)
    normalize = partial(_normalize_partition, *folders, compression_level)
    return store(map_batches(partitioned_df, normalize, _LISTING_SCHEMA))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the location, type and URL of each record in a folder of normalized archives."""
    reader = spark.read.schema(INDEX_SCHEMA).options(mode="FAILFAST")
    return reader.option("pathGlobFilter", f"*{INDEX_SUFFIX}").json(folder)


def read_archives(
    spark: SparkSession, folder: str, index: DataFrame | None = None
) -> DataFrame:
    """Read records from a folder of normalized archives, optionally only those in ``index``.

    An HTTP message's payload is its raw body. Response payloads are verified against their
    digests. Revisits have a null payload and report the size and digest of the referenced payload.
    """
    index_df = read_index(spark, folder) if index is None else index
    splits_df = index_df.select("archive", "offset", "length").repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        "archive",
        F.floor(F.col("offset") / SPLIT_BYTES),
    )
    read = partial(_read_partition, files.qualify_path(spark, folder))
    return map_batches(
        splits_df.sortWithinPartitions("archive", "offset"), read, RECORD_SCHEMA
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Fill each revisit's payload from the referenced response, or null if that is missing."""
    records_df = store(records_df)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals_df = records_df.where(~is_revisit)
    payloads_df = originals_df.select(
        F.col("record_id").alias("refers_to_record"), "payload"
    )
    resolved_df = (
        records_df.where(is_revisit)
        .drop("payload")
        .join(payloads_df, "refers_to_record", "left")
    )
    return originals_df.unionByName(resolved_df)


def _prepare_output_folder(spark: SparkSession, folder: str) -> str:
    files.create_directory(spark, folder)
    if files.list_directory(spark, folder):
        raise FileExistsError(f"The folder for the archives is not empty: {folder}")
    return files.qualify_path(spark, folder)


def _find_revisits(pages_df: DataFrame, min_bytes: int) -> DataFrame:
    """Map each revisit's ``page_id`` to its ``response`` id, shuffling digests, not payloads."""
    eligible_df = pages_df.where(
        F.col("page_id").isNotNull() & (F.octet_length("html") >= min_bytes)
    )
    digests_df = store(
        eligible_df.select("page_id", F.unhex(F.sha2("html", 256)).alias("digest"))
    )
    digest_stats_df = digests_df.groupBy("digest").agg(F.max("page_id"), F.count("*"))
    duplicate_digests_df = store(
        digest_stats_df.toDF("digest", "response", "pages").where("pages > 1")
    )
    duplicates_df = digests_df.join(duplicate_digests_df, "digest")
    return store(
        duplicates_df.where(F.col("page_id") < F.col("response")).select(
            "page_id", "response"
        )
    )


def _make_record_id(page_key: object, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_key}/{digest}')}>"


def _build_page_record(
    page: tuple[Any, ...], warc_date: str, fallback_key: str
) -> bytes:
    page_id, url, payload, response_page_id = page
    digest = warc_format.payload_digest(payload)
    fields = {
        "WARC-Type": "response" if response_page_id is None else "revisit",
        "WARC-Record-ID": _make_record_id(
            fallback_key if page_id is None else page_id, digest
        ),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if response_page_id is None:
        return warc_format.serialize_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(response_page_id, digest),
        "Refers-To-Page-ID": response_page_id,
    }
    return warc_format.serialize_record(fields | revisit_fields, http_header)


def _write_partition(
    folder: str, warc_date: str, level: int, batches: Batches
) -> Iterator[Columns]:
    pages = chain.from_iterable(map(rows_of, batches))
    if first_page := next(pages, None):
        name = f"part-{TaskContext.get().partitionId():06}{ARCHIVE_SUFFIX}"
        compressor = zlib.compressobj(level, wbits=16 + zlib.MAX_WBITS)
        with warc_format.new_file(files.join(folder, name)) as archive:
            for count, page in enumerate(chain([first_page], pages), 1):
                archive.write(
                    compressor.compress(
                        _build_page_record(page, warc_date, f"{name}/{count}")
                    )
                )
            archive.write(compressor.flush())
            archive_bytes = archive.tell()
        yield [name], [count], [archive_bytes]


def _normalize_partition(
    source: str, target: str, level: int, batches: Batches
) -> Iterator[Columns]:
    for (name,) in chain.from_iterable(map(rows_of, batches)):
        try:
            with (
                warc_format.open_file(files.join(source, name)) as compressed,
                gzip.open(compressed) as decompressed,
                warc_format.new_file(files.join(target, name + INDEX_SUFFIX)) as index,
                warc_format.new_file(files.join(target, name)) as archive,
            ):
                count = offset = 0
                for record in warc_format.read_records(decompressed):
                    length = archive.write(
                        gzip.compress(record.to_bytes(), level, mtime=0)
                    )
                    index.write(_format_index_line(name, offset, length, record))
                    count, offset = count + 1, offset + length
        except (ArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ArchiveError(f"{name} is damaged: {error}") from error
        yield [name], [count], [offset]


def _format_index_line(archive: str, offset: int, length: int, record: Record) -> bytes:
    entry = {
        "archive": archive,
        "offset": offset,
        "length": length,
        "record_type": record.fields.get("warc-type"),
        "url": record.fields.get("warc-target-uri"),
    }
    return json.dumps(entry).encode() + b"\n"


def _read_partition(folder: str, batches: Batches) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for name in batch["archive"].unique().to_pylist():
            with warc_format.open_file(files.join(folder, name)) as archive:
                for _, offset, length in rows_of(
                    batch.filter(pc.field("archive") == name)
                ):
                    member = gzip.decompress(archive.read_at(length, offset))
                    (record,) = warc_format.read_records(io.BytesIO(member))
                    rows.append((name, offset, *_described(record)))
                    if (buffered_bytes := buffered_bytes + len(member)) >= _BATCH_BYTES:
                        yield rows_to_columns(rows)
                        rows, buffered_bytes = [], 0
    yield rows_to_columns(rows)


def _described(record: Record) -> tuple[Any, ...]:
    """Extract a record's values for the RECORD_SCHEMA columns from ``record_id`` onward."""

    def parse_int(text: str | None) -> int | None:
        return int(text) if text and text.removeprefix("-").isdecimal() else None

    get_field = record.fields.get
    http_header = b""
    payload = record.block
    if get_field("content-type", "").startswith("application/http"):
        http_header, _, payload = record.block.partition(b"\r\n\r\n")
    algorithm, _, declared_digest = (
        get_field("warc-payload-digest", "").upper().partition(":")
    )
    declared_digest = (
        declared_digest if algorithm == "SHA1" and len(declared_digest) == 32 else None
    )
    if get_field("warc-type") == "revisit":
        payload_values = (
            parse_int(warc_format.parse_fields(http_header).get("content-length")),
            declared_digest,
            None,
        )
    else:
        payload_values = len(payload), warc_format.payload_digest(payload), payload
        if declared_digest not in (None, payload_values[1]):
            raise ArchiveError(
                f"The payload of {get_field('warc-record-id')} fails its digest"
            )
    return (
        get_field("warc-record-id"),
        get_field("warc-type"),
        get_field("warc-target-uri"),
        parse_int(get_field("page-id")),
        get_field("warc-refers-to"),
        parse_int(get_field("refers-to-page-id")),
        *payload_values,
    )
