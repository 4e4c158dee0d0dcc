"""Write web archives (WARC 1.1), make monolithic gzip files splittable, and read records by index.

An archive compressed as a single gzip stream can only be read sequentially by one task. `normalise_archives`
decompresses it once and rewrites each record as a separate gzip member, with a sidecar index of
offsets. This gives every task random access to any record.
"""

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    floor,
    format_string,
    lit,
    lpad,
    octet_length,
    regexp_extract,
    replace,
    sha1,
    substring,
    translate,
    when,
)

from riskframes.llm.arrays import CHUNK_BYTES
from riskframes.llm.expressions import let
from riskframes.llm.frames import stage
from riskframes.operators.joins import lookup_join
from riskframes.sources import storage

INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string, target_uri string"
PAGE_URN = "urn:page:"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE, _BLANK_LINE = "\r\n", "\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COPY_BUFFER_BYTES = 1 << 20
# Only guards against loading an entire corrupt archive into memory. The limit is high because a URI can embed a page.
_MAX_HEADER_BYTES = 64 << 20
# The base32 alphabets used by `conv` and by RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_RECORD_SCHEMA = pa.schema(
    {
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase base32, as used in WARC headers."""

    def hex_to_base32(hex_digest: Column) -> Column:
        hex_chunks = (substring(hex_digest, start, 10) for start in (1, 11, 21, 31))
        return concat(*(lpad(conv(chunk, 16, 32), 8, "0") for chunk in hex_chunks))

    return translate(let(sha1(payload), hex_to_base32), _CONV_DIGITS, _BASE32_DIGITS)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
) -> None:
    """Write one record per page (`page_id`, `url`, `html`) to a new folder, each file as a single gzip stream.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest ID becomes
    a response record and the others become revisit records that refer to it. Null `html` defaults to an empty
    payload and a null `url` to `about:blank`. Duplicate rows produce duplicate records. A page with a null ID
    is always written as a response.
    """
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        payload_digest(payload).alias("digest"),
    )
    originals = stage(
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.min("page_id").alias("earliest"))
        .filter(col("earliest") < col("original"))
    )
    is_revisit = col("page_id") < col("original")
    http_headers = format_string(
        _LINE.join(
            [
                "HTTP/1.1 200 OK",
                "Content-Type: text/html; charset=utf-8",
                "Content-Length: %d",
                "",
                "",
            ]
        ),
        F.length("payload"),
    )
    body = when(is_revisit, "").otherwise(col("payload").cast("string"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _format_record_id(col("page_id")),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": _target_uri(col("url")),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _format_record_id(col("original"))),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (octet_length(http_headers) + octet_length(body)).cast(
            "string"
        ),
    }
    header = concat_ws(
        _LINE,
        lit("WARC/1.1"),
        *(concat(lit(f"{name}: "), v) for name, v in fields.items()),
    )
    record = concat(header, lit(_BLANK_LINE), http_headers, body)
    records = captures.join(originals, "digest", "left").select(record)
    records.write.option("zlib.compress.level", "BEST_SPEED").text(
        folder, compression="gzip", lineSep=_BLANK_LINE
    )


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 4
) -> DataFrame:
    """Rewrite the `.gz` archives under `source` into the new folder `target` and return their record index.

    Files are streamed, so neither an archive nor a record has to fit in memory. Multi-member gzip files
    are accepted; a truncated or malformed file fails the job. The archive and then its sidecar are renamed
    into place only when complete, so a failed task leaves only temporary files that readers skip.
    """
    if storage.list_names(spark, target):
        raise FileExistsError(f"{target} already holds files.")
    storage.make_folder(spark, target)
    files = spark.read.load(
        source, "binaryFile", pathGlobFilter="*.gz", recursiveFileLookup=True
    ).select("path")
    rewrite = partial(_rewrite_files, target=target, level=level)
    files.mapInArrow(rewrite, "path string").write.format("noop").mode("append").save()
    return read_index(spark, target)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of a folder's normalised archives: one row per record with its location, ID, type and URI."""
    index = spark.read.json(
        folder, INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    return index.withColumn("archive", concat(lit(f"{folder}/"), "archive"))


def read_records(index: DataFrame, bytes_per_task: int = 4 << 20) -> DataFrame:
    """Read the records referenced by `index` as `headers` (keyed by lowercase name), `http_headers` and `payload`.

    Filter the index first to read a subset. For non-HTTP records, the payload is the entire content block.
    """
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        index.select("archive", "offset", "length")
        .repartition(num_partitions, "archive", floor(col("offset") / bytes_per_task))
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(
            _read_gzip_members,
            "headers map<string, string>, http_headers string, payload binary",
        )
    )


def describe_captures(records: DataFrame) -> DataFrame:
    """Return each response and revisit record with its full payload size and digest, computed from the response.

    Both are null for a revisit whose original response is missing from `records`.
    """
    headers = col("headers")
    is_response = col("record_type") == "response"
    metadata = stage(
        records.select(
            headers["warc-record-id"].alias("record_id"),
            headers["warc-type"].alias("record_type"),
            headers["warc-refers-to"].alias("refers_to"),
            headers["warc-target-uri"].alias("target_uri"),
            F.length("payload").cast("long").alias("payload_bytes"),
            payload_digest(col("payload")).alias("payload_digest"),
        )
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    originals = (
        metadata.filter(is_response)
        .select(col("record_id").alias("refers_to"), *payload_cols)
        .distinct()
    )
    revisits = metadata.filter(col("record_type") == "revisit").drop(*payload_cols)
    return metadata.filter(is_response).unionByName(
        lookup_join(revisits, originals, "refers_to", "left")
    )


def parse_page_id(record_id: Column) -> Column:
    """Extract the page ID from a record ID generated by `write_archives`; return null for any other ID."""
    return regexp_extract(record_id, f"^<{PAGE_URN}(-?[0-9]+):", 1).try_cast("long")


def _format_record_id(page_id: Column) -> Column:
    return format_string(f"<{PAGE_URN}%s:%s>", page_id, "digest")


def _target_uri(url: Column) -> Column:
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(quote(character)))
    return coalesce(url, lit("about:blank"))


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to a PyArrow filesystem and path."""
    scheme, separator, rest = location.partition(":/")
    if not separator:
        return FileSystem.from_uri(location)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{quote(rest, safe='/:@')}"
    )


def _rewrite_files(
    batches: Iterator, target: str, level: int
) -> Iterator[pa.RecordBatch]:
    target_fs, folder = _resolve_filesystem(target)
    for batch in batches:
        for source in batch["path"].to_pylist():
            name = f"{uuid.uuid5(uuid.NAMESPACE_URL, source)}.warc.gz"
            temp_path = f"{folder}/_{uuid.uuid4().hex}"
            source_fs, path = _resolve_filesystem(unquote(source))
            with (
                source_fs.open_input_stream(path, compression=None) as compressed,
                target_fs.open_output_stream(
                    temp_path, None, _COPY_BUFFER_BYTES
                ) as archive,
                target_fs.open_output_stream(
                    temp_path + INDEX_SUFFIX, None, _COPY_BUFFER_BYTES
                ) as sidecar,
            ):
                decompressed = io.BufferedReader(
                    gzip.GzipFile(fileobj=compressed), _COPY_BUFFER_BYTES
                )
                for entry in _rewrite_records(decompressed, archive, level):
                    sidecar.write(
                        json.dumps({"archive": name} | entry).encode() + b"\n"
                    )
            for suffix in ("", INDEX_SUFFIX):
                target_fs.move(temp_path + suffix, f"{folder}/{name}{suffix}")
        yield batch


def _rewrite_records(stream: BinaryIO, archive: BinaryIO, level: int) -> Iterator[dict]:
    """Write each record of a decompressed stream as a separate gzip member and yield its index entry."""
    offset = 0
    while header := _read_header(stream):
        fields = _parse_header_fields(header)
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        length = archive.write(compressor.compress(header))
        remaining = int(fields["content-length"])
        while remaining:
            if not (chunk := stream.read(min(remaining, _COPY_BUFFER_BYTES))):
                raise ValueError(
                    f"The archive ends inside record {fields.get('warc-record-id')}."
                )
            length += archive.write(compressor.compress(chunk))
            remaining -= len(chunk)
        length += archive.write(
            compressor.compress(_BLANK_LINE.encode()) + compressor.flush()
        )
        index_fields = {
            "record_id": "warc-record-id",
            "record_type": "warc-type",
            "target_uri": "warc-target-uri",
        }
        yield {"offset": offset, "length": length} | {
            column: fields.get(name) for column, name in index_fields.items()
        }
        offset += length


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record header, including its terminating blank line. Return empty bytes at EOF."""
    header = bytearray()
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not header and not line.strip():
            continue
        header += line
        if not header.startswith(b"WARC/") or len(header) > _MAX_HEADER_BYTES:
            raise ValueError(f"Not the start of a WARC record: {bytes(header[:40])!r}")
        if not line.strip(b"\r\n"):
            return bytes(header)
    if header:
        raise ValueError("The archive ends inside a record's header.")
    return b""


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\n")[1:])
    fields = {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in pairs
        if colon
    }
    if not fields.get("content-length", "").isdecimal():
        raise ValueError(
            f"Record {fields.get('warc-record-id')} has no valid Content-Length."
        )
    return fields


def _read_gzip_members(batches: Iterator) -> Iterator[pa.RecordBatch]:
    index_entries = (
        entry for batch in batches for entry in zip(*batch.to_pydict().values())
    )
    records, buffered_bytes = [], 0
    for archive, members in groupby(index_entries, key=lambda entry: entry[0]):
        fs, path = _resolve_filesystem(archive)
        with io.BufferedReader(fs.open_input_file(path), _COPY_BUFFER_BYTES) as stream:
            for _, offset, length in members:
                stream.seek(offset)
                record = zlib.decompress(stream.read(length), _GZIP_WBITS)
                records.append(_parse_record(record))
                if (buffered_bytes := buffered_bytes + len(record)) >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _parse_record(record: bytes) -> dict:
    stream = io.BytesIO(record)
    fields = _parse_header_fields(_read_header(stream))
    block = stream.read(int(fields["content-length"]))
    if not fields.get("content-type", "").startswith("application/http"):
        return {"headers": fields, "http_headers": None, "payload": block}
    http_headers, _, payload = block.partition(_BLANK_LINE.encode())
    return {
        "headers": fields,
        "http_headers": http_headers.decode("latin-1"),
        "payload": payload,
    }
