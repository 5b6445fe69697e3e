"""Write web pages to dictionary-compressed WARC archives, and read them back.

Each archive begins with a skippable Zstandard frame that holds a dictionary
built from its own records. Every record is a frame of its own, compressed with
that dictionary, so single records can be read and small pages compress well.
Pages whose content was archived before become revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.scratch import saved, scratch_path

#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: Records at the start of an archive that its dictionary is built from, in bytes.
SAMPLE_BYTES = 4 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (LocalFileSystem(), uri)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: dict, date: str) -> bytes:
    """One WARC record with the page's HTTP response; a revisit leaves out the payload but keeps its length and digest."""
    payload = (page["html"] or "").encode()
    digest = payload_digest(payload)
    name = lambda page_id: f"<urn:page:{'' if page_id is None else page_id}:{digest}>"
    first = page["first_page"]
    revisit = first is not None and first != page["page_id"]
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {name(page['page_id'])}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if page["url"]:
        headers.append("WARC-Target-URI: " + "".join(page["url"].split()))
    if revisit:
        headers += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {name(first)}"]
    else:
        block += payload
    return "\r\n".join([*headers, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def write_warcs(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one archive for each partition of ``pages`` and return their paths (``path``, ``records``).

    ``pages`` needs ``page_id``, ``url`` and ``html``. NULL html is an empty
    payload. Of pages with equal payloads of at least ``min_revisit_bytes``
    bytes the one with the smallest ``page_id`` is a response and the others
    revisit it; rows that repeat its id are responses too. Pages without an id
    revisit one that has an id. An empty table gives no archive.

    A task that is run again writes a new file. Only files in the returned
    table belong to the result.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"))
    keys = pages.where(F.octet_length(payload) >= min_revisit_bytes).select("page_id", "digest").distinct()
    firsts = keys.groupBy("digest").agg(F.min("page_id").alias("first_page"))
    keys = keys.join(firsts, "digest").select(F.col("page_id").alias("of_page"), F.col("digest").alias("of_digest"), "first_page")
    pages = pages.join(keys, pages.page_id.eqNullSafe(keys.of_page) & (pages.digest == keys.of_digest), "left").select("page_id", "url", "html", "first_page")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(page, date) for batch in batches for page in _rows(batch))
        sample, size = [], 0
        for r in records:
            sample.append(r)
            size += len(r)
            if size >= SAMPLE_BYTES:
                break
        if not sample:
            return
        try:
            words = zstandard.train_dictionary(DICTIONARY_BYTES, sample)
        except zstandard.ZstdError:  # too few records to learn from; the archive is valid without a dictionary
            words = None
        compressor = zstandard.ZstdCompressor(dict_data=words, write_content_size=True) if words else zstandard.ZstdCompressor()
        system, root = _open_folder(folder)
        system.create_dir(root, recursive=True)
        path, count = f"{uuid.uuid4().hex}.warc.zst", 0
        with system.open_output_stream(f"{root}/{path}") as out:
            if words:
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(words.as_bytes())) + words.as_bytes())
            for r in chain(sample, records):
                out.write(compressor.compress(r))
                count += 1
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path}"], "records": [count]})

    return saved(pages.mapInArrow(write, "path string, records long"), "archives")


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for i in range(batch.num_rows):
        yield {name: batch[name][i].as_py() for name in batch.schema.names}


def read_records(path: str) -> Iterator[bytes]:
    """Decompress an archive record by record."""
    system, inner = _open_folder(path)
    with system.open_input_stream(inner) as file:
        data, words = file.read(8), None
        if len(data) == 8 and struct.unpack("<II", data)[0] == DICTIONARY_FRAME:
            words = zstandard.ZstdCompressionDict(file.read(struct.unpack("<II", data)[1]))
            data = b""
        reader = zstandard.ZstdDecompressor(dict_data=words) if words else zstandard.ZstdDecompressor()
        frame, parts = reader.decompressobj(), []
        while data or (data := file.read(1 << 16)):
            parts.append(frame.decompress(data))
            data = b""
            if frame.eof:
                yield b"".join(parts)
                data, frame, parts = frame.unused_data, reader.decompressobj(), []


def read_warcs(archives: DataFrame) -> DataFrame:
    """The records of the archives in the column ``path``, one row for each.

    Gives ``page_id``, ``url``, ``record_type``, ``payload_bytes``,
    ``payload_digest``, ``refers_to`` and ``html`` (NULL for revisits). The
    digest of a response is computed anew from its payload.
    """

    def named(header: str | None) -> int | None:
        found = header.split(":")[2] if header else ""
        return int(found) if found else None

    schema = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, html string"
    names = [part.split()[0] for part in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()]
        rows, size = [], 0
        for batch in batches:
            for path in batch["path"].to_pylist():
                for raw in read_records(path):
                    head, block = raw.split(b"\r\n\r\n", 1)
                    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                    http, payload = block[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
                    revisit = fields["WARC-Type"] == "revisit"
                    length = int(http.rsplit(b": ", 1)[1])
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload)
                    html = None if revisit else payload.decode()
                    rows.append((named(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], length, digest, named(fields.get("WARC-Refers-To")), html))
                    size += len(payload) + 200
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    files = max(1, archives.count())
    return archives.select("path").repartition(files).mapInArrow(read, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``pages`` to archives, read them back, and list the records."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    archives = write_warcs(pages, scratch_path(spark, "warc"))
    return read_warcs(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
