"""Web pages in WARC archives whose records are compressed with a shared dictionary.

Each task writes one ``.warc.zst`` file.  A Zstandard dictionary, trained on the first
records of the file, stands in a leading skippable frame.  Every record is a frame of its
own, so a reader can start at any record, and the dictionary makes up for the small frames.
Of pages with equal content one is archived in full, and the others are revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import small_side
from salesmart.sources.store import cut_lineage

DICTIONARY_FRAME = 0x184D2A5D
#: Bytes of records that a dictionary is trained on, and its size.
SAMPLE_BYTES, DICTIONARY_BYTES = 2 << 20, 64 << 10
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit has the headers of its response but not the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{RECORD_ID}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;=~") if url else None,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": f"<{RECORD_ID}{refers_to}>" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def store_uri(path: str) -> str:
    """``path`` as Arrow's file systems name it; Hadoop has other names for the same stores."""
    if path.startswith("file:"):
        return "file:///" + path.removeprefix("file:").lstrip("/")
    for scheme in ("s3a://", "s3n://"):
        if path.startswith(scheme):
            return "s3://" + path.removeprefix(scheme)
    return path


def _file_system(path: str):
    """File system and path of a folder that all executors share."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(store_uri(path))


def write_archive(records: Iterator[bytes], file) -> int:
    """Write ``records`` to the open ``file`` and return their number."""
    import zstandard

    first, size, count = [], 0, 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, first, k=256, d=8)
    except zstandard.ZstdError:  # too few records to learn from
        dictionary = zstandard.ZstdCompressionDict(b"".join(first)[:DICTIONARY_BYTES])
    content = dictionary.as_bytes()
    file.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    for part in (first, records):
        for record in part:
            file.write(compressor.compress(record))
            count += 1
    return count


def _write(folder: str, date: str):
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            columns = (batch.column(c) for c in ("page_id", "url", "html", "refers_to"))
            for page_id, url, html, refers_to in zip(*columns):
                yield warc_record(page_id.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py(), date)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _file_system(folder)
        files.create_dir(path, recursive=True)
        name = f"{path}/pages-{TaskContext.get().partitionId():06d}.warc.zst"
        # A task that is run again replaces the file as a whole.
        unfinished = f"{name}.{uuid.uuid4().hex}"
        with files.open_output_stream(unfinished, compression=None) as file:
            count = write_archive(records(batches), file)
        files.move(unfinished, name)
        yield pa.RecordBatch.from_pydict({"name": [name], "records": pa.array([count], pa.int64())})

    return run


def archive_pages(
    pages: DataFrame,
    folder: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write every page to WARC files in ``folder``; returns ``name, records`` of each file.

    ``folder`` must be storage that all executors share.  Of pages with equal content the
    one with the largest id is a response record and the others revisit it.  A null page
    counts as empty; a null address is left out of the record; rows that share the largest
    id are all responses; an empty table gives files without records.
    """
    html = F.coalesce(F.col(html_column), F.lit(""))
    rows = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.col(url_column).cast("string").alias("url"),
        html.alias("html"),
        F.sha1(html.cast("binary")).alias("digest"),
    )
    copies = rows.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("pages"))
    marked = rows.join(small_side(copies.where("pages > 1").drop("pages")), "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to")
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return cut_lineage(marked.mapInArrow(_write(folder, date), "name string, records long"))


def read_archive(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record in an open archive."""
    import zstandard

    kind, size = struct.unpack("<II", file.read(8))
    if kind != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(file.read(size))
    frames = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(file, read_across_frames=True)
    stream = io.BufferedReader(frames, 1 << 20)
    while stream.readline():
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        yield fields, stream.read(int(fields["Content-Length"]))
        stream.read(4)


def _page_number(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").removeprefix(RECORD_ID)
    return int(number) if number.lstrip("-").isdigit() else None


def _read(folder: str):
    names = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = _file_system(folder)
        for name in (name.as_py() for batch in batches for name in batch.column("name")):
            rows = []
            with files.open_input_stream(name, compression=None) as file:
                for fields, block in read_archive(file):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    revisit = fields["WARC-Type"] == "revisit"
                    stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    rows.append(
                        (
                            _page_number(fields["WARC-Record-ID"]),
                            int(head.rpartition(b" ")[2]) if revisit else len(payload),
                            stated if revisit else payload_digest(payload),
                            fields["WARC-Type"],
                            _page_number(fields.get("WARC-Refers-To")),
                        )
                    )
                    if len(rows) == 10_000:
                        yield batch_of(rows)
                        rows = []
            yield batch_of(rows)

    return run


def read_archived_pages(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of the files that ``archive_pages`` returned for ``folder``.

    Columns: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.  Size and
    digest of a response are computed from the payload that was read.
    """
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return archives.mapInArrow(_read(folder), schema)
