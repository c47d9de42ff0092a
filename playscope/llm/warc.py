"""Web archives in Zstandard-compressed WARC files: writing pages and reading records back.

An archive starts with a skippable frame that holds the compression dictionary,
followed by one frame for each record, so records can be read one at a time.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playscope.llm.sampling import stratified_sample
from playscope.session import scratch_path
from playscope.sources.tables import read_table

#: Equal payloads of at least this many bytes are stored once.
SHORTEST_REVISIT = 100
#: An archive is closed once it holds so many bytes; a larger record makes one larger archive.
ARCHIVE_BYTES = 16 << 20
#: Pages, and characters of each, that the dictionary is made from at most, and its size in bytes.
DICTIONARY_PAGES, DICTIONARY_CHARS, DICTIONARY_BYTES = 400, 4_000, 32 << 10

_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_MAGIC = 0xFD2FB528
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class BadArchive(ValueError):
    """An archive that breaks the format."""


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                 revisit: bool, date: str) -> bytes:
    """One WARC record; a revisit holds the HTTP headers of its page but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha256:{digest}")]
    if url:
        fields.append(("WARC-Target-URI", "%0A".join(url.replace("\r", "%0D").split("\n"))))
    if revisit:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", _PROFILE)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _headers(data: bytes, what: str) -> tuple[str, dict[str, str], bytes]:
    head, mark, rest = data.partition(b"\r\n\r\n")
    if not mark:
        raise BadArchive(f"{what} headers don't end")
    first, *lines = head.decode().split("\r\n")
    pairs = [line.partition(":") for line in lines]
    if any(not colon for _, colon, _ in pairs):
        raise BadArchive(f"{what} header without a colon")
    return first, {name.strip().lower(): value.strip() for name, _, value in pairs}, rest


def parse_record(data: bytes) -> dict:
    """The parts of one record, after checking its version, lengths and payload digest."""
    version, fields, rest = _headers(data, "record")
    if not version.startswith("WARC/1."):
        raise BadArchive(f"not a WARC record: {version[:20]!r}")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise BadArchive(f"record without {', '.join(sorted(missing))}")
    if len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise BadArchive(f"record {fields['warc-record-id']} doesn't have the length that it states")
    _, http, payload = _headers(rest[:-4], "HTTP")
    revisit, size = fields["warc-type"] == "revisit", int(http.get("content-length", len(payload)))
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    if not revisit and (len(payload) != size or digest != hashlib.sha256(payload).hexdigest()):
        raise BadArchive(f"payload of {fields['warc-record-id']} differs from its length or digest")
    return {"record_id": fields["warc-record-id"], "record_type": fields["warc-type"], "url": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"), "payload_bytes": size, "payload_digest": digest,
            "payload": None if revisit else payload}


def frame_end(data: memoryview, at: int) -> int:
    """Where the Zstandard frame that starts at ``at`` ends."""
    try:
        parameters = zstandard.get_frame_parameters(data[at:at + 18])
        at += zstandard.frame_header_size(data[at:at + 18])
        last = False
        while not last:
            word = int.from_bytes(data[at:at + 3], "little")
            last, kind, size = bool(word & 1), word >> 1 & 3, word >> 3
            at += 3 + (1 if kind == 1 else size)  # kind 1 is one byte repeated
        at += 4 * parameters.has_checksum
    except (zstandard.ZstdError, IndexError) as error:
        raise BadArchive(f"broken frame: {error}") from error
    if at > len(data):
        raise BadArchive("the archive breaks off inside a frame")
    return at


def read_records(archive: bytes) -> Iterator[dict]:
    """The records of an archive, decoding one frame at a time."""
    data, at, dictionary = memoryview(archive), 0, None
    if len(data) >= 8 and struct.unpack_from("<I", data)[0] == _DICTIONARY_MAGIC:
        at = 8 + struct.unpack_from("<I", data, 4)[0]
        stored = bytes(data[8:at])
        if stored[:4] == struct.pack("<I", _FRAME_MAGIC):  # a dictionary may be compressed itself
            stored = zstandard.ZstdDecompressor().decompressobj().decompress(stored)
        dictionary = zstandard.ZstdCompressionDict(stored)
    reader = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    while at < len(data):
        end = frame_end(data, at)
        try:
            record = reader.decompressobj().decompress(data[at:end])
        except zstandard.ZstdError as error:
            raise BadArchive(f"broken frame: {error}") from error
        yield parse_record(record)
        at = end


def train_dictionary(pages: DataFrame) -> bytes | None:
    """A compression dictionary from a bounded sample of pages; None if they are too few for one."""
    heads = pages.where("html is not null").select(
        "page_id", F.substring("html", 1, DICTIONARY_CHARS).alias("html"), F.lit("page").alias("kind"))
    sample = stratified_sample(heads, "kind", "page_id", DICTIONARY_PAGES).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [row["html"].encode() for row in sample]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return None


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, url, html, digest, revisit, refers_to`` for every page.

    Of pages with equal payloads of ``SHORTEST_REVISIT`` bytes or more, the one
    with the smallest id is stored and the others refer to it; rows that share
    that id are all stored. Ids and digests are compared without the pages.
    """
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest"))
    shared = (keyed.where(F.octet_length("html") >= SHORTEST_REVISIT).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    others = (keyed.select("page_id", "digest").distinct().join(shared, "digest")
              .select(F.col("page_id").alias("_id"), F.col("digest").alias("_digest"), "first"))
    joined = keyed.join(others, keyed["page_id"].eqNullSafe(others["_id"]) & (keyed["digest"] == others["_digest"]), "left")
    revisit = F.col("_digest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    return (joined.withColumn("revisit", revisit)
            .select("page_id", "url", "html", "digest", "revisit", F.when(F.col("revisit"), F.col("first")).alias("refers_to")))


def write_archives(pages: DataFrame, folder: str, dictionary: bytes | None = None) -> DataFrame:
    """Write every page as a record to archives in ``folder``, a place that all executors share.

    Takes the columns of ``mark_revisits`` and returns ``archive`` (file name)
    and ``records``. A task that is run again writes new files; only those of
    the returned table count. ``dictionary`` goes to the head of every archive.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        writer = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True)
        lead = struct.pack("<II", _DICTIONARY_MAGIC, len(dictionary)) + dictionary if dictionary else b""
        frames, size = [lead], 0

        def close() -> pa.RecordBatch:
            name = f"pages-{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{path}/{name}", compression=None) as out:
                for frame in frames:
                    out.write(frame)
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([len(frames) - 1])], ["archive", "records"])

        for batch in batches:
            for page_id, url, html, digest, revisit, refers_to in zip(*batch.columns):
                frames.append(writer.compress(record_bytes(
                    page_id.as_py(), url.as_py(), html.as_py().encode(), digest.as_py(), refers_to.as_py(),
                    revisit.as_py(), date)))
                size += len(frames[-1])
                if size >= ARCHIVE_BYTES:
                    yield close()
                    frames, size = [lead], 0
        if len(frames) > 1:
            yield close()

    return pages.mapInArrow(write, "archive string, records long").checkpoint()


def read_archives(spark: SparkSession, folder: str, archives: DataFrame | None = None) -> DataFrame:
    """The records of the archives in ``folder``, or of those that ``archives`` names.

    Returns ``record_id, record_type, url, refers_to, payload_bytes,
    payload_digest, payload`` (null for revisits). A record with wrong headers,
    lengths or digest fails the job. Archives are read one at a time in a task
    and must be smaller than 2 GB.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([*[(name, pa.string()) for name in ("record_id", "record_type", "url", "refers_to")],
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for content in batch.column(0):
                block, size = [], 0
                for record in read_records(content.as_buffer()):
                    block.append(record)
                    size += record["payload_bytes"]
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(block, schema)
                        block, size = [], 0
                yield pa.RecordBatch.from_pylist(block, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    if archives is not None:
        # Spark's driver lists the files of the folder in any case, so their names can go to every task.
        files = (files.withColumn("archive", F.element_at(F.split("path", "/"), -1))
                 .join(F.broadcast(archives.select("archive")), "archive", "left_semi"))
    return files.select("content").mapInArrow(
        read, "record_id string, record_type string, url string, refers_to string, payload_bytes long, "
              "payload_digest string, payload binary")


def _page_number(record_id: str) -> Column:
    return F.regexp_extract(record_id, r"<urn:page:(-?\d+)>", 1).try_cast("long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then list the records read back from the archives."""
    folder = scratch_path(spark, "warc")
    pages = read_table(spark, data_dir, "pages")
    written = write_archives(mark_revisits(pages), folder, train_dictionary(pages))
    return read_archives(spark, folder, written).select(
        _page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        _page_number("refers_to").alias("refers_to"))
