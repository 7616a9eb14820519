"""Web pages as WARC archives, written and read in chunks.

A payload passes through Python as a run of rows of a chunk table (record,
chunk number, bytes), never as a whole.  The writer appends chunk after chunk
to a compressed archive; the reader turns an archive back into such rows.  The
SHA-1 digest of a payload is carried from chunk to chunk.

Pages with equal payloads are stored once.  The page with the smallest id is
the ``response``; the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import read_table, saved
from encore.session import run_folder

CHUNK = 1 << 18
ARCHIVE_BYTES = 1 << 30
ROWS_SENT = 64
PROFILE = "http://netpreservation.org/warc/1.1/revisit/identical-payload-digest"
RECORD = re.compile(r"<urn:page:(-?\d*)>")
CHUNKS = "payload_bytes bigint, chunk int, last boolean, data binary"


def page_chunks(pages: DataFrame, size: int = CHUNK) -> DataFrame:
    """The chunk table of ``pages``: its columns but ``html``, then payload_bytes, chunk, last and data.

    Each row holds ``size`` bytes of the html in UTF-8; rows of a page follow
    each other.  A page without html has one empty chunk.
    """
    others = [c for c in pages.columns if c != "html"]
    rows = pages.select(*others, F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    length = F.length("payload")
    final = F.greatest(F.ceil(length / size) - 1, F.lit(0)).cast("int")
    return rows.select(*others, "payload", final.alias("final"), F.explode(F.sequence(F.lit(0), final)).alias("chunk")).select(
        *others, length.cast("bigint").alias("payload_bytes"), "chunk", (F.col("chunk") == F.col("final")).alias("last"),
        F.col("payload").substr(F.col("chunk") * size + 1, F.lit(size)).alias("data"))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Small batches of rows, so that few chunks are in memory at once."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_SENT:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def payload_digests(chunks: DataFrame) -> DataFrame:
    """One row per record of a chunk table: its columns but chunk, last and data, then payload_digest (base32 SHA-1)."""
    others = [c for c in chunks.columns if c not in ("chunk", "last", "data")]
    kept = chunks.select(*others, "last", "data")
    schema = chunks.select(*others).schema.add("payload_digest", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = hashlib.sha1()
        for batch in batches:
            ends, digests = [], []
            for i, (last, data) in enumerate(zip(batch.column("last").to_pylist(), batch.column("data"))):
                sha.update(data.as_buffer())
                if last:
                    ends.append(i)
                    digests.append(base64.b32encode(sha.digest()).decode())
                    sha = hashlib.sha1()
            records = batch.select(others).take(pa.array(ends, pa.int64()))
            yield pa.RecordBatch.from_arrays([*records.columns, pa.array(digests, pa.string())], [*others, "payload_digest"])

    return kept.mapInArrow(run, schema)


def _files(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def _header(page: int | None, url: str | None, digest: str, length: int, first: int | None, date: str) -> bytes:
    fields = {
        "WARC-Type": "response" if first is None else "revisit", "WARC-Date": date,
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Target-URI": re.sub(r"\s+", "%20", url or ""), "WARC-Payload-Digest": f"sha1:{digest}"}
    if first is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": PROFILE}
    fields["Content-Length"] = str(length)
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n"


def write_archives(pages: DataFrame, folder: str, least: int = 0, chunk: int = CHUNK,
                   date: datetime.datetime | None = None) -> DataFrame:
    """Write one record for each row of ``pages`` (page_id, url, html) to compressed archives in ``folder``.

    Pages with equal payloads of at least ``least`` bytes are stored once; of
    equal rows that repeat the smallest page id each is a response.
    Records carry ``date``, by default the time of this call.
    ``folder`` must be open to all executors.  A task names its archives anew
    each time it runs, and only those of tasks that ended well are returned, one
    ``archive`` path per row.
    """
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html", F.xxhash64("html").alias("mark"))
    digests = saved(payload_digests(page_chunks(rows.drop("url"), chunk)).distinct(), "payload-digests")
    firsts = digests.filter(F.col("payload_bytes") >= least).groupBy("payload_digest").agg(F.min("page_id").alias("first"))
    roles = digests.join(firsts, "payload_digest", "left").select(
        F.col("page_id").alias("_page"), F.col("mark").alias("_mark"), "payload_digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("first"))
    same = rows["page_id"].eqNullSafe(roles["_page"]) & (rows["mark"] == roles["_mark"])
    stored = rows.join(roles, same).select(
        "page_id", "url", "payload_digest", "first", F.when(F.col("first").isNull(), F.col("html")).alias("html"))

    stamp = (date or datetime.datetime.now(datetime.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _files(folder)
        out, names, packer = None, [], None
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in batch.schema.names if c != "data"]
            for page, url, digest, first, size, number, last, data in zip(*columns, batch.column("data")):
                if number == 0:
                    if out is None or out.tell() > ARCHIVE_BYTES:
                        if out:
                            out.close()
                        names.append(f"{folder}/{uuid.uuid4().hex}.warc.gz")
                        out = files.open_output_stream(f"{root}/{names[-1].rpartition('/')[2]}", compression=None)
                    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
                    out.write(packer.compress(_header(page, url, digest, size, first, stamp)))
                out.write(packer.compress(data.as_buffer()))
                if last:
                    out.write(packer.compress(b"\r\n\r\n") + packer.flush())
        if out:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["archive"])

    files, root = _files(folder)
    files.create_dir(root)
    return saved(page_chunks(stored, chunk).mapInArrow(run, "archive string"), "archives")


def _records(stream, chunk: int) -> Iterator[tuple]:
    """Chunk rows of the records in an open archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        left, number = int(fields["Content-Length"]), 0
        page, first = (RECORD.fullmatch(fields.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To"))
        about = (int(page[1]) if page and page[1] else None, fields["WARC-Target-URI"], fields["WARC-Type"],
                 fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(first[1]) if first else None, left)
        while left or not number:
            data = stream.read(min(chunk, left))
            if left and not data:
                raise ValueError("the archive ends inside a record")
            left -= len(data)
            yield (*about, number, not left, data)
            number += 1
        stream.read(4)


def read_archives(archives: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """The chunk table of the archives named by ``archive``: page_id, url, record_type, stored_digest, refers_to and the chunk."""
    names = ["page_id", "url", "record_type", "stored_digest", "refers_to", "payload_bytes", "chunk", "last", "data"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary()]
    schema = pa.schema(list(zip(names, kinds)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                files, path = _files(archive)
                with files.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    yield from _batches(_records(stream, chunk), schema)

    # a task for each archive: the list is short, so Spark would hand it to one task otherwise
    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(
        run, f"page_id bigint, url string, record_type string, stored_digest string, refers_to bigint, {CHUNKS}")


def archived_records(archives: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """One row per archived record: page_id, payload_bytes, payload_digest, record_type and refers_to.

    The size and digest of a response are measured on the bytes read back, and
    a response that does not match its stored digest stops the job.  A revisit
    has those of the response it refers to.
    """
    read = saved(payload_digests(read_archives(archives, chunk)), "archived-records")
    response = F.col("record_type") == "response"
    checked = F.when(response & (F.col("payload_digest") != F.col("stored_digest")),
                     F.raise_error(F.concat(F.lit("damaged record of page "), F.col("page_id").cast("string")))).otherwise(
        F.col("stored_digest"))
    sizes = read.filter(response).groupBy("stored_digest").agg(F.max("payload_bytes").alias("size"))
    return read.join(sizes, "stored_digest", "left").select(
        "page_id", F.coalesce("size", "payload_bytes").alias("payload_bytes"), checked.alias("payload_digest"),
        "record_type", "refers_to")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the whole ``pages`` table in the working folder, and what is read back from it."""
    return archived_records(write_archives(read_table(spark, root, "pages"), run_folder(spark, "warc")))
