"""Web archives written and read as a table of payload chunks.

A payload travels as rows ``(record_id, chunk_no, data)`` of bounded size, both on its way
into an archive and out of it, so neither side ever holds a whole record.  Each chunk that is read carries the
number of payload bytes so far and their SHA-1, so the last one describes the whole payload.
Every record is a gzip member of its own, as archive tools expect.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.llm.places import with_scheme
from cratewise.llm.tables import read, stored
from cratewise.session import fresh_work_dir

CHUNK_BYTES = 1 << 20
FILE_BYTES = 1 << 30  # a task starts another archive beyond this size
DATE = "1970-01-01T00:00:00Z"
CHUNKS = "record_id bigint, chunk_no int, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, is_last boolean, data binary"


def plan_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", min_bytes: int = 0) -> DataFrame:
    """One row per record: id, url, payload, its size and SHA-1, ``record_type`` and ``refers_to``.

    Of equal payloads of at least ``min_bytes`` bytes, the record with the largest id is a response and
    the others revisit it.  A null payload is empty.  Only ids and digests are shuffled to find that
    out.  Rows that repeat an id are records of their own; each type follows from the row's own payload.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    records = pages.select(F.col(id_col).alias("record_id"), F.col(url_col).alias("url"), payload.alias("payload"))
    records = records.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    digests = records.select("record_id", "digest", F.octet_length("payload").alias("n"))
    equal = digests.where(F.col("n") >= min_bytes).groupBy("digest").agg(F.max("record_id").alias("refers_to"), F.count("*").alias("n"))
    equal = stored(equal.where("n > 1").drop("n"), "equal-payloads")
    revisits = stored(digests.join(equal, "digest").where("record_id <> refers_to").select("record_id", "digest", "refers_to").distinct(), "revisits")
    return records.join(revisits, ["record_id", "digest"], "left").drop("digest").select(
        "*", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"), F.sha1("payload").alias("sha1"))


def _head(row: dict) -> bytes:
    """WARC header lines of a record.  A revisit has no block; its digest is that of the payload it stands for."""
    digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
    url = (row["url"] or "").translate({c: "%%%02X" % c for c in (*range(33), 127)})
    length = row["payload_bytes"] if row["record_type"] == "response" else 0
    lines = [
        "WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <urn:record:{row['record_id']}>", f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {row['payload_bytes']}",
        "Content-Type: text/html; charset=utf-8", f"Content-Length: {length}"]
    if row["record_type"] == "revisit":
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:record:{row['refers_to']}>"]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``plan_records`` rows as ``*.warc.gz`` files in ``folder``; return ``(path, n_records)``.

    ``folder`` must be shared by all executors.  A task that runs again writes files of new names,
    and only the files of tasks that finished are returned.
    """
    n_chunks = F.greatest(F.ceil(F.col("payload_bytes") / CHUNK_BYTES), F.lit(1)).cast("int")
    last = F.when(F.col("record_type") == "response", n_chunks).otherwise(1)
    chunks = records.select("*", F.explode(F.sequence(F.lit(1), last)).alias("chunk_no"), last.alias("last")).select(
        "record_id", "url", "record_type", "refers_to", "payload_bytes", "sha1", "chunk_no", "last",
        F.when(F.col("record_type") == "response", F.expr(f"substring(payload, (chunk_no - 1) * {CHUNK_BYTES} + 1, {CHUNK_BYTES})")).otherwise(F.lit(b"")).alias("data"))

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, path, size, n = None, "", 0, 0
        for row in (row for batch in batches for small in _slices(batch) for row in small.to_pylist()):
            if out is None:
                name = f"{uuid.uuid4().hex}.warc.gz"
                out, path, size, n = store.open_output_stream(posixpath.join(root, name), compression=None), posixpath.join(folder, name), 0, 0
            if row["chunk_no"] == 1:
                member = zlib.compressobj(6, wbits=31)
                size += out.write(member.compress(_head(row))) or 0
            size += out.write(member.compress(row["data"])) or 0
            if row["chunk_no"] == row["last"]:
                size += out.write(member.compress(b"\r\n\r\n") + member.flush()) or 0
                n += 1
                if size >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n]})

    return stored(chunks.mapInArrow(write, "path string, n_records bigint"), "archive-files")


def _slices(batch: pa.RecordBatch, rows: int = 64) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


class _Members:
    """The decompressed bytes of a file of gzip members, read a piece at a time."""

    def __init__(self, source):
        self.source, self.member, self.ready, self.begun = source, zlib.decompressobj(31), b"", False

    def _fill(self) -> bool:
        raw = self.member.unconsumed_tail
        if self.member.eof:
            raw, self.member, self.begun = self.member.unused_data, zlib.decompressobj(31), False
        raw = raw or self.source.read(1 << 18)
        self.begun |= bool(raw)
        self.ready += self.member.decompress(raw, 1 << 20)
        return bool(raw)

    def take(self, n: int) -> bytes:
        """The next ``n`` bytes, or what is left."""
        while len(self.ready) < n and self._fill():
            pass
        found, self.ready = self.ready[:n], self.ready[n:]
        return found

    def head(self) -> dict[str, str]:
        """The next record's header fields; empty at the end of the file."""
        while b"\r\n\r\n" not in self.ready:
            if not self._fill():
                if self.ready or self.begun:
                    raise EOFError("the archive ends within a record")
                return {}
        lines, _, self.ready = self.ready.partition(b"\r\n\r\n")
        return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])


def read_chunks(source, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """The records of one archive as chunk rows, each with the size and digest of the payload so far.

    The single row of a revisit carries the size and digest that its header states.
    """
    members = _Members(source)
    while head := members.head():
        left, digest, size, number = int(head["Content-Length"]), hashlib.sha1(), 0, 0
        refers_to = head.get("WARC-Refers-To")
        row = {"record_id": _id(head["WARC-Record-ID"]), "record_type": head["WARC-Type"], "refers_to": refers_to and _id(refers_to)}
        while True:
            data = members.take(min(left, chunk_bytes))
            if left and not data:
                raise EOFError(f"record {row['record_id']} ends {left} bytes early")
            left, size, number = left - len(data), size + len(data), number + 1
            digest.update(data)
            so_far = base64.b32encode(digest.digest()).decode()
            if refers_to:
                size, so_far = int(head["X-Payload-Length"]), head["WARC-Payload-Digest"].removeprefix("sha1:")
            yield row | {"chunk_no": number, "payload_bytes": size, "payload_digest": so_far, "is_last": not left, "data": data}
            if not left:
                break
        members.take(4)


def _id(name: str) -> int | None:
    value = name.rsplit(":", 1)[1].rstrip(">")
    return None if value == "None" else int(value)


def read_archives(files: DataFrame, with_data: bool = True) -> DataFrame:
    """The chunk table of the archives in column ``path``; ``data`` is null unless ``with_data``."""

    def run(batches):
        schema = pa.schema([("record_id", pa.int64()), ("chunk_no", pa.int32()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("is_last", pa.bool_()), ("data", pa.binary())])
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_stream(name, compression=None) as source:
                rows, held = [], 0
                for row in read_chunks(source):
                    if not with_data:
                        row["data"] = None
                    rows.append(row)
                    held += len(row["data"] or b"")
                    if held >= 4 * CHUNK_BYTES or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    # A fixed count spreads the archives over tasks: rows that hold only paths would be merged into one.
    return files.select("path").repartition(max(1, files.count())).mapInArrow(run, CHUNKS)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and return one row per record."""
    folder = with_scheme(spark, fresh_work_dir(spark, "archives"))
    files = write_archives(plan_records(read(spark, tables_dir, "pages")), folder)
    whole = read_archives(files, with_data=False).where("is_last")
    return whole.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
