"""Web archives: gzip-compressed WARC files written by tasks and read in byte ranges."""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.files import create, new_name, open_input

_MAGIC = b"\x1f\x8b\x08"
_READ = 1 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = (
    "file string, position long, record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def write_warc(pages: DataFrame, folder: str, least_bytes: int = 1000, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to ``folder``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest id is stored; the others become revisit records that name it and
    keep only the HTTP headers. Pages that share that id are all stored. A null
    ``html`` is an empty payload, a null ``url`` an empty address; other columns
    are ignored. The stored copies are found on digests, counted before any
    shuffle. Returns ``file`` and ``size`` of the archives.
    """
    spark = pages.sparkSession
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("payload")).withColumn("digest", F.sha1("payload"))
    large = F.octet_length("payload") >= least_bytes
    stored = (
        rows.where(large).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    rows = rows.join(stored, "digest", "left").select(
        F.col("page_id").cast("string"),
        "url",
        "payload",
        "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored").cast("string")).alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = new_name(folder, ".warc.gz"), None
        for batch in batches:
            file = file or create(name)
            for values in zip(*(column for column in batch.columns)):
                file.write(_record(*(value.as_py() for value in values), date))
        if file:
            size = file.tell()
            file.close()
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([size])], ["file", "size"])

    rows.mapInArrow(write, "file string, size long").write.parquet(f"{folder}/archives")
    return spark.read.parquet(f"{folder}/archives")


def _record(page_id: str | None, url: str, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to else head + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<urn:page:{page_id or ''}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def read_warc(spark: SparkSession, archives: DataFrame, range_bytes: int = 16 << 20) -> DataFrame:
    """Every record of ``archives`` (``file``, ``size``), read in byte ranges.

    A large archive is many tasks' work. Each task looks in its range for the
    first bytes of a gzip member, takes a candidate for one only if it decodes to
    a WARC header, and reads the records that start inside its range, the last of
    them to its end. ``payload_bytes`` is the length of the full payload, also for
    revisits, whose ``payload`` is null. Digests come in lower-case hex. Records that
    aren't HTTP responses have their whole block as payload. A file that isn't
    compressed by record has no further records after its first member.
    """
    size = F.col("size")
    ranges = archives.where(size > 0).select(
        "file", F.explode(F.sequence(F.lit(0).cast("long"), size - 1, F.lit(range_bytes).cast("long"))).alias("start")
    )
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = {name: type_ for name, type_ in (x.split() for x in _RECORDS.split(", "))}
        arrow = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
        schema = pa.schema([(name, arrow[type_]) for name, type_ in kind.items()])
        for batch in batches:
            for part in batch.to_pylist():
                rows, held = [], 0
                with open_input(part["file"]) as file:
                    for position, raw in _members(file, part["start"], part["start"] + range_bytes):
                        rows.append({"file": part["file"], "position": position, **_parsed(raw)})
                        held += len(raw)
                        if held > _READ:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.repartition(spread, "file", "start").mapInArrow(read, _RECORDS)


def _members(file, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Position and content of the gzip members that start from ``start`` up to ``end``."""
    position = _first_member(file, start, end)
    while position is not None and position < end:
        file.seek(position)
        unpack, out, used = zlib.decompressobj(31), [], 0
        while not unpack.eof and (data := file.read(_READ if used else 1 << 16)):
            out.append(unpack.decompress(data))
            used += len(data)
        if not unpack.eof:
            raise EOFError(f"the record at byte {position} is cut short")
        yield position, b"".join(out)
        position += used - len(unpack.unused_data)
        file.seek(position)
        if file.read(3) != _MAGIC:
            return


def _first_member(file, start: int, end: int) -> int | None:
    """The first position in the range where a gzip member with a WARC header starts."""
    while start < end:
        file.seek(start)
        block = file.read(min(_READ, end - start) + len(_MAGIC) - 1)
        at = block.find(_MAGIC)
        while at >= 0:
            file.seek(start + at)
            try:
                if zlib.decompressobj(31).decompress(file.read(1 << 10), 64).startswith(b"WARC/"):
                    return start + at
            except zlib.error:
                pass
            at = block.find(_MAGIC, at + 1)
        start += _READ
    return None


def _parsed(raw: bytes) -> dict:
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[: int(fields.get("content-length", len(rest)))]
    size, payload = len(block), block
    if block.startswith(b"HTTP/"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(_fields(http).get("content-length", len(payload)))
    revisit = fields.get("warc-type") == "revisit"
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": base64.b32decode(digest).hex() if digest else None,
        "payload_bytes": size,
        "payload": None if revisit else payload,
    }


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}
