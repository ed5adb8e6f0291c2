"""Conversion of legacy ARC archives to WARC, and reading WARC back.

ARC record headers are one line whose fields the file's version block names, so versions
1 and 2 are parsed alike; bodies have a declared length. The converter gives each capture
a WARC record id, date, type and digests. A payload that several captures share is kept
once, and the other captures become revisits.

Archives are gzip text files written and read by Spark, so they can lie in any store that
Spark reaches. Tasks read them as a stream, one record at a time.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantcast.llm.storage import stored

RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
#: Headers of this converter's records, for what the standard has no field for.
PAYLOAD_LENGTH, NUMBER, REFERS_TO_NUMBER = "Payload-Length", "Capture-Number", "Refers-To-Capture-Number"
#: zlib's level four takes half the time of its default six for archives a twentieth larger.
GZIP_LEVEL = "FOUR"
#: The last bits of a capture's number are part of its record id.
NUMBER_BITS = 62


class _Stream:
    """Lines and counted bytes of one archive, from its lines without their ends."""

    def __init__(self, lines: Iterator[bytes]):
        self.lines = lines
        self.left = b""

    def line(self) -> bytes | None:
        if self.left:
            line, self.left = self.left[:-1], b""
            return line
        return next(self.lines, None)

    def read(self, size: int) -> bytes:
        parts, held = [self.left], len(self.left)
        while held < size:
            line = next(self.lines, None)
            if line is None:
                raise ValueError(f"archive ends {size - held} bytes before a record does")
            parts.append(line + b"\n")
            held += len(line) + 1
        data = b"".join(parts)
        self.left = data[size:]
        return data[:size]


def _parsed(
    spark: SparkSession, folder: str, parse: Callable[[str, _Stream], Iterator[tuple]], schema: pa.Schema, kinds: str
) -> DataFrame:
    """Rows that ``parse`` yields from the path and content of each archive of a folder."""

    def read(batches):
        lines = (
            (path, line.as_py())
            for batch in batches
            for path, line in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
        )
        rows, held = [], 0
        for path, group in groupby(lines, key=lambda x: x[0]):
            for row in parse(path, _Stream(line for _, line in group)):
                rows.append(row)
                held += sum(len(x) for x in row if isinstance(x, bytes))
                if held > 8_000_000 or len(rows) == 10_000:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema
                    )
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema
            )

    lines = spark.read.option("lineSep", "\n").text(folder)
    return lines.select("_metadata.file_path", F.col("value").cast("binary")).mapInArrow(read, kinds)


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The header of an HTTP response, blank line included, and its payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, blank, payload = block.partition(b"\r\n\r\n")
    return head + blank, payload


def arc_records(stream: _Stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by the names in the version block, and body of each ARC record."""
    names: list[str] = []
    while (line := stream.line()) is not None:
        if not line.strip():
            continue
        header = line.decode("utf-8", "replace")
        if header.startswith("filedesc://"):
            described = stream.read(int(header.rsplit(" ", 1)[1])).decode("utf-8", "replace")
            names = described.splitlines()[1].split(" ")
            continue
        if not names:
            raise ValueError("an ARC record comes before the version block")
        # only the address, which comes first, may hold spaces
        fields = dict(zip(names, header.rsplit(" ", len(names) - 1), strict=True))
        yield fields, stream.read(int(fields["Archive-length"]))


def record_id(number: int, digest: str) -> str:
    """A version 8 UUID of the payload digest and the capture's number."""
    high = int.from_bytes(base64.b32decode(digest)[:8], "big")
    bits = (high >> 16 << 80) | (8 << 76) | ((high & 0xFFF) << 64) | (2 << 62) | (number % (1 << NUMBER_BITS))
    return f"<urn:uuid:{uuid.UUID(int=bits)}>"


def unnumbered_id(archive: str, position: int) -> str:
    """The record id of a capture without a number: a version 5 UUID of where it lies."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{position}')}>"


def read_arc(spark: SparkSession, folder: str, number_header: str, with_block: bool = True) -> DataFrame:
    """One row per ARC capture: its number, payload size and hash, and the record itself.

    ``number_header`` names the HTTP header in which the crawler numbered its captures.
    A capture without it has a null number and a record id of its own as ``own_id``.
    """
    wanted = re.compile(rb"(?im)^" + re.escape(number_header.encode()) + rb":\s*(-?\d+)")

    def parse(path: str, stream: _Stream):
        for position, (fields, block) in enumerate(arc_records(stream)):
            head, payload = split_http(block)
            found = wanted.search(head)
            known = (int(found[1]), None) if found else (None, unnumbered_id(path, position))
            row = (*known, len(payload), hashlib.sha256(payload).digest())
            if with_block:
                row += tuple(fields[x] for x in ("URL", "IP-address", "Archive-date", "Content-type")) + (block,)
            yield row

    schema = [("number", pa.int64()), ("own_id", pa.string())]
    schema += [("payload_bytes", pa.int64()), ("payload_key", pa.binary())]
    kinds = "number bigint, own_id string, payload_bytes bigint, payload_key binary"
    if with_block:
        schema += [(x, pa.string()) for x in ("url", "ip", "date", "media_type")] + [("block", pa.binary())]
        kinds += ", url string, ip string, date string, media_type string, block binary"
    return _parsed(spark, folder, parse, pa.schema(schema), kinds)


def warc_record(number, own_id, url, ip, date, media_type, block: bytes, response, response_id) -> bytes:
    """A WARC record without its end; a revisit keeps only the HTTP header.

    The capture and the one it revisits, if any, each have a number or else a record id.
    A block without an HTTP header, such as a DNS answer, is a resource.
    """
    head, payload = split_http(block)
    digest = payload_digest(payload)
    revisit = response is not None or response_id is not None
    if head:
        media_type = "application/http; msgtype=response"
    elif "/" not in media_type:  # legacy crawlers wrote "no-type" where they knew none
        media_type = "application/octet-stream"
    stamp = "{}-{}-{}T{}:{}:{}Z".format(date[:4], *(date[i : i + 2] for i in range(4, 14, 2)))
    body = head if revisit else block
    fields = {
        "WARC-Type": "revisit" if revisit else "response" if head else "resource",
        "WARC-Record-ID": own_id or record_id(number, digest),
        "WARC-Date": stamp,
        "WARC-Target-URI": url,
        "WARC-IP-Address": ip,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{payload_digest(body)}",
        PAYLOAD_LENGTH: len(payload),
        "Content-Type": media_type,
        "Content-Length": len(body),
    }
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": response_id or record_id(response, digest)}
    fields |= {k: v for k, v in {NUMBER: number, REFERS_TO_NUMBER: response}.items() if v is not None}
    lines = ["WARC/1.0", *(f"{k}: {v}" for k, v in fields.items()), "", ""]
    return "\r\n".join(lines).encode() + body


def convert_arc(
    spark: SparkSession, arc_folder: str, warc_folder: str, number_header: str, min_revisit_bytes: int = 0
) -> None:
    """Writes the captures of ARC archives as WARC archives to a new folder.

    Of captures with equal payloads of at least ``min_revisit_bytes`` the one with the
    largest number is the response, and the others revisit it. Captures without a number
    get a record id from their archive's path and their position in it, and are revisited
    only where no numbered capture has the payload. Captures that share a number and a
    payload have equal records. Empty archives give an empty folder.
    """
    slim = stored(read_arc(spark, arc_folder, number_header, with_block=False).distinct(), "captures")
    shared = slim.where(F.col("payload_bytes") >= min_revisit_bytes)
    responses = shared.groupBy("payload_key").agg(
        F.max(F.struct("number", "own_id")).alias("kept"), F.count("*").alias("n")
    )
    # only captures that revisit another need to be told so
    revisits = shared.join(responses.where("n > 1"), "payload_key").where("struct(number, own_id) != kept")
    revisits = revisits.select(
        F.col("number").alias("by_number"),
        F.col("own_id").alias("by_id"),
        F.col("payload_key").alias("by_key"),
        F.col("kept.number").alias("response"),
        F.col("kept.own_id").alias("response_id"),
    )
    revisits = stored(revisits, "revisits")
    same = (
        F.col("number").eqNullSafe(F.col("by_number"))
        & F.col("own_id").eqNullSafe(F.col("by_id"))
        & (F.col("payload_key") == F.col("by_key"))
    )
    told = read_arc(spark, arc_folder, number_header).join(revisits, same, "left").select(
        "number", "own_id", "url", "ip", "date", "media_type", "block", "response", "response_id"
    )

    def build(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = zip(*(c.to_pylist() for c in batch.slice(at, 500).columns), strict=True)
                records = [warc_record(*row) for row in rows]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    records = told.mapInArrow(build, "record binary").select(F.col("record").cast("string"))
    packed = records.write.option("compression", "gzip").option("zlib.compress.level", GZIP_LEVEL)
    packed.option("lineSep", RECORD_END).text(warc_folder)


def warc_records(stream: _Stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Named fields (in lower case) and block of each WARC record."""
    while (line := stream.line()) is not None:
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError("a WARC record begins with its version")
            continue
        fields = {}
        while (line := stream.line()) and line.strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per record: its number, type, payload size and digest, what it revisits.

    Archives of any crawler are read. ``number`` and ``refers_to`` are the numbers that
    ``convert_arc`` gave the capture and the one it revisits, and null elsewhere;
    ``record_id`` and ``refers_to_id`` identify every record. The payload is the block
    without its HTTP response header. A revisit has none: its digest is the one that its
    header gives, and its size is known for converted captures alone. Payloads of these
    must agree with their header. Fields that a record lacks are null.
    """

    def parse(_: str, stream: _Stream):
        for fields, block in warc_records(stream):

            def number(name: str, fields=fields) -> int | None:
                return int(fields[name.lower()]) if name.lower() in fields else None

            size, payload = number(PAYLOAD_LENGTH), None
            digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
            if fields["warc-type"] != "revisit":
                payload = split_http(block)[1]
                found = len(payload), payload_digest(payload)
                if size is not None and found != (size, digest):
                    raise ValueError(f"the payload of {fields['warc-record-id']} does not match its header")
                size, digest = found
            row = (
                number(NUMBER),
                fields.get("warc-target-uri"),
                fields.get("warc-date"),
                fields["warc-type"],
                size,
                digest,
                number(REFERS_TO_NUMBER),
                fields.get("warc-record-id"),
                fields.get("warc-refers-to"),
            )
            yield (*row, payload) if with_payload else row

    names = ["number", "url", "date", "record_type", "payload_bytes", "payload_digest", "refers_to"]
    names += ["record_id", "refers_to_id"]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    types += [pa.string(), pa.string()]
    kinds = "number bigint, url string, date string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint"
    kinds += ", record_id string, refers_to_id string"
    if with_payload:
        names, types, kinds = [*names, "payload"], [*types, pa.binary()], kinds + ", payload binary"
    return _parsed(spark, folder, parse, pa.schema(list(zip(names, types, strict=True))), kinds)
