"""Web archives: WARC files written and read by Spark, payloads in chunks.

A page becomes one WARC record, or several segments if its payload is large: a
table of rows with a record identifier and a chunk number, each carrying the
digest of the payload up to its end. The writer cuts a page's text where Spark
holds it, and from then on neither side builds a whole large record. A reader
notices a lost or damaged chunk at once. Pages with equal
payloads store it once; the others are revisit records.

Files are written and read with Spark's text source, so they can lie wherever
Spark reaches. Records end in two line breaks, as the format asks. A reader
splits at those followed by the version line, and no chunk holds that line: a
payload that does is cut within it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dosemart.llm.tables import join_checked, stored

VERSION = b"WARC/1.0"
BREAK = "\r\n\r\n"
#: Bytes of payload in a record; more are written as segments.
CHUNK = 1 << 20
_RECORD = ("record_id string, chunk int, last boolean, page_id long, record_type string, refers_to long, "
           "payload_bytes long, payload_digest string, running string, data binary")


def _base32_sha1(text: str) -> Column:
    """The digest of the UTF-8 text, 20 bits (5 hex digits, 4 in base 32) at a time."""
    digits = F.sha1(text)
    parts = [F.lpad(F.conv(F.substring(digits, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, chunk: int = CHUNK, revisit_from: int = 0,
                   date: dt.datetime | None = None) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to gzipped WARC files.

    Of the records with equal payloads of at least ``revisit_from`` bytes, the one
    with the largest page_id is the response and the others are revisits of it
    (rows that share this page_id are all responses; a null page_id is the
    smallest). A null html is an empty payload, a null url an empty target. An
    empty table leaves no records. Other columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    known = rows.withColumn("digest", _base32_sha1("html"))
    repeated = stored(known.filter(F.octet_length("html") >= revisit_from).groupBy("digest")
                      .agg(F.max("page_id").alias("latest"), F.count("*").alias("n"))
                      .filter("n > 1").select("digest", "latest"), "repeated")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("latest")), F.col("latest"))
    when = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    pieces = (join_checked(known, repeated, "digest", "left")
              .select("page_id", "url", "digest", refers.alias("refers_to"), F.octet_length("html").alias("size"),
                      F.when(refers.isNull(), F.col("html")).otherwise("").alias("html"))
              .select("page_id", "url", "digest", "refers_to", "size",
                      F.posexplode_outer(_pieces(F.col("html"), chunk)).alias("number", "piece")))

    def build(batches):
        held, size = [], 0
        for text in _records(_rows(batches), when, chunk):
            held.append(text)
            size += len(text)
            if size >= 4 * CHUNK:
                yield pa.record_batch([pa.array(held, pa.string())], ["value"])
                held, size = [], 0
        yield pa.record_batch([pa.array(held, pa.string())], ["value"])

    (pieces.mapInArrow(build, "value string")
     .write.option("lineSep", BREAK).option("compression", "gzip").text(path))


def _pieces(text: Column, most: int) -> Column:
    """The UTF-8 bytes of a text in an array of pieces with ``most`` bytes; one piece if it is empty."""
    count = F.greatest(F.lit(1), F.ceil(F.octet_length(text) / most)).cast("int")
    # A lambda's argument is made once for all pieces; a column would be copied for each.
    return F.transform(F.array(text.cast("binary")), lambda whole: F.transform(
        F.sequence(F.lit(0), count - 1), lambda k: F.substring(whole, k * most + 1, F.lit(most))))[0]


def _rows(batches):
    """The rows of ``batches`` as tuples, one at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(column[i].as_py() for column in batch.columns)


def cuts(payload: bytes, most: int):
    """Where chunks begin and end: at most ``most`` bytes (or one character), never
    within a character, and with no whole version line inside."""
    at, line = 0, payload.find(VERSION)
    while True:
        end = min(at + most, len(payload))
        if 0 <= line < end:
            end = min(end, line + 4)
            line = payload.find(VERSION, line + 1)
        while at < end < len(payload) and payload[end] & 0xC0 == 0x80:
            end -= 1
        if end == at < len(payload):  # ``most`` is less than this character has
            end = next((i for i in range(at + 1, len(payload)) if payload[i] & 0xC0 != 0x80), len(payload))
        yield at, end
        if end == len(payload):
            return
        at = end


def _records(rows, date: str, most: int):
    """The text of all records, without the line breaks that end each.

    ``rows`` are the pieces of each payload, in order: page_id, url, digest, refers_to, the
    payload's bytes, the piece's number from 0, and the piece. What may go on in the
    next piece is kept until then: a chunk at most.
    """
    number, done, kept, origin, running = 0, 0, b"", "", hashlib.sha1()
    for page, url, digest, refers_to, size, place, piece in rows:
        if place == 0:
            number, done, kept, origin, running = 0, 0, b"", f"<urn:uuid:{uuid.uuid4()}>", hashlib.sha1()
        http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                f"Content-Length: {size}{BREAK}").encode()
        kept += piece
        whole = refers_to is not None or done + len(kept) == size
        used = 0
        for start, end in cuts(kept, most):
            last = whole and end == len(kept)
            if end == len(kept) and not last:
                break
            number, used = number + 1, end
            part = kept[start:end]
            running.update(part)
            block = http + part if number == 1 else part
            fields = {
                "WARC-Type": "continuation" if number > 1 else "response" if refers_to is None else "revisit",
                "WARC-Record-ID": origin if number == 1 else f"<urn:uuid:{uuid.uuid4()}>",
                "WARC-Date": date,
                "Content-Length": len(block),
            }
            if number == 1:
                fields |= {"WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
                           "Content-Type": "application/http; msgtype=response",
                           "WARC-Payload-Digest": f"sha1:{digest}", "Page-ID": "" if page is None else page}
            if refers_to is not None:
                fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest",
                           "Refers-To-Page-ID": refers_to}
            elif number > 1 or not last:
                fields |= {"WARC-Segment-Number": number, "Running-Digest": f"sha1:{_name(running)}"}
                if number > 1:
                    fields["WARC-Segment-Origin-ID"] = origin
                    if last:
                        fields["WARC-Segment-Total-Length"] = len(http) + size
            head = "\r\n".join([VERSION.decode(), *(f"{k}: {v}" for k, v in fields.items())])
            yield f"{head}{BREAK}{block.decode()}"
        done, kept = done + used, kept[used:]


def _name(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` for each
    page in the archives that ``write_archives`` wrote to ``path``.

    Size and digest of a response are those of the payload as read, chunk by chunk;
    a revisit states those of the payload it refers to. Raises ValueError if a
    payload does not have the digest that its record states, or a chunk is missing.
    """
    texts = spark.read.option("lineSep", f"{BREAK}{VERSION.decode()}\r\n").text(path)
    chunks = texts.select(F.encode("value", "UTF-8").alias("value")).mapInArrow(_parsed, _RECORD)
    ordered = chunks.repartition("record_id").sortWithinPartitions("record_id", "chunk")
    return ordered.mapInArrow(
        _assembled, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def _parsed(batches):
    """A row for each record. Only segments keep their data, for the next step."""
    schema = pa.schema([("record_id", pa.string()), ("chunk", pa.int32()), ("last", pa.bool_()),
                        ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("running", pa.string()),
                        ("data", pa.binary())])
    for batch in batches:
        rows = []
        for value in batch.column(0):
            value = value.as_buffer().to_pybytes()
            end = value.index(b"\r\n\r\n")
            head = dict(line.split(": ", 1) for line in value[:end].decode().split("\r\n") if ": " in line)
            block = value[end + 4:end + 4 + int(head["Content-Length"])]
            kind, number = head["WARC-Type"], int(head.get("WARC-Segment-Number", 1))
            row = {"record_id": head.get("WARC-Segment-Origin-ID", head["WARC-Record-ID"]), "chunk": number,
                   "last": "WARC-Segment-Number" not in head or "WARC-Segment-Total-Length" in head,
                   "running": head.get("Running-Digest", "")[5:]}
            if kind != "continuation":
                http, _, block = block.partition(b"\r\n\r\n")
                size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                row |= {"page_id": int(head["Page-ID"]) if head["Page-ID"] else None, "record_type": kind,
                        "refers_to": int(head["Refers-To-Page-ID"]) if kind == "revisit" else None,
                        "payload_bytes": size, "payload_digest": head["WARC-Payload-Digest"][5:]}
            if "WARC-Segment-Number" in head:
                row["data"] = block
            elif kind == "response":
                _same(row, len(block), _name(hashlib.sha1(block)))
            rows.append(row)
        yield pa.RecordBatch.from_pylist(rows, schema)


def _same(row: dict, size: int, digest: str) -> None:
    if (size, digest) != (row["payload_bytes"], row["payload_digest"]):
        raise ValueError(f"page {row['page_id']}: its payload has {size} bytes and digest {digest}, "
                         f"its record states {row['payload_bytes']} and {row['payload_digest']}")


def _assembled(batches):
    """Follow the chunks of each record with a running digest; nothing is joined up."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    page, sha1, size, due = None, None, 0, 1
    for batch in batches:
        done = []
        for i in range(batch.num_rows):
            get = lambda name: batch.column(name)[i].as_py()
            number, segment = get("chunk"), batch.column("data")[i]
            if number != due:
                raise ValueError(f"record {get('record_id')}: chunk {due} is missing")
            if number == 1:
                page, sha1, size = {name: get(name) for name in names}, hashlib.sha1(), 0
            if segment.is_valid:
                sha1.update(segment.as_buffer())
                size += len(segment.as_buffer())
                if _name(sha1) != get("running"):
                    raise ValueError(f"record {get('record_id')}: chunk {number} is damaged")
                if get("last"):
                    _same(page, size, _name(sha1))
            due = 1 if get("last") else number + 1
            if get("last"):
                done.append(page)
        yield pa.record_batch([pa.array([x[n] for x in done], t) for n, t in zip(names, types)], names)
    if due != 1:
        raise ValueError(f"page {page['page_id']}: chunk {due} is missing")
