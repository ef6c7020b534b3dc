"""WARC archives with one Zstandard frame per record and a shared dictionary.

A file begins with a skippable frame that holds the dictionary; each record
follows as a frame of its own, so records can be cut out without decoding the
file. Records with an equal payload are stored once: the others are revisits
that name the record they repeat.

Spark's text writer makes the files, so they can lie in any store that Spark
writes to. It ends every value with a separator; an empty skippable frame
serves as that, which all Zstandard readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from audience_engine.llm.batches import BLOCK_BYTES, text_blocks, utf8

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
#: An empty skippable frame: magic 0x184D2A50 and length 0.
SEPARATOR = "P*M\x18\x00\x00\x00\x00"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
RECORD = pa.schema(
    [(c, pa.string()) for c in ("record_id", "record_type", "refers_to", "url", "date", "content_type")]
    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)


def record_name(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def record(page_id: int, url: str, payload: bytes, date: str, first: int | None) -> bytes:
    """One WARC/1.1 record: a response, or a revisit without payload if ``first`` is the page that has the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = HTTP_HEAD + (payload if first is None else b"")
    head = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": record_name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": "".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "X-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if first is not None:
        head |= {"WARC-Refers-To": record_name(first), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def parsed(data: bytes) -> tuple:
    """The fields of a record of any type, in the order of ``RECORD``; raises ValueError where headers, lengths or digests don't fit.

    The payload is the body of an HTTP message, or the whole block of another
    record such as ``warcinfo`` or ``metadata``. Its length and SHA-1 are taken
    from the record where it has the payload. A revisit has none, so they are
    what its headers say, if they do. Names of headers may be in any case.
    """
    head, gap, rest = data.partition(b"\r\n\r\n")
    lines = head.decode(errors="replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines[1:]) if colon}
    if not gap or lines[0] not in VERSIONS or len(lines) == 1:
        raise ValueError("a record doesn't begin with its WARC version and headers")
    if missing := [name for name in REQUIRED if name not in fields]:
        raise ValueError(f"a record lacks {', '.join(missing)}")
    name, kind, length = fields["warc-record-id"], fields["warc-type"], fields["content-length"]
    if not length.isdigit() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"{name}: the block has not the {length} bytes that its header says")
    block, content = rest[:-4], fields.get("content-type", "")
    http, _, body = block.partition(b"\r\n\r\n")
    is_http = content.startswith("application/http")
    payload = body if is_http else block
    digests = [("warc-block-digest", block)]
    if kind != "revisit" and not (is_http and b"transfer-encoding:" in http.lower()):  # that digest may count the decoded body
        digests.append(("warc-payload-digest", payload))
    for field, part in digests:
        said = fields.get(field, "")
        if said.startswith("sha1:") and len(said) == 37 and said[5:] != _sha1(part):
            raise ValueError(f"{name}: the {field} doesn't fit")
    refers, url = fields.get("warc-refers-to"), fields.get("warc-target-uri")
    if kind == "revisit":
        size, digest, payload = fields.get("x-payload-length"), fields.get("warc-payload-digest"), None
        size, digest = size and int(size), digest and digest.removeprefix("sha1:")
    else:
        size, digest = len(payload), _sha1(payload)
    return name.strip("<>"), kind, refers and refers.strip("<>"), url, fields["warc-date"], content or None, size, digest, payload


def frame_end(data: memoryview, at: int) -> int:
    """Where the Zstandard frame at a position ends, from its block headers."""
    end = at + zstandard.frame_header_size(data[at : at + 18])
    last = False
    while not last:
        if end + 3 > len(data):
            raise ValueError("the archive ends within a frame")
        header = int.from_bytes(data[end : end + 3], "little")
        last, kind, size = header & 1, header >> 1 & 3, header >> 3
        end += 3 + (1 if kind == 1 else size)
    end += 4 * (data[at + 4] >> 2 & 1)
    if end > len(data):
        raise ValueError("the archive ends within a frame")
    return end


def records(archive: bytes) -> Iterator[bytes]:
    """The decoded records of an archive, one per frame, with the dictionary of its leading frame."""
    data, at, reader = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic = int.from_bytes(data[at : at + 4], "little")
        if magic in SKIPPABLE:
            size = int.from_bytes(data[at + 4 : at + 8], "little")
            if at == 0 and magic == DICTIONARY_MAGIC:
                content = bytes(data[8 : 8 + size])
                if content.startswith(FRAME_MAGIC):
                    content = zstandard.ZstdDecompressor().decompress(content)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += 8 + size
            continue
        end = frame_end(data, at)
        yield reader.decompressobj().decompress(data[at:end])
        at = end


def dictionary(pages: DataFrame, html: str, rows: int = 500, size: int = 64 << 10) -> bytes:
    """A dictionary from the start of at most ``rows`` pages; it only affects how small the archives get."""
    starts = [r[0].encode() for r in pages.where(F.col(html).isNotNull()).select(F.substring(html, 1, 4096)).limit(rows).collect()]
    samples = [record(i, "", x, "1970-01-01T00:00:00Z", None) for i, x in enumerate(starts)]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples: their plain text serves as well
        return b"".join([record(0, "", b"", "1970-01-01T00:00:00Z", None), *samples])[-size:]


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page to archives under ``path``, one file a task.

    The page id is a unique integer. A null page is an empty payload and a
    null address is empty. Of pages with equal payloads the one with the
    largest id is stored as a response and the others as revisits of it.
    """
    text = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(page_id).cast("long").alias("page"), F.coalesce(F.col(url), F.lit("")).alias("url"), text.alias("html"), F.sha2(text, 256).alias("same"))
    firsts = rows.groupBy("same").agg(F.max("page").alias("first"), F.count("*").alias("n")).where("n > 1").select("same", "first")
    rows = rows.join(firsts, "same", "left").select("page", "url", "html", F.when(F.col("first") != F.col("page"), F.col("first")).alias("first"))
    content = dictionary(pages, html)
    frame = zstandard.ZstdCompressor(level=19).compress(content)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(content), write_checksum=True)
        begun = False
        for part in text_blocks(batches, "html", BLOCK_BYTES):
            data, at = utf8(part.column("html"))
            out = [] if begun else [struct.pack("<II", DICTIONARY_MAGIC, len(frame)) + frame]
            begun = True
            for i, (page, address, first) in enumerate(zip(*(part.column(c).to_pylist() for c in ("page", "url", "first")))):
                out.append(writer.compress(record(page, address, data[at[i] : at[i + 1]].tobytes(), date, first)))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])

    rows.mapInArrow(pack, "value binary").select(F.col("value").cast("string")).write.option("lineSep", SEPARATOR).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all Zstandard archives under ``path``, whoever wrote them; a damaged archive or record raises an error.

    See ``parsed`` for the columns. An archive is read whole by one task, so it
    has to be smaller than 2 GB.
    """

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows, held = [], 0
                for data in records(archive.as_buffer()):
                    rows.append(parsed(data))
                    held += len(data)
                    if held > BLOCK_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), RECORD)], schema=RECORD)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), RECORD)], schema=RECORD)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(unpack, from_arrow_schema(RECORD))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages that ``write_archives`` stored under ``path``, by ``page_id``; ``refers_to`` is a page as well."""
    page = lambda name: F.regexp_extract(name, "^urn:page:(-?[0-9]+)$", 1).cast("long").alias(name)
    pages = read_archives(spark, path).where("record_id like 'urn:page:%'")
    return pages.select(page("record_id").alias("page_id"), "record_type", page("refers_to"), "url", "payload_bytes", "payload_digest", "payload")
