"""WARC archives of pages: writing, reading and putting segments together.

Archives are gzip files of WARC/1.1 records, written and read by Spark in any
store that it reaches. Payloads are sent as HTTP responses in chunked transfer
coding. A record longer than a segment is continued in ``continuation``
records; reading groups these by the record that they continue, orders them by
number, checks the total length and then undoes the chunks. Of pages with equal
payloads one is stored, the others revisit it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgraph.llm.batches import map_texts

#: Characters of a chunk and of a record's segment.
CHUNK_CHARS = 16_384
SEGMENT_CHARS = 65_536
#: Payloads from this many bytes on are stored once.
MIN_SHARED_BYTES = 100
#: Records of a file, at most, so that a file is read by one task with ease.
MAX_RECORDS_PER_FILE = 4096

_RECORD = pa.schema([
    ("id", pa.string()), ("url", pa.string()), ("type", pa.string()), ("refers_to", pa.string()), ("digest", pa.string()),
    ("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()), ("block", pa.binary()),
])
_RECORD_SCHEMA = "id string, url string, type string, refers_to string, digest string, origin string, number int, total long, block binary"
_PAGE_SCHEMA = "id string, url string, type string, refers_to string, digest string, payload_bytes long, payload binary, intact boolean"


def _field(name: str, value: str | None) -> str:
    """A header line; line breaks in a value become percent escapes."""
    return "" if value is None else f"{name}: {value.replace('\r', '%0D').replace('\n', '%0A')}\r\n"


def _http_block(payload: str, revisit: bool) -> str:
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if revisit:  # the stored response's headers, without its body
        return f"{head}Content-Length: {len(payload.encode())}\r\n\r\n"
    parts = [payload[i : i + CHUNK_CHARS] for i in range(0, len(payload), CHUNK_CHARS)]
    return f"{head}Transfer-Encoding: chunked\r\n\r\n" + "".join(f"{len(p.encode()):x}\r\n{p}\r\n" for p in parts) + "0\r\n\r\n"


def format_records(page_id: str, url: str | None, payload: str, digest: str, refers_to: str | None) -> list[str]:
    """The records of one page: one, or its segments in order."""
    block = _http_block(payload, refers_to is not None)
    parts = [block[i : i + SEGMENT_CHARS] for i in range(0, len(block), SEGMENT_CHARS)]
    records = []
    for number, part in enumerate(parts, 1):
        first, last = number == 1, number == len(parts)
        kind = "continuation" if not first else "response" if refers_to is None else "revisit"
        records.append(
            "WARC/1.1\r\n"
            + _field("WARC-Type", kind)
            + _field("WARC-Record-ID", f"<urn:page:{page_id}>" if first else f"<urn:page:{page_id}:{number}>")
            + _field("WARC-Target-URI", url)
            + _field("WARC-Payload-Digest", f"sha256:{digest}" if first else None)
            + _field("WARC-Refers-To", None if refers_to is None else f"<urn:page:{refers_to}>")
            + _field("WARC-Profile", None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
            + _field("WARC-Segment-Number", str(number) if len(parts) > 1 else None)
            + _field("WARC-Segment-Origin-ID", None if first else f"<urn:page:{page_id}>")
            + _field("WARC-Segment-Total-Length", str(len(block.encode())) if last and not first else None)
            + _field("Content-Type", "application/http; msgtype=response")
            + _field("Content-Length", str(len(part.encode())))
            + "\r\n"
            + part
        )
    return records


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write ``pages`` to new archives in ``folder``, which must not exist.

    A null payload counts as empty. Of pages with equal payloads of at least
    MIN_SHARED_BYTES, the one with the smallest id is stored as a response and
    the others as revisits of it; shorter ones are all stored.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    large = rows.where(F.octet_length("payload") >= MIN_SHARED_BYTES).select("id", "digest")
    stored = large.groupBy("digest").agg(F.min("id").alias("refers_to"))
    # only ids and digests meet by digest, however many copies a payload has
    revisits = large.join(stored, "digest").where(F.col("id") != F.col("refers_to")).distinct()
    roles = rows.join(revisits, ["id", "digest"], "left").select(F.col("id").cast("string"), "url", "payload", "digest", F.col("refers_to").cast("string"))

    def records(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        columns = [batch.column(c).to_pylist() for c in ("id", "url", "payload", "digest", "refers_to")]
        values = [record for row in zip(*columns) for record in format_records(*row)]
        yield pa.RecordBatch.from_arrays([pa.array(values, pa.string())], names=["value"])

    lines = map_texts(roles, "payload", records, "value string")
    lines.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).text(folder)


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of one archive, read as a stream."""
    unwrap = lambda value: value[len("<urn:page:") : -1] if value else None
    with gzip.GzipFile(fileobj=io.BytesIO(data)) as stream:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                if line.strip():
                    raise ValueError(f"no WARC record starts with {line[:40]!r}")
                continue
            fields = {}
            while (line := stream.readline()).strip():
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            block = stream.read(int(fields["content-length"]))
            total = fields.get("warc-segment-total-length")
            yield {
                "id": unwrap(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "type": fields["warc-type"],
                "refers_to": unwrap(fields.get("warc-refers-to")), "digest": fields.get("warc-payload-digest", "").removeprefix("sha256:"),
                "origin": unwrap(fields.get("warc-segment-origin-id")), "number": int(fields.get("warc-segment-number", 0)),
                "total": int(total) if total else None, "block": block,
            }


def decode_response(block: bytes) -> tuple[bytes, int | None]:
    """An HTTP response's body, out of its chunks, and the length it states."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("latin-1").split("\r\n")[1:])}
    if "chunked" in fields.get("transfer-encoding", "").lower():
        parts, at = [], 0
        while True:
            end = body.index(b"\r\n", at)
            size = int(body[at:end].split(b";")[0], 16)
            if not size:
                break
            parts.append(body[end + 2 : end + 2 + size])
            at = end + 4 + size
        body = b"".join(parts)
    stated = fields.get("content-length")
    return body, int(stated) if stated else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``id, url, type, refers_to, digest, payload_bytes, payload, intact``:
    one row for each page in the archives of ``folder``.

    ``intact`` says that no segment is missing, the total length is as stated
    and, for responses, the payload has its digest. A revisit has no payload;
    its ``payload_bytes`` and ``digest`` are those of the response it refers
    to. Pages that were written twice come back twice.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")

    def read(segmented: bool, convert: Callable[[dict], dict], schema: pa.Schema) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for data in (data for batch in batches for data in batch.column("content")):
                rows, size = [], 0
                for record in parse_records(data.as_py()):
                    if bool(record["number"]) == segmented:
                        rows.append(convert(record))
                        size += len(record["block"])
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

        return run

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([_page(record) for record in batch.to_pylist()], schema=_PAGES)

    single = files.mapInArrow(read(False, _page, _PAGES), _PAGE_SCHEMA)
    segments = files.mapInArrow(read(True, dict, _RECORD), _RECORD_SCHEMA)
    return single.unionByName(reassemble(segments).mapInArrow(decode, _PAGE_SCHEMA))


def _page(record: dict) -> dict:
    """The page that a whole record holds."""
    block, total = record["block"], record["total"]
    whole = block is not None and total in (None, len(block))
    body, size = decode_response(block) if whole else (b"", None)
    if record["type"] == "response":
        whole = whole and hashlib.sha256(body).hexdigest() == record["digest"]
        size = len(body)
    return {k: record[k] for k in ("id", "url", "type", "refers_to", "digest")} | {"payload_bytes": size, "payload": body, "intact": whole}


_PAGES = pa.schema([
    ("id", pa.string()), ("url", pa.string()), ("type", pa.string()), ("refers_to", pa.string()), ("digest", pa.string()),
    ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("intact", pa.bool_()),
])


def reassemble(segments: DataFrame) -> DataFrame:
    """Whole records from their segments; ``block`` is null if one is missing."""
    own = segments.withColumn("id", F.coalesce("origin", "id"))
    first = lambda c: F.max(F.when(F.col("number") == 1, F.col(c))).alias(c)
    grouped = own.groupBy("id").agg(
        *[first(c) for c in ("url", "type", "refers_to", "digest")],
        F.max("total").alias("total"),
        F.sum((F.col("number") == 1).cast("int")).alias("copies"),
        F.array_sort(F.collect_set(F.struct("number", "block"))).alias("parts"),
    )
    complete = F.element_at("parts", -1)["number"] == F.size("parts")
    block = F.aggregate("parts", F.lit(b""), lambda whole, p: F.concat(whole, p["block"]))
    # a page that was written several times has equal segments
    rows = grouped.withColumn("copy", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1)))))
    return rows.select("id", "url", "type", "refers_to", "digest", "total", F.when(complete & F.col("total").isNotNull(), block).alias("block"))
