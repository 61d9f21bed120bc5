"""Write web captures as WARC archives and read archives back, one nested row per capture.

A capture is three records: the request, the response (or a revisit, when an
earlier capture holds the same payload) and metadata. Records of one capture
name each other in ``WARC-Concurrent-To``, and that alone joins them on
reading, wherever they stand.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import shared_folder

#: Payloads from this size on are stored once; smaller ones are cheaper to repeat.
REVISIT_BYTES = 100
#: Bytes of payload that are passed on at a time while reading.
READ_BYTES = 4 << 20

_END = "\r\n"
RECORDS = "type string, record_id string, concurrent_to string, refers_to string, target_uri string, payload_digest string, payload binary"


def _record_id(key: Column, digest: Column, kind: str) -> Column:
    """A record's URN, always the same for the same page and payload."""
    digest = F.md5(F.concat(F.lit(f"{kind}:"), key, F.lit(":"), digest))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(kind: str | Column, record_id: Column, headers: list[tuple[str, Column]], content_type: str, block: Column) -> Column:
    """A whole record; a header without a value is left out."""
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind), F.concat(F.lit("WARC-Record-ID: "), record_id)]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    lines += [F.lit(f"Content-Type: {content_type}"), F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws(_END, *lines), F.lit(_END + _END), block)


def write_archives(pages: DataFrame, folder: str, *, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write three records per page to gzipped archives under ``folder``, which must not exist yet.

    The payload is the page's html in UTF-8 (null: empty). Of pages with equal
    payloads of at least ``REVISIT_BYTES`` bytes, the one with the smallest id
    is stored and the others refer to it. Rows that share an id, or have none,
    are one capture if their payloads are equal, and else one each. A null url is
    left out. Equal payloads are found by digest, so html is shuffled once.
    """
    # Ids as text are never null, so all joins use the same plain keys and keep the html where it is.
    name = F.coalesce(F.col(page_id).cast("string"), F.lit(""))
    payloads = pages.select(name.alias("page_id"), F.coalesce(F.col(html), F.lit("")).alias("html"), F.col(url).alias("url"))
    payloads = payloads.withColumn("digest", F.sha2("html", 256))
    captures = payloads.groupBy("page_id", "digest").agg(F.max(F.struct("html", "url")).alias("c")).select("page_id", "digest", "c.*")
    large = payloads.where(F.octet_length("html") >= REVISIT_BYTES).select("page_id", "digest").distinct()
    number = F.expr("try_cast(page_id AS long)")
    first = F.min(F.struct(number.isNull().alias("unnumbered"), number.alias("number"), F.col("page_id")))
    originals = large.groupBy("digest").agg(first["page_id"].alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = large.join(originals, "digest").where("page_id != original").select("page_id", "digest", "original")

    key, uri = F.col("page_id"), F.regexp_replace("url", r"[\x00-\x20]", "")
    response_id = _record_id(key, F.col("digest"), "response")
    shared = [("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")), ("WARC-Target-URI", uri)]
    revisit = F.col("original").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"), F.when(revisit, "").otherwise(F.col("html")))
    payload = [("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")), ("WARC-Refers-To", F.when(revisit, _record_id(F.col("original"), F.col("digest"), "response")))]
    get = F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n"))
    about = F.concat(F.lit("page-id: "), key, F.lit(_END))
    records = F.array(
        _record("request", _record_id(key, F.col("digest"), "request"), [*shared, ("WARC-Concurrent-To", response_id)], "application/http; msgtype=request", get),
        _record(F.when(revisit, "revisit").otherwise("response"), response_id, [*shared, *payload], "application/http; msgtype=response", http),
        _record("metadata", _record_id(key, F.col("digest"), "metadata"), [*shared, ("WARC-Concurrent-To", response_id)], "application/warc-fields", about),
    )
    written = captures.join(revisits, ["page_id", "digest"], "left").select(F.explode(records).alias("value"))
    written.write.option("lineSep", _END + _END).option("compression", "gzip").text(folder)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record; a record that is cut off ends the archive."""
    at = 0
    while (begin := data.find(b"WARC/", at)) >= 0 and (head := data.find(b"\r\n\r\n", begin)) >= 0:
        lines = data[begin:head].decode("utf-8", "replace").split(_END)[1:]
        headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        at = head + 4 + int(headers.get("content-length", 0))
        if at > len(data):
            return
        yield headers, data[head + 4 : at]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in RECORDS.split(", ")]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string()] * 6 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    for files in batches:
        for content in files.column("content"):
            data = content.as_py()
            data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
            rows, held = [], 0
            for h, block in parse_records(data):
                if h.get("content-type", "").startswith("application/http"):
                    block = block.partition(b"\r\n\r\n")[2]
                digest = h.get("warc-payload-digest")
                rows.append((h.get("warc-type"), h.get("warc-record-id"), h.get("warc-concurrent-to"), h.get("warc-refers-to"), h.get("warc-target-uri"), digest, block))
                held += len(block)
                if held >= READ_BYTES:
                    yield batch(rows)
                    rows, held = [], 0
            if rows:
                yield batch(rows)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of all archives in a folder, plain or gzipped; of HTTP messages only the body."""
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(_read, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join request, response and metadata records into one row per capture.

    Records belong together when ``concurrent_to`` links them, in either
    direction, directly or through one record between them. Each of
    ``request``, ``response`` (a revisit counts as one) and ``metadata`` is a
    struct of the record's columns, null where the capture has none. A record
    without links is a capture of its own. Repeated records count once;
    records without an id are left out, as nothing can refer to them.
    """
    known = records.where(F.col("record_id").isNotNull())
    links = known.select("record_id", F.col("concurrent_to").alias("other")).where("other is not null")
    edges = links.unionByName(links.select(F.col("other").alias("record_id"), F.col("record_id").alias("other"))).distinct()
    # The smallest id among a record and its neighbours, then among theirs, names the capture.
    near = edges.groupBy("record_id").agg(F.least("record_id", F.min("other")).alias("capture"))
    over = edges.join(near.withColumnRenamed("record_id", "other"), "other").groupBy("record_id").agg(F.min("capture").alias("capture"))
    names = near.join(over.withColumnRenamed("capture", "further"), "record_id").select("record_id", F.least("capture", "further").alias("capture"))
    whole = F.struct(*records.columns)

    def part(*kinds: str) -> Column:
        return F.max(F.when(F.col("type").isin(*kinds), whole))

    named = known.join(names, "record_id", "left").withColumn("capture", F.coalesce("capture", "record_id"))
    return named.groupBy("capture").agg(part("request").alias("request"), part("response", "revisit").alias("response"), part("metadata").alias("metadata")).drop("capture")


def archive_round_trip(pages: DataFrame, *, folder: str | None = None) -> DataFrame:
    """Archive pages, read the archives back and tell what they hold of each page.

    ``payload_bytes`` and ``payload_digest`` (SHA-256) are those of the full
    payload, for a revisit taken from the response that it refers to. Without a
    ``folder`` the archives go to a new one in the cluster's shared folder.
    """
    spark = pages.sparkSession
    folder = folder or f"{shared_folder(spark)}/warc-{uuid.uuid4().hex}"
    write_archives(pages, folder)
    payload = F.col("payload")
    page = F.when(F.col("type") == "metadata", F.regexp_extract(payload.cast("string"), r"page-id: (-?\d+)", 1))
    records = read_records(spark, folder).select(
        "type", "record_id", "concurrent_to", "refers_to", F.octet_length(payload).cast("long").alias("bytes"), F.sha2(payload, 256).alias("digest"), page.alias("page")
    )
    captures = assemble_captures(records).select(F.expr("try_cast(metadata.page AS long)").alias("page_id"), "response.*").checkpoint()
    originals = captures.where("type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("original"), F.col("bytes").alias("full_bytes"), F.col("digest").alias("full_digest"))
    return captures.join(originals, "refers_to", "left").select(
        "page_id",
        F.coalesce("full_bytes", "bytes").alias("payload_bytes"),
        F.coalesce("full_digest", "digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.col("original").alias("refers_to"),
    )
