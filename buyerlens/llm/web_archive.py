"""Write web pages to WARC archives that hold each payload once, and read them back.

Only headers are shuffled to find equal payloads.  The page with the largest id holds the
payload as a response; the others become revisit records that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.llm.tables import new_folder, read, stored

#: A file of the archive holds at most so many records and about so many bytes of payload, so that one task can read it.
RECORDS_PER_FILE = 4_096
BYTES_PER_FILE = 1 << 30
#: Payloads under so many bytes are stored each time.
LEAST_SHARED_BYTES = 1_000

_RECORD_SCHEMA = (
    "page_id long, record_type string, refers_to long, url string, payload_bytes long, payload_digest string, html string"
)


def size_classes(largest: int, records: int = RECORDS_PER_FILE, file_bytes: int = BYTES_PER_FILE) -> list[tuple[int, int]]:
    """Most bytes of a payload and most records in a file, for each class of payloads up to ``largest`` bytes.

    Records times bytes stay within ``file_bytes``; only a payload larger than that fills a file alone.
    """
    classes = [(file_bytes // records, records)]
    while classes[-1][0] < largest:
        records = max(1, records // 16)
        classes.append((file_bytes // records if records > 1 else max(largest, file_bytes), records))
    return classes


def write_archive(
    pages: DataFrame,
    folder: str,
    least_bytes: int = LEAST_SHARED_BYTES,
    records_per_file: int = RECORDS_PER_FILE,
    bytes_per_file: int = BYTES_PER_FILE,
) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to gzip-compressed WARC files.

    A null html is an empty payload.  Rows that repeat the largest page_id of a payload are
    all responses; a payload whose pages have no id at all is stored each time.

    Large payloads go to files of fewer records.  They are written after the others, in one
    more pass over the pages for each class of sizes that occurs.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"),
        F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("bytes"),
    )
    small = min(least_bytes, bytes_per_file // records_per_file)
    heads = stored(pages.where(F.col("bytes") >= small).select("digest", "page_id", "bytes"), "headers")
    largest = heads.agg(F.max("bytes")).first()[0] or 0
    shared = heads.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
    # Stored, the list has a known size: while it is small, it goes to the pages, which stay where they are.
    shared = stored(shared.where("n > 1 and first is not null").select("digest", "first"), "shared")
    rows = pages.join(shared, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        F.when(revisit, "").otherwise(F.concat(F.lit("Content-Length: "), "bytes", F.lit("\r\n"))), F.lit("\r\n"),
        F.when(revisit, "").otherwise(F.col("html")),
    )
    def named(header: str, value: Column | str) -> Column:
        return F.coalesce(F.concat(F.lit(f"{header}: "), value, F.lit("\r\n")), F.lit(""))

    def page(c: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(c), F.lit(">"))

    rows = rows.withColumn("http", http)
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        named("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        named("WARC-Record-ID", F.coalesce(page("page_id"), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        named("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        named("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20")),
        named("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
            named("WARC-Refers-To", page("first")),
        )).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        named("Content-Length", F.octet_length("http")), F.lit("\r\n"), "http",
    )
    above = -1
    for up_to, records in size_classes(largest, records_per_file, bytes_per_file):
        own = F.col("bytes").between(above + 1, up_to)
        if above < 0 or not heads.where(own).isEmpty():
            # Two line breaks end a record, so the text writer's line separator completes it.
            writer = rows.where(own).select(record.alias("value")).write.option("lineSep", "\r\n\r\n")
            writer.option("maxRecordsPerFile", records).option("compression", "gzip").mode("error" if above < 0 else "append").text(folder)
        above = up_to


def _headers(stream) -> dict[str, str]:
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _page(value: str | None) -> int | None:
    """The page id in a record id, or None for a record of a page without one."""
    return int(value[10:-1]) if value and value.startswith("<urn:page:") else None


def _records(content: bytes, with_html: bool) -> Iterator[tuple]:
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as stream:
        while stream.readline():
            head = _headers(stream)
            block = io.BytesIO(stream.read(int(head["content-length"])))
            stream.read(4)
            block.readline()
            _headers(block)
            payload = block.read()
            kind = head["warc-type"]
            whole = kind == "response"
            yield (
                _page(head["warc-record-id"]), kind, _page(head.get("warc-refers-to")), head.get("warc-target-uri"),
                len(payload) if whole else None,
                hashlib.sha1(payload).hexdigest() if whole else head["warc-payload-digest"].removeprefix("sha1:"),
                payload.decode() if whole and with_html else None,
            )


def read_archive(spark: SparkSession, folder: str, with_html: bool = False) -> DataFrame:
    """Read the records of an archive and resolve its revisits.

    One row per record: page_id, record_type, refers_to, url, payload_bytes, payload_digest
    and, if asked for, html.  A revisit gets length and html of the response it refers to.
    """
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string())

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in _RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for record in _records(content.as_py(), with_html):
                    rows.append(record)
                    if len(rows) == 500:
                        yield _batch(rows, kinds, names)
                        rows = []
                if rows:
                    yield _batch(rows, kinds, names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    records = stored(files.select("content").mapInArrow(parsed, _RECORD_SCHEMA), "records")
    responses = records.where("record_type = 'response' and page_id is not null").dropDuplicates(["page_id"])
    responses = responses.select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("n"), F.col("html").alias("h"))
    revisits = records.where("record_type = 'revisit'").join(responses, "refers_to", "left")
    revisits = revisits.withColumns({"payload_bytes": F.col("n"), "html": F.col("h")}).select(records.columns)
    return records.where("record_type = 'response'").union(revisits)


def _batch(rows: list[tuple], kinds: tuple, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and return its records."""
    folder = new_folder(spark, "archive")
    write_archive(read(spark, source_dir, "pages"), folder)
    return read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
