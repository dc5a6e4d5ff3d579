"""Writing web pages as WARC archives and reading them back.

A page becomes an HTTP response with a chunked body. A response longer than one
segment continues in further records, as the WARC format provides. Reading groups
continuation records by the record they continue, puts them in order, verifies the
total length and then removes the chunked framing. A page whose payload another
page already has is stored as a revisit record without a body.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import small_or_shuffled, stored
from panelcast.session import new_run_dir
from panelcast.sources.tables import read_table

#: Bytes of a record's block; longer ones continue in further records.
SEGMENT_BYTES = 64 << 10
#: Bytes of a chunk of an HTTP body.
CHUNK_BYTES = 16 << 10
#: Records of an archive file. With the segment size this bounds a file to about 130 MB.
RECORDS_PER_FILE = 2000
_BREAK = "\r\n\r\n"
_RECORD = ("record_id string, record_type string, url string, payload_digest string, refers_to string, "
           "origin_id string, segment int, total_length long, block binary")


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """A payload in chunked transfer framing."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; raises ValueError where the framing is broken."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if size == 0:
            return b"".join(out)
        at = line + 2 + size
        if body[at:at + 2] != b"\r\n":
            raise ValueError("a chunk is shorter or longer than its size says")
        out.append(body[line + 2:at])
        at += 2


def _header(kind: str, record_id: str, length: int, more: dict[str, object]) -> bytes:
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": "1970-01-01T00:00:00Z",
              **more, "Content-Length": length}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n").encode()


def page_records(name: str, url: str | None, payload: bytes, refers_to: str | None,
                 segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The WARC records of a page, without the line breaks that end each record.

    ``name`` is the id of its first record, ``refers_to`` that of the record with its payload.
    """
    # A line break in a URL would end the header field early.
    more = {"WARC-Target-URI": url and "".join(url.splitlines()), "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}"}
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        block = http + b"Content-Length: %d\r\n\r\n" % len(payload)
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _header("revisit", name, len(block), {
            **more, "WARC-Profile": profile, "WARC-Refers-To": f"<{refers_to}>"}) + block
        return
    block = http + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    for number, part in enumerate(parts, 1):
        if len(parts) > 1:
            more["WARC-Segment-Number"] = number
        if number > 1:
            more = {"WARC-Segment-Origin-ID": f"<{name}>", "WARC-Segment-Number": number,
                    "WARC-Segment-Total-Length": len(block) if number == len(parts) else None}
        yield _header("response" if number == 1 else "continuation",
                      name if number == 1 else f"{name}:{number}", len(part), more) + part


def parse_records(archive: bytes) -> Iterator[dict]:
    """The records of an archive file, each by the length its header states."""
    at = 0
    while at < len(archive):
        body = archive.index(b"\r\n\r\n", at) + 4
        lines = archive[at:body - 4].decode().split("\r\n")
        head = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        end = body + int(head["content-length"])
        if not lines[0].startswith("WARC/") or end + 4 > len(archive):
            raise ValueError("the archive is damaged or cut off")
        plain = lambda k: head[k].strip("<>") if k in head else None
        yield {"record_id": plain("warc-record-id"), "record_type": head["warc-type"], "url": plain("warc-target-uri"),
               "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
               "refers_to": plain("warc-refers-to"), "origin_id": plain("warc-segment-origin-id"),
               "segment": int(head.get("warc-segment-number", 0)),
               "total_length": int(head.get("warc-segment-total-length", -1)), "block": archive[body:end]}
        at = end + 4


def _named(rows: DataFrame) -> DataFrame:
    """``rows`` with the id of each one's record as ``name``.

    The id ends with the page's. Where several rows have a page id, a digest of their
    content and the number of the copy tell them apart.
    """
    repeated = stored(rows.groupBy("page_id").count().where("count > 1").select("page_id"), "repeated-pages")
    name = lambda *parts: F.concat_ws(":", F.lit("urn:page"), *parts, "page_id").alias("name")
    if repeated.isEmpty():
        return rows.select("*", name())
    repeated = small_or_shuffled(repeated, 32)
    content = F.md5(F.concat(F.coalesce(F.md5("url"), F.lit("")), F.md5("html")))
    copies = (rows.join(repeated, "page_id").groupBy("page_id", "url", "html").count()
              .select("page_id", "url", "html", F.explode(F.expr("sequence(1, count)")).alias("copy")))
    return (rows.join(repeated, "page_id", "left_anti").select("page_id", "url", "html", name())
            .unionByName(copies.select("page_id", "url", "html", name(content, F.col("copy").cast("string")))))


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files under ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the smallest id keeps the payload and the others refer to it. A null html is an
    empty payload. Repeated rows are written as often as they occur, each as a record
    of its own.
    """
    rows = _named(pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")))
    repeated = (rows.where(F.octet_length("html") >= min_revisit_bytes)
                .groupBy(F.sha2("html", 256).alias("payload"))
                .agg(F.min(F.struct("page_id", "name")).alias("first"), F.max("page_id").alias("last_id"))
                .where("first.page_id < last_id")
                .select("payload", F.col("first.page_id").alias("first_id"), F.col("first.name").alias("first_name")))
    marked = (rows.join(small_or_shuffled(stored(repeated, "repeated-payloads"), 256),
                        F.sha2("html", 256) == F.col("payload"), "left")
              .select("name", "url", F.encode("html", "UTF-8").alias("payload"),
                      F.when(F.col("first_id") != F.col("page_id"), F.col("first_name")).alias("refers_to")))

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"record": [
                r for name, url, payload, first in batch.itertuples(index=False)
                for r in page_records(name, url, bytes(payload), first)]},
                dtype=object)

    (marked.mapInPandas(records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", _BREAK).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files: one row per response or revisit record, continuations joined.

    Returns ``record_id``, ``record_type``, ``url``, ``payload_digest`` (as the
    archive states it), ``refers_to``, ``http_head`` and ``payload`` (null for a
    revisit). Missing segments or a wrong total length raise an error.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                rows = []
                for record in parse_records(bytes(archive)):
                    rows.append(record)
                    if len(rows) == 200:
                        yield pd.DataFrame(rows)
                        rows = []
                if rows:
                    yield pd.DataFrame(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    records = files.mapInPandas(parse, _RECORD)
    whole = records.where("segment = 0").drop("origin_id", "segment", "total_length")
    first = F.expr("parts[0]")
    parts = (records.where("segment > 0")
             .groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
             .agg(F.array_sort(F.collect_list(F.struct(
                 "segment", "record_type", "url", "payload_digest", "refers_to", "total_length", "block"))).alias("parts")))
    length = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + F.octet_length(p["block"]))
    sound = ((F.element_at("parts", -1)["segment"] == F.size("parts")) & (first["segment"] == 1)
             & (F.element_at("parts", -1)["total_length"] == length))
    block = F.when(sound, F.expr("unhex(array_join(transform(parts, p -> hex(p.block)), ''))")).otherwise(
        F.raise_error(F.concat(F.lit("segments are missing or too long: "), F.col("record_id"))).cast("binary"))
    joined = parts.select("record_id", *[first[c].alias(c) for c in ("record_type", "url", "payload_digest", "refers_to")],
                          block.alias("block"))

    @F.pandas_udf("http_head string, payload binary")
    def message(blocks: pd.Series) -> pd.DataFrame:
        rows = []
        for b in map(bytes, blocks):
            head, _, body = b.partition(b"\r\n\r\n")
            rows.append((head.decode("latin-1"),
                         unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body or None))
        return pd.DataFrame(rows, columns=["http_head", "payload"], dtype=object)

    return whole.unionByName(joined).withColumn("message", message("block")).select(
        "record_id", "record_type", "url", "payload_digest", "refers_to", "message.*")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to archives in the shared folder, read them back and describe each record."""
    path = f"{new_run_dir(spark, 'archives')}/warc"
    write_archives(read_table(spark, root, "pages"), path)
    page = lambda c: F.substring_index(c, ":", -1).cast("long")
    stated = F.regexp_extract("http_head", r"(?i)content-length: (\d+)", 1).try_cast("long")
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"),
        F.when(F.col("record_type") == "revisit", stated).otherwise(F.octet_length("payload").cast("long"))
        .alias("payload_bytes"),
        "payload_digest", "record_type", page("refers_to").alias("refers_to"))
