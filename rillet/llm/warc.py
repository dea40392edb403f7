"""Web archives (WARC 1.1): writing pages as records and reading them back.

A page is an HTTP response with a chunked body.  A response too long for one record goes
on in continuation records, which may lie in other files.  Reading groups them by the
record they continue, puts them in order, checks the total length and undoes the chunks.
A page whose payload another page has too becomes a short ``revisit`` record.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import stored
from rillet.session import run_folder
from rillet.tables import table_path

LINE = "\r\n"
BLANK = b"\r\n\r\n"
# Characters per HTTP chunk and per record.
CHUNK_CHARS, RECORD_CHARS = 16_384, 65_536
RECORDS_PER_FILE = 5_000
# Bytes of records that a task hands on together.
BATCH_BYTES = 8 << 20


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as in ``WARC-Payload-Digest``.

    Each ten hexadecimal digits are eight digits in base 32, which Spark writes as 0-9 and A-V.
    """
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _pieces(text: str, size: int) -> str:
    """SQL for ``text`` cut into an array of strings of ``size`` characters; none for an empty text."""
    return (f"transform(filter(sequence(0, cast(length({text}) / {size} as int)), i -> i * {size} < length({text})), "
            f"i -> substring({text}, i * {size} + 1, {size}))")


def _header(fields: list[tuple[str, Column]]) -> Column:
    """A record's header; fields with a null value are left out."""
    lines = [F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(LINE))) for name, value in fields]
    return F.concat(F.lit("WARC/1.1" + LINE), *[F.coalesce(line, F.lit("")) for line in lines], F.lit(LINE))


def archive_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """WARC records (``value``) of pages with ``page_id``, ``url`` and ``html``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    largest id is written in full, the others as revisits of it.
    """
    known = pages.select(F.col("page_id").cast("long").alias("page_id"), F.regexp_replace("url", r"\s", "").alias("url"),
                         F.coalesce("html", F.lit("")).alias("html"))
    known = known.withColumns({"digest": payload_digest(F.col("html").cast("binary")), "bytes": F.octet_length("html")})
    keys = stored(known.where(F.col("bytes") >= min_revisit_bytes).select("page_id", "digest"), "warc")
    same = keys.groupBy("digest").agg(F.max("page_id").alias("origin"), F.min("page_id").alias("least")).where("origin != least")
    revisits = keys.join(same.select("digest", "origin"), "digest").where("page_id < origin").distinct()
    pages = known.join(revisits, ["page_id", "digest"], "left")

    name = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"), "digest", F.lit(">"))
    refers = F.concat(F.lit("<urn:page:"), F.col("origin").cast("string"), F.lit(":"), "digest", F.lit(">"))
    status = "HTTP/1.1 200 OK" + LINE + "Content-Type: text/html; charset=utf-8" + LINE
    chunks = F.transform(F.expr(_pieces("html", CHUNK_CHARS)),
                         lambda c: F.concat(F.lower(F.hex(F.octet_length(c))), F.lit(LINE), c, F.lit(LINE)))
    block = F.when(F.col("origin").isNotNull(), F.concat(
        F.lit(status + "Content-Length: "), F.col("bytes").cast("string"), F.lit(LINE + LINE))
    ).otherwise(F.concat(F.lit(status + "Transfer-Encoding: chunked" + LINE + LINE), F.array_join(chunks, ""),
                         F.lit("0" + LINE + LINE)))
    records = pages.withColumns({"name": name, "refers": refers, "block": block}).withColumn(
        "total", F.octet_length("block")).select(
        "name", "refers", "digest", "url", "total", "origin", F.expr(f"posexplode({_pieces('block', RECORD_CHARS)}) as (at, part)"),
        F.expr(f"cast(ceil(length(block) / {RECORD_CHARS}) as int)").alias("parts"))
    first, last, segmented = F.col("at") == 0, F.col("at") == F.col("parts") - 1, F.col("parts") > 1
    header = _header([
        ("WARC-Type", F.when(~first, F.lit("continuation")).when(F.col("origin").isNotNull(), F.lit("revisit")).otherwise(F.lit("response"))),
        ("WARC-Record-ID", F.when(first, F.col("name")).otherwise(
            F.concat(F.regexp_replace("name", ">", ":"), F.col("at").cast("string"), F.lit(">")))),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.when(first, F.col("url"))),
        ("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), "digest"))),
        ("WARC-Refers-To", F.when(F.col("origin").isNotNull(), F.col("refers"))),
        ("WARC-Segment-Number", F.when(segmented, F.col("at") + 1)),
        ("WARC-Segment-Origin-ID", F.when(~first, F.col("name"))),
        ("WARC-Segment-Total-Length", F.when(segmented & last, F.col("total"))),
        ("Content-Type", F.when(first, F.lit("application/http; msgtype=response"))),
        ("Content-Length", F.octet_length("part")),
    ])
    return records.select(F.concat(header, "part").alias("value"))


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write pages as gzipped WARC files under ``path``."""
    archive_records(pages, min_revisit_bytes).write.option("lineSep", LINE + LINE).option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE).option("mapreduce.output.basename", "pages.warc").text(path)


def parse_records(pieces: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of one uncompressed file, one record at a time.

    ``pieces`` are what stands between the blank lines of the file, in order.  A blank line ends each header and each
    record, and may also stand within a block.
    """
    pieces, head = iter(pieces), b""
    while True:
        while not head:
            piece = next(pieces, None)
            if piece is None:
                return
            head = piece.lstrip(b"\r\n")
        lines = head.decode(errors="replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        size, found, parts = int(fields["content-length"]), 0, []
        while found < size:
            piece = next(pieces, None)
            if piece is None:
                raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
            parts += [BLANK, piece] if parts else [piece]
            found += len(piece) + (len(BLANK) if len(parts) > 1 else 0)
        data = b"".join(parts)
        yield fields, data[:size]
        # A block that ends with a line break runs into the blank line after it, and so into the next header.
        head = data[size:].lstrip(b"\r\n")


def http_payload(block: bytes) -> bytes:
    """Body of an HTTP response, without the framing of its chunks."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


RECORD = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("digest", pa.string()),
    ("refers_to", pa.string()), ("segment", pa.int64()), ("total", pa.int64()), ("declared", pa.int64()), ("data", pa.binary())])
RECORD_TYPES = ("record_id string, record_type string, url string, digest string, refers_to string, segment long, "
                "total long, declared long, data binary")


def _file_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of files; ``data`` is the payload, or the block of a record that is one of several segments."""
    pieces = ((path.as_py(), piece.as_py()) for batch in batches for path, piece in zip(batch["path"], batch["piece"]))
    rows, held = [], 0
    for _, file in groupby(pieces, key=itemgetter(0)):
        for fields, block in parse_records(piece for _, piece in file):
            segment = int(fields.get("warc-segment-number", 0))
            origin = fields.get("warc-segment-origin-id")
            length = [int(x.split(b":")[1]) for x in block.split(BLANK, 1)[0].lower().split(b"\r\n")
                      if x.startswith(b"content-length:")] if fields["warc-type"] == "revisit" else []
            whole = fields["warc-type"] in ("response", "revisit") and not segment
            rows.append((origin or fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"),
                         fields.get("warc-payload-digest"), fields.get("warc-refers-to"), segment,
                         int(fields.get("warc-segment-total-length", 0)) or None, length[0] if length else None,
                         http_payload(block) if whole else block))
            held += len(block)
            if len(rows) == 256 or held > BATCH_BYTES:
                yield _records(rows)
                rows, held = [], 0
    if rows:
        yield _records(rows)


def _records(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows), RECORD)], schema=RECORD)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Payloads of responses from their segments; equal records written more than once come out as often."""
    for batch in batches:
        rows = []
        for one in batch.to_pylist():
            blocks = {s["segment"]: s["data"] for s in one["segments"]}
            block = b"".join(blocks[i] for i in sorted(blocks))
            total = max((s["total"] or 0 for s in one["segments"]), default=0)
            if sorted(blocks) != list(range(1, len(blocks) + 1)) or len(block) != total:
                raise ValueError(f"segments of {one['record_id']} are missing: {len(block)} of {total} bytes")
            heads = [s for s in one["segments"] if s["segment"] == 1]
            rows += [(one["record_id"], s["record_type"], s["url"], s["digest"], None, 0, None, None, http_payload(block))
                     for s in heads]
        if rows:
            yield _records(rows)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Responses and revisits of the WARC files under ``path``, plain or gzipped.

    Returns ``record_id``, ``record_type``, ``url``, ``digest``, ``refers_to``, ``declared``
    (bytes of the payload that a revisit stands for) and ``payload``.  Files may be of any size: a
    task holds some records at a time.  Missing segments are an error.
    """
    def pieces(names: str) -> DataFrame:
        text = spark.read.option("lineSep", LINE + LINE).option("pathGlobFilter", names).text(path)
        return text.select(F.col("_metadata.file_path").alias("path"), F.col("value").cast("binary").alias("piece"),
                           F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("at"))

    # Spark reads a gzipped file from start to end in one task. It cuts a plain one anywhere, so its parts are put in order first.
    plain = pieces("{*warc,*warc*[!z]}").repartition("path").sortWithinPartitions("path", "start", "at")
    zipped = pieces("*warc*.gz")
    records = zipped.select("path", "piece").unionByName(plain.select("path", "piece")).mapInArrow(_file_records, RECORD_TYPES)
    # Most records are whole. Segments are the only ones that are grouped.
    records = stored(records.where("record_type in ('response', 'revisit', 'continuation')"), "warc")
    segments = records.where("segment > 0").groupBy("record_id").agg(
        F.collect_list(F.struct("segment", "total", "record_type", "url", "digest", "data")).alias("segments"))
    whole = records.where("segment = 0").unionByName(segments.mapInArrow(_joined, RECORD_TYPES))
    return whole.drop("segment", "total").withColumnRenamed("data", "payload")


def archived_pages(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to WARC files under ``path`` and describe what is read back.

    Returns one row per page: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and, for revisits, ``refers_to``.  A null html is an empty payload.
    Pages without an id are written in full.  Other columns are not read.
    """
    write_archive(pages, path, min_revisit_bytes)
    revisit = F.col("record_type") == "revisit"

    def page(name: str) -> Column:
        return F.expr(f"try_cast(split({name}, ':')[2] as long)")

    return read_archive(pages.sparkSession, path).select(
        page("record_id").alias("page_id"),
        F.when(revisit, F.col("declared")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.regexp_replace("digest", "^sha1:", "")).otherwise(payload_digest(F.col("payload"))).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages, written to an archive in the shared folder and read back."""
    return archived_pages(spark.read.parquet(table_path(base_dir, "pages")), run_folder(spark, "warc"))
