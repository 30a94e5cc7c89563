"""Web archives in the WARC format: writing pages with repeats stored once, and reading any such archive back.

Archives are folders of gzip files that Spark itself reads and writes, so they can lie in any store. Long records are
written in segments. A reader can't rely on the segments' order or file: it brings the continuation records of an
origin together, orders them by number, checks the total length, and undoes the chunked framing of the transfer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith.session import output_path
from recsmith.sources.tables import read_table

VERSION = b"WARC/1."  # begins every record; the rest of the version follows
LEAST_SHARED = 1000  # bytes of a payload that is worth a reference to an equal one
SEGMENT_BYTES = 16_384  # of a record's content; longer ones are continued
CHUNK_BYTES = 4_096  # of a page's transfer
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The fields of a record that a reader returns, or needs to put it together.
FIELDS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "url": "warc-target-uri", "content_type": "content-type", "digest": "warc-payload-digest",
    "refers_to": "warc-refers-to", "origin": "warc-segment-origin-id", "segment": "warc-segment-number", "total": "warc-segment-total-length",
}
RECORD = ", ".join(f"{name} string" for name in FIELDS) + ", complete boolean, content binary"


def write_archive(pages: DataFrame, path: str) -> None:
    """Write a record for each row of ``(record_id, url, payload, refers_to)`` as a folder of gzip files.

    ``record_id`` is a URI. Where ``refers_to`` holds another row's id, the record is a revisit without the payload;
    all others are responses. A null payload is stored as an empty one, a null url left out.
    """
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    named = lambda uri: F.concat(F.lit("<"), uri, F.lit(">"))
    raw = lambda data: data.cast("string")  # the same bytes
    size = lambda data: F.octet_length(data).cast("string")
    pieces = lambda data, length: F.transform(F.sequence(F.lit(0), F.greatest(F.octet_length(data) - 1, F.lit(0)), F.lit(length)), lambda at: F.substring(data, at + 1, F.lit(length)))

    again = F.col("refers_to").isNotNull()
    payload = F.coalesce(F.col("payload"), F.lit(b""))
    chunk = lambda data: F.concat(F.lower(F.hex(F.octet_length(data))), F.lit("\r\n"), raw(data), F.lit("\r\n"))
    body = F.concat(F.array_join(F.transform(F.filter(pieces(F.col("payload"), CHUNK_BYTES), lambda p: F.octet_length(p) > 0), chunk), ""), F.lit("0\r\n\r\n"))
    framing = F.when(again, line("Content-Length", size(F.col("payload")))).otherwise("Transfer-Encoding: chunked\r\n")
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), framing, F.lit("\r\n"))
    content = F.concat(head, F.when(again, "").otherwise(body)).cast("binary")
    records = pages.withColumn("payload", payload).select("record_id", "url", "refers_to", F.sha1("payload").alias("digest"), content.alias("content"))

    cut = F.posexplode(pieces(F.col("content"), SEGMENT_BYTES)).alias("at", "part")
    parts = records.select("record_id", "url", "refers_to", "digest", F.octet_length("content").alias("total"), cut)
    several, first = F.col("total") > SEGMENT_BYTES, F.col("at") == 0
    last = (F.col("at") + 1) * SEGMENT_BYTES >= F.col("total")
    number = (F.col("at") + 1).cast("string")
    text = F.concat(
        F.lit(VERSION.decode() + "1\r\n"),
        line("WARC-Type", F.when(~first, "continuation").when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", named(F.when(first, F.col("record_id")).otherwise(F.concat("record_id", F.lit("/"), number)))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")),
        F.when(first, line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"))).otherwise(""),
        F.when(again, F.concat(line("WARC-Refers-To", named(F.col("refers_to"))), line("WARC-Profile", F.lit(SAME_PAYLOAD)))).otherwise(""),
        F.when(first, "Content-Type: application/http; msgtype=response\r\n").otherwise(line("WARC-Segment-Origin-ID", named(F.col("record_id")))),
        F.when(several, line("WARC-Segment-Number", number)).otherwise(""),
        F.when(several & last, line("WARC-Segment-Total-Length", F.col("total").cast("string"))).otherwise(""),
        line("Content-Length", size(F.col("part"))),
        F.lit("\r\n"), raw(F.col("part")), F.lit("\r\n\r"),
    )
    parts.select(text.alias("value")).write.option("lineSep", "\n").text(path, compression="gzip")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``(record_id, record_type, url, refers_to, payload, payload_bytes, payload_digest, complete)`` for each record of gzip files.

    ``payload`` is what a web server sent, without the framing; records of other content are returned as they are.
    A revisit has no payload, but the size and digest that it states. ``payload_digest`` is in hexadecimal digits.
    ``complete`` is false if a part is missing at a file's end, among the segments or in the framing, or if the
    payload has another digest than stated. A record that is archived several times is returned as often.
    """
    pieces = spark.read.option("lineSep", VERSION.decode()).text(path).select(F.xxhash64(F.input_file_name()).alias("file"), F.col("value").cast("binary").alias("piece"))
    whole = pieces.mapInArrow(lambda batches: _records(batches, segments=False), RECORD)
    joined = join_segments(pieces.mapInArrow(lambda batches: _records(batches, segments=True), RECORD))
    sent = whole.unionByName(joined).withColumn("sent", _payload(F.col("content"), F.coalesce("content_type", F.lit(""))))
    again = F.col("record_type") == "revisit"
    stated = F.regexp_extract("digest", "^sha1:([0-9a-f]{40})$", 1)
    own = sent.withColumns({"payload": F.when(~again, F.col("sent.payload")), "stated": F.when(stated != "", stated)})
    own = own.withColumn("payload_digest", F.when(again, F.col("stated")).otherwise(F.sha1("payload")))
    return own.select(
        "record_id", "record_type", "url", "refers_to", "payload", F.when(again, F.col("sent.stated_bytes")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        "payload_digest", (F.col("complete") & F.col("sent.complete") & F.coalesce(F.col("stated") == F.col("payload_digest"), F.lit(True))).alias("complete"),
    )


def join_segments(segments: DataFrame) -> DataFrame:
    """The records that were written in several segments, each with its whole content."""
    names = [c for c in segments.columns if c not in ("segment", "origin", "content")]
    part = F.struct(F.col("segment").try_cast("int").alias("no"), "content", F.struct(*names).alias("record"))
    parts = segments.groupBy(F.coalesce("origin", "record_id").alias("of")).agg(F.array_sort(F.collect_list(part)).alias("parts"))
    each = parts.withColumn("each", F.filter("parts", lambda p, i: (i == 0) | (F.get("parts", i - 1)["no"] != p["no"])))
    content = F.array_join(F.transform("each", lambda p: p["content"].cast("string")), "").cast("binary")
    put = each.select("each", content.alias("content"), F.greatest(F.size(F.filter("parts", lambda p: p["no"] == 1)), F.lit(1)).alias("times"))
    first, last = F.get("each", F.lit(0)), F.element_at("each", -1)
    right = (first["no"] == 1) & (last["no"] == F.size("each")) & (last["record"]["total"].try_cast("long") == F.octet_length("content")) & F.forall("each", lambda p: p["record"]["complete"])
    fields = [first["record"][name].alias(name) for name in names if name != "complete"]
    none = [F.lit(None).cast("string").alias(name) for name in ("origin", "segment")]
    rows = put.select(*fields, *none, F.coalesce(right, F.lit(False)).alias("complete"), "content", F.explode(F.sequence(F.lit(1), "times")).alias("copy"))
    return rows.drop("copy")


def _fields(head: bytes) -> dict[str, str]:
    """Named fields by their names in lower case; a line that begins with a space continues the one before."""
    lines = head.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ").split(b"\r\n")[1:]
    pairs = (line.partition(b":") for line in lines)
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def _records(batches: Iterable[pa.RecordBatch], segments: bool) -> Iterator[pa.RecordBatch]:
    """Put records together from text that was cut wherever the version mark stands, even inside their content.

    Returns either the records that are segments of a longer one, or all others.
    """
    file, parts, size, need, rows = None, [], 0, None, []

    def close() -> None:
        data = VERSION.join(parts)
        head, mark, content = data.partition(b"\r\n\r\n")
        fields = _fields(head)
        if mark and ("warc-segment-number" in fields) == segments:
            length = _number(fields.get("content-length"), 10)
            row = {name: fields.get(field) for name, field in FIELDS.items()}
            row |= {name: row[name].strip("<>") for name in ("record_id", "refers_to", "origin") if row[name]}
            rows.append(row | {"complete": length is not None and len(content) >= length, "content": content[:length]})

    for batch in batches:
        for name, piece in zip(batch["file"].to_pylist(), batch["piece"].to_pylist()):
            if name != file or need is not None and size >= need:
                if parts:
                    close()
                parts, size, need = [], 0, None
            if name != file:  # what stands before a file's first record
                file = name
                continue
            parts.append(piece)
            size += len(piece) + len(VERSION) * (len(parts) > 1)
            if need is None:
                head, mark, _ = VERSION.join(parts).partition(b"\r\n\r\n")
                need = len(head) + 4 + (_number(_fields(head).get("content-length"), 10) or 0) if mark else None
        yield _table(rows)
        rows = []
    if parts:
        close()
    yield _table(rows)


def _table(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"complete": pa.bool_(), "content": pa.binary()}
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, kinds.get(name, pa.string())) for name in [*FIELDS, *kinds]]))


def _number(digits: str | bytes | None, base: int) -> int | None:
    try:
        return int(digits or "", base)
    except ValueError:
        return None


def _payload(content: Column, content_type: Column) -> Column:
    """What an HTTP message carries, the length that it states, and whether its framing is whole; other content stays as it is."""

    @F.arrow_udf("payload binary, stated_bytes long, complete boolean")
    def decode(contents: pa.Array, types: pa.Array) -> pa.Array:
        rows = [_message(c.as_py() or b"") if "application/http" in t else (c.as_py(), None, True) for c, t in zip(contents, types.to_pylist())]
        payloads, stated, whole = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(payloads, pa.binary()), pa.array(stated, pa.int64()), pa.array(whole, pa.bool_())], names=["payload", "stated_bytes", "complete"])

    return decode(content, content_type)


def _message(message: bytes) -> tuple[bytes, int | None, bool]:
    head, mark, body = message.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = _number(fields.get("content-length"), 10)
    if "chunked" not in fields.get("transfer-encoding", "").lower():
        return body, length, bool(mark)
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = _number(body[at:end].partition(b";")[0].strip(), 16) if end >= 0 else None
        if not size:
            return b"".join(parts), length, size == 0
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2
        if len(parts[-1]) < size:
            return b"".join(parts), length, False


def with_repeats(pages: DataFrame, least_bytes: int = LEAST_SHARED) -> DataFrame:
    """``(page_id, url, payload, same_as)``: for a payload that other pages have too, the largest of their ids.

    It is null for the page with that id itself, and for payloads below ``least_bytes``. Payloads are compared by
    SHA-256. The payloads themselves are only moved to meet their own page's answer.
    """
    content = F.when(F.octet_length("payload") >= least_bytes, F.sha2("payload", 256))
    keyed = pages.select("page_id", "url", "payload", content.alias("content"))
    known = keyed.where("content is not null").groupBy("content", "page_id").agg(F.count("*").alias("times"))
    last = known.groupBy("content").agg(F.max("page_id").alias("same_as"), F.count("*").alias("pages")).where("pages > 1").drop("pages")
    again = known.join(last, "content").where("page_id is null or page_id < same_as").select("page_id", "content", "same_as")
    own, other = keyed.alias("own"), again.alias("other")
    same = F.col("own.page_id").eqNullSafe(F.col("other.page_id")) & (F.col("own.content") == F.col("other.content"))
    return own.join(other, same, "left").select("own.page_id", "own.url", "own.payload", "other.same_as")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, equal ones once, and list what the archive then holds."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    uri = lambda page: F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("none")))
    records = with_repeats(pages).select(uri(F.col("page_id")).alias("record_id"), "url", "payload", F.when(F.col("same_as").isNotNull(), uri(F.col("same_as"))).alias("refers_to"))
    path = output_path(spark, "page-archive")
    write_archive(records, path)
    page = lambda record: F.substring_index(record, ":", -1).try_cast("long")
    return read_archive(spark, path).select(page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", page(F.col("refers_to")).alias("refers_to"), "complete")
