"""A web archive that stores equal payloads once and rebuilds every record.

``payloads`` holds the bytes of each distinct payload under its SHA-256 digest,
``headers`` the exact WARC header of each record with the digest of its payload.
Reading joins the two into the bytes of each WARC/1.1 record, and fails if stored
bytes don't match their digest.  The records are parsed from those bytes alone;
only a revisit, which has no payload of its own, also gets that of its response.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewell.session import checkpoint_root

#: Smaller payloads are written as responses even when they repeat.
LEAST_REVISIT_BYTES = 0
_LINE = "\r\n"
_RECORD_ID = "urn:page:"
#: The profile that WARC/1.1 names for a revisit with an equal payload.
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in bare upper-case base32: ten hex digits are eight base32 digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(*fields: tuple[str, Column | str]) -> Column:
    """Header lines; a field whose value is null is left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(v) if isinstance(v, str) else v.cast("string"), F.lit(_LINE)) for name, v in fields]
    return F.concat(F.lit("WARC/1.1" + _LINE), *(F.coalesce(line, F.lit("")) for line in lines), F.lit(_LINE))


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html", least_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Write one record per row of ``pages`` to the new folder ``folder``.

    Of rows with equal payloads of ``least_bytes`` or more, those with the
    smallest id are responses and the others revisits of it; rows without an id
    are revisits if any equal row has one.  A null body is an empty payload.
    Rows that share an id share a record id; a row without one gets a random record
    id.  A null address is left out.  All records bear the time of writing.
    """
    payload = F.coalesce(F.col(body_col).cast("binary"), F.lit(b""))
    bodies = pages.select(F.sha2(payload, 256).alias("digest"), payload.alias("payload"))
    bodies.groupBy("digest").agg(F.first("payload").alias("payload")).write.option("compression", "zstd").parquet(f"{folder}/payloads")
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.regexp_replace(url_col, r"[\r\n]", " ").alias("url"), F.octet_length(payload).cast("long").alias("size"),
        F.sha2(payload, 256).alias("digest"), base32_sha1(payload).alias("sha1"),
    )
    owners = rows.groupBy("digest").agg(F.min("page_id").alias("owner"))
    rows = rows.join(owners, "digest")
    revisit = (F.col("size") >= least_bytes) & F.col("owner").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("owner"))
    record_id = lambda c: F.concat(F.lit(f"<{_RECORD_ID}"), F.col(c).cast("string"), F.lit(">"))
    header = _header(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.coalesce(record_id("page_id"), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Profile", F.when(revisit, _SAME_PAYLOAD)),
        ("WARC-Refers-To", F.when(revisit, record_id("owner"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        ("Content-Type", F.when(~revisit, "text/html; charset=utf-8")),
        ("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("size"))),
    )
    rows.select("digest", header.alias("header")).write.option("compression", "zstd").parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: its bytes as a WARC file holds them, and its full ``payload``.

    A revisit's ``record`` has no body; its ``payload`` is the one that it refers to.
    """
    headers = spark.read.parquet(f"{folder}/headers")
    payloads = spark.read.parquet(f"{folder}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest")))
    body = F.when(F.contains("header", F.lit(f"{_LINE}WARC-Type: revisit{_LINE}")), F.lit(b"")).otherwise(F.col("payload"))
    record = F.concat(F.col("header").cast("binary"), body, F.lit((2 * _LINE).encode()))
    return headers.join(payloads.select("digest", sound.alias("payload")), "digest", "left").select(record.alias("record"), "payload")


def parse_records(records: DataFrame) -> DataFrame:
    """Replace the bytes in ``record`` by its ``header`` and its ``block``, the bytes that Content-Length counts.

    Fails on bytes that are no whole WARC/1.1 record.  A null record stays null.
    """
    others = [F.col(f"`{c}`") for c in records.columns if c not in ("record", "header", "block")]
    header = F.concat(F.substring_index(F.col("record").cast("string"), 2 * _LINE, 1), F.lit(2 * _LINE))
    cut = records.select(*others, "record", header.alias("header"))
    begin, size = F.octet_length("header"), header_field("Content-Length").cast("int")
    whole = F.startswith("header", F.lit("WARC/1.1" + _LINE)) & (F.substring("record", begin + size + 1, F.octet_length("record")) == F.lit((2 * _LINE).encode()))
    block = F.when(whole, F.substring("record", begin + 1, size)).when(F.col("record").isNotNull(), F.raise_error(F.lit("not a whole WARC record")))
    return cut.select(*others, "header", block.alias("block"))


def header_field(name: str) -> Column:
    """A field of ``header``; null where it is missing."""
    return F.nullif(F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1), F.lit(""))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the records back, and tell what each holds."""
    archive = f"{checkpoint_root(spark).rstrip('/')}/archives/{uuid.uuid4().hex}"
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), archive)
    number = lambda field: F.regexp_extract(header_field(field), rf"{_RECORD_ID}(-?\d+)>", 1)
    kind = header_field("WARC-Type")
    payload = F.when(kind == "revisit", F.col("payload")).otherwise(F.col("block"))
    return parse_records(read_archive(spark, archive)).select(
        F.nullif(number("WARC-Record-ID"), F.lit("")).cast("long").alias("page_id"), F.octet_length(payload).cast("long").alias("payload_bytes"),
        base32_sha1(payload).alias("payload_digest"), kind.alias("record_type"), F.nullif(number("WARC-Refers-To"), F.lit("")).cast("long").alias("refers_to"),
    )
