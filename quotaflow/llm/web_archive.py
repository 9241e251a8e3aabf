"""Derive metadata and plain-text records from archived web responses (WARC).

Every response gives two records that refer to it: ``metadata`` (fields about
the page) and ``conversion`` (its readable text).  Both keep the response's
address, its headers and its payload digest.  Record ids follow from the
response's id, so a repeated run, or a repeated row, gives the same ids.

A null payload counts as empty: it has an empty text and no title.  Missing
headers stay missing.  A tag, comment or hidden element that is never closed
runs to the end of the page, as in a browser.  The work is column expressions on
single rows.

Archives are read and written by Spark's text source, a record at a time, so a
plain file is read by many tasks.  Payloads are text in UTF-8.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# every pattern may end with the page, so that nothing unclosed is searched for again and again
_HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|noscript|template|svg|title)\b.*?(?:</\1\s*>|\z)"
_BREAK = r"(?i)</?(?:p|div|br|li|ul|ol|dl|dt|dd|h[1-6]|tr|table|article|section|header|footer|nav|main|aside|blockquote|pre|form|hr|figure)\b[^>]*+(?:>|\z)"
_TAG = r"""<[a-zA-Z/!?][^>"']*+(?:(?:"[^"]*+"|'[^']*+')[^>"']*+)*+>|</?[a-zA-Z!?][^>]*+(?:>|\z)"""
_TITLE = r"(?is)<title\b[^>]*+(?:>(.*?)(?:</title|\z)|\z)"
_RECORD_END = "\r\n\r\n"
_VERSION = "WARC/1."
#: Record headers and the columns that hold them.
_HEADER = {
    "WARC-Type": "type", "WARC-Record-ID": "record_id", "WARC-Date": "date", "WARC-Target-URI": "target_uri", "WARC-Refers-To": "refers_to",
    "WARC-Source-Digest": "source_digest", "WARC-Source-Headers": "source_headers", "WARC-Block-Digest": "block_digest", "Content-Type": "content_type",
}
#: Named characters; the ampersand comes last, so that its text isn't read twice.
_NAMED = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&copy;": "©", "&mdash;": "—", "&ndash;": "–", "&hellip;": "…", "&amp;": "&"}


def record_id(*parts: Column | str) -> Column:
    """A record id that follows from the given values (null has a value of its own)."""
    key = F.concat_ws("\n", *(F.coalesce(F.concat(F.lit("="), F.col(p) if isinstance(p, str) else p), F.lit("null")) for p in parts))
    uuid = F.regexp_replace(F.md5(key.cast("binary")), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-8$3-8$4-$5")
    return F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))


def digest(value: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(value.cast("binary"), 256))


def _numbered(text: Column) -> Column:
    """Replace numeric character references."""

    def decode(piece: Column) -> Column:
        digits = F.regexp_extract(piece, "^([0-9]{1,7}|[xX][0-9a-fA-F]{1,6});", 1)
        number = F.when(digits.rlike("^[xX]"), F.conv(F.substring(digits, 2, 6), 16, 10)).otherwise(digits)
        code = F.when(digits != "", number.cast("int"))
        valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        letter = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
        return F.when(valid, F.concat(letter, F.regexp_replace(piece, "^[^;]*;", ""))).otherwise(F.concat(F.lit("&#"), piece))

    # the text is named once here, so that its expression is worked out once
    decoded = F.transform(F.split(text, "&#", -1), lambda piece, place: F.when(place == 0, piece).otherwise(decode(piece)))
    return F.array_join(decoded, "")


def _characters(text: Column) -> Column:
    text = _numbered(text)
    for name, letter in _NAMED.items():
        text = F.replace(text, F.lit(name), F.lit(letter))
    return text


def readable_text(html: Column) -> Column:
    """The text a reader sees, one line for each block."""
    text = F.regexp_replace(html, _HIDDEN, " ")
    for mark in "\r\n\t":
        text = F.replace(text, F.lit(mark), F.lit(" "))
    text = _characters(F.regexp_replace(F.regexp_replace(text, _BREAK, "\n"), _TAG, ""))
    text = F.regexp_replace(text, " {2,}", " ")
    for beside in (" \n", "\n "):
        text = F.replace(text, F.lit(beside), F.lit("\n"))
    return F.trim(F.regexp_replace(text, "\n{2,}", "\n"), F.lit(" \n"))


def derive_records(responses: DataFrame) -> DataFrame:
    """The metadata and conversion records of responses (record_id, target_uri, date, headers map, payload)."""
    html = F.coalesce(F.col("payload").cast("string"), F.lit(""))
    title = F.regexp_extract(html, _TITLE, 1)
    read = responses.select(
        F.col("record_id").alias("refers_to"),
        "target_uri",
        "date",
        F.col("headers").alias("source_headers"),
        digest(html).alias("source_digest"),
        F.octet_length(html).alias("source_length"),
        F.trim(F.regexp_replace(_characters(title), r"\s+", " ")).alias("title"),
        F.regexp_extract(F.regexp_extract(html, r"(?i)<html\b[^>]*+", 0), r"""(?i)\blang\s*=\s*["']?([A-Za-z-]+)""", 1).alias("language"),
        readable_text(html).alias("text"),
    )
    fields = {"title": "title", "language": "language", "source-length": "source_length", "source-digest": "source_digest"}
    lines = [F.concat(F.lit(f"{name}: "), F.col(column).cast("string"), F.lit("\r\n")) for name, column in fields.items()]

    def record(kind: str, content_type: str, block: Column) -> Column:
        return F.struct(F.lit(kind).alias("type"), F.lit(content_type).alias("content_type"), block.alias("block"))

    both = F.array(record("metadata", "application/warc-fields", F.concat(*lines)), record("conversion", "text/plain; charset=utf-8", F.col("text")))
    kept = ["refers_to", "target_uri", "date", "source_headers", "source_digest"]
    return read.select(*kept, F.explode(both).alias("record")).select(
        record_id("refers_to", "record.type").alias("record_id"),
        F.col("record.type").alias("type"),
        *kept,
        F.col("record.content_type").alias("content_type"),
        digest(F.col("record.block")).alias("block_digest"),
        F.col("record.block").alias("block"),
    )


def responses_from_pages(pages: DataFrame, date: str, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Fetched pages as responses, for crawls stored without their headers; ``date`` is the crawl's time."""
    return pages.select(
        record_id(F.col(key).cast("string"), url).alias("record_id"),
        F.col(url).alias("target_uri"),
        F.lit(date).alias("date"),
        F.create_map(F.lit("Content-Type"), F.lit("text/html; charset=utf-8")).alias("headers"),
        F.col(html).alias("payload"),
    )


def write_archives(records: DataFrame, path: str) -> None:
    """Write records as WARC 1.1 files, one for each partition.

    The files aren't compressed: readers expect each record in a gzip member of its own, which Spark's writers can't give.
    """
    values = {column: F.col(column) for column in _HEADER.values()} | {"source_headers": F.to_json("source_headers")}
    # a line end within a value would start another header
    lines = [F.concat(F.lit(f"{name}: "), F.regexp_replace(values[column], r"[\r\n]+", " "), F.lit("\r\n")) for name, column in _HEADER.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string"), F.lit(_RECORD_END))
    text = F.concat(F.lit(f"{_VERSION}1\r\n"), *(F.coalesce(line, F.lit("")) for line in lines), length, F.col("block"))
    # the writer puts a record's end after each row
    records.select(text).write.option("lineSep", _RECORD_END).text(path)


def _headers(lines: Column) -> Column:
    """Header lines as a map with names in lower case; values of a repeated name are joined by commas."""
    pairs = F.transform(F.filter(lines, lambda line: line.contains(":")), lambda line: F.struct(F.lower(F.trim(F.substring_index(line, ":", 1))).alias("name"), F.trim(F.regexp_replace(line, "^[^:]*:", "")).alias("value")))
    names = F.array_distinct(F.transform(pairs, lambda pair: pair["name"]))
    return F.map_from_arrays(names, F.transform(names, lambda name: F.array_join(F.transform(F.filter(pairs, lambda pair: pair["name"] == name), lambda pair: pair["value"]), ", ")))


def _parted(value: Column) -> tuple[Column, Column]:
    """The headers before the first empty line, and what follows it."""
    head = F.substring_index(value, _RECORD_END, 1)
    return _headers(F.split(head, "\r\n")), F.substr(value, F.char_length(head) + len(_RECORD_END) + 1)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files, plain or gzipped, as (fields map with names in lower case, block).

    Records are told apart by the line ends and the version between them; a block that quotes these is cut there.
    """
    rows = spark.read.option("lineSep", _RECORD_END + _VERSION).text(path)
    fields, block = _parted(F.col("value"))
    # the last record of a file keeps its end
    ended = F.octet_length("block") == F.try_element_at("fields", F.lit("content-length")).try_cast("int") + len(_RECORD_END)
    return rows.select(fields.alias("fields"), block.alias("block")).withColumn("block", F.when(ended, F.regexp_replace("block", r"\r\n\r\n\z", "")).otherwise(F.col("block")))


def responses_from_archives(records: DataFrame) -> DataFrame:
    """The web responses among archive records, with the headers that the server sent."""
    headers, payload = _parted(F.col("block"))
    fields = {"record_id": "warc-record-id", "target_uri": "warc-target-uri", "date": "warc-date"}
    found = records.where((F.try_element_at("fields", F.lit("warc-type")) == "response") & F.col("block").startswith("HTTP/"))
    return found.select(*(F.try_element_at("fields", F.lit(name)).alias(column) for column, name in fields.items()), headers.alias("headers"), payload.alias("payload"))
