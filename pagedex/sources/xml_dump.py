"""Dump XML: parse ``<page>`` elements into typed page rows with a declared schema.

Two inputs share one parser:

* a table of fragments (``chunk_id, file_name, position, xml``), each cut
  after a ``</page>``, as later "adds" dumps arrive;
* raw dump files, read as text split on ``</page>`` so that even one huge
  file is read in parallel splits (Spark's XML reader does not split a
  single file).

The parser is Spark's built-in ``from_xml`` with a declared schema; the
schema is never inferred, so one odd page cannot change column types. A
fragment whose page is incomplete or not well-formed is quarantined with its
file and position instead of being output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The <page> element as the dump declares it. Ids stay strings here and are
# converted afterwards, so a page with a non-numeric id keeps its other fields.
PAGE_XML_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("ns", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("redirect", T.StructType([T.StructField("_title", T.StringType())])),
    T.StructField("revision", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("contributor", T.StructType([
            T.StructField("username", T.StringType()),
            T.StructField("id", T.StringType()),
            T.StructField("ip", T.StringType()),
        ])),
        T.StructField("text", T.StructType([
            T.StructField("_VALUE", T.StringType()),
            T.StructField("_bytes", T.StringType()),
        ])),
    ]))),
    T.StructField("_corrupt_record", T.StringType()),
])

_XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}

PAGE_COLUMNS = ["id", "title", "ns", "redirect_title", "rev_id", "rev_ts", "text"]


def _page_element(xml):
    """The ``<page>…</page>`` element of a fragment, or '' when it has none."""
    return F.regexp_extract(xml, "(?s)<page>.*</page>", 0)


def _typed(pg) -> list:
    last = F.element_at(pg["revision"], -1)
    text = F.regexp_replace(last["text"]["_VALUE"], "^[\\t\\n\\r ]+|[\\t\\n\\r ]+$", "")
    return [
        pg["id"].try_cast("long").alias("id"),
        pg["title"].alias("title"),
        pg["ns"].try_cast("int").alias("ns"),
        pg["redirect"]["_title"].alias("redirect_title"),
        last["id"].try_cast("long").alias("rev_id"),
        F.try_to_timestamp(last["timestamp"]).alias("rev_ts"),
        F.when(text != "", text).alias("text"),
    ]


def _parsed(fragments: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` with ``page``, the parsed element, or null where a fragment has no well-formed one.

    The element passes through a generator over a one-element array, which
    Spark never copies into the filters and columns that use it, so every
    fragment is parsed once.
    """
    xml = _page_element(F.col("xml"))
    page = F.when(xml != "", F.from_xml(xml, PAGE_XML_SCHEMA, _XML_OPTIONS))
    parsed = fragments.select(*keys, F.explode(F.array(page)).alias("page"))
    whole = F.col("page").isNotNull() & F.col("page._corrupt_record").isNull()
    return parsed.withColumn("whole", whole)


def parse_fragments(fragments: DataFrame) -> DataFrame:
    """Page rows of dump fragments: ``chunk_id, id, title, ns, redirect_title, rev_id, rev_ts, text``.

    ``id`` is null when the page id is not a number; ``rev_id``, ``rev_ts``
    and ``text`` come from the page's last revision; text has entities
    decoded and surrounding white space trimmed, and is null when missing
    or empty. Repeated deliveries stay separate rows.
    """
    return _parsed(fragments, ["chunk_id"]).where("whole").select("chunk_id", *_typed(F.col("page")))


def quarantined_fragments(fragments: DataFrame) -> DataFrame:
    """Fragments that start a page but hold no well-formed complete page.

    ``chunk_id, file_name, position, reason``; the file header and the
    closing ``</mediawiki>`` are not pages and are not quarantined.
    """
    started = fragments.where(F.col("xml").contains("<page"))
    reason = F.when(_page_element(F.col("xml")) == "", "truncated").otherwise("malformed")
    bad = _parsed(started.withColumn("reason", reason), ["chunk_id", "file_name", "position", "reason"]).where("not whole")
    return bad.select("chunk_id", "file_name", "position", "reason")


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw dump files as fragments ``chunk_id, file_name, position, xml``, read in parallel splits.

    Each record of the text reader ends at a ``</page>``; the tag is put back
    so every record is a fragment like those of the fragments table.
    ``chunk_id`` is unique but not dense, and ``position`` is the byte offset
    of the split the fragment was read from.
    """
    # A page that was cut off midway must not take the next one with it.
    last = F.substring_index("value", "<page>", -1)
    raw = spark.read.option("lineSep", "</page>").option("wholetext", "false").text(path)
    return raw.select(
        F.monotonically_increasing_id().alias("chunk_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("position"),
        F.when(last != F.col("value"), F.concat(F.lit("<page>"), last, F.lit("</page>")))
        .otherwise(F.col("value")).alias("xml"),
    )


def read_xml_pages(spark: SparkSession, path: str) -> DataFrame:
    """Page rows of XML dump files read by Spark's XML source, one row per ``<page>``.

    Suited to many small files (each file is one split); for one large file
    use :func:`read_dump_files` with :func:`parse_fragments`. Same columns as
    :func:`parse_fragments` but ``chunk_id``, and the same declared schema.
    """
    pages = (spark.read.format("xml").option("rowTag", "page")
             .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
             .schema(PAGE_XML_SCHEMA).load(path))
    ok = pages.where(F.col("_corrupt_record").isNull() )
    return ok.select(*_typed(F.struct(*[F.col(c) for c in pages.columns])))
