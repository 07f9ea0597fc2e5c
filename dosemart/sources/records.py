"""Parsing decoded feed files into records (RFC 4180) with Spark expressions.

Each landed file is one row; its text is cut into records and fields by
regular expressions evaluated in the JVM (``regexp_extract_all``), so the
parse needs no Python worker and no shuffle: a file's records come out in
file order as an array, and ``posexplode`` numbers them exactly, however
the table of files is split across tasks.

Rules: '"' quotes a field, a doubled quote inside stands for one, quoted
fields may hold delimiters and line breaks. Blank lines are skipped; the
first record is the header; a record with more fields than the header is
dropped and a shorter one is padded with NULLs; the tokens '', 'NA', 'N/A',
'null' and 'NaN' read as NULL. A header whose first field is empty marks an
index column, which is removed from every record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosemart.session import fresh_work_dir
from dosemart.sources.charset import decode_files
from dosemart.sources.delimiter import fallback_delimiter, sniff

# Field texts that stand for a missing value.
NULL_TOKENS = ("", "NA", "N/A", "null", "NaN")

#: Parsed files that are kept in one Parquet file, and so read together.
FILES_AT_A_TIME = 64

_MAX = 2 ** 31 - 1
# One or more quoted segments; an unterminated quote runs to the end of text.
_QUOTED = r'(?:"[^"]*+(?:"|\z))++'
_END = r"(?:\r\n|\n|\r|\z)"


def _record_pattern(sep: str | None) -> str:
    if sep is None:
        field = _QUOTED + r"[^\r\n]*+|[^\r\n]*+"
        return f"({field}){_END}"
    field = _QUOTED + f"[^{sep}\\r\\n]*+|[^{sep}\\r\\n]*+"
    return f"((?:{field})(?:{sep}(?:{field}))*+){_END}"


def _field_pattern(sep: str) -> str:
    return f"{sep}({_QUOTED}[^{sep}]*+|[^{sep}]*+)"


_RECORDS = {sep: _record_pattern(sep) for sep in (",", ";", None)}
_FIELDS = {sep: _field_pattern(sep) for sep in (",", ";")}


def split_records(text: Column, sep: Column) -> Column:
    """Records of the text (line breaks inside quotes kept), blank ones removed."""
    records = (F.when(sep == ",", F.regexp_extract_all(text, F.lit(_RECORDS[","]), 1))
               .when(sep == ";", F.regexp_extract_all(text, F.lit(_RECORDS[";"]), 1))
               .otherwise(F.regexp_extract_all(text, F.lit(_RECORDS[None]), 1)))
    return F.filter(records, lambda r: r != F.lit(""))


def unquote(value: Column) -> Column:
    """The text of a field: a leading quoted part loses its enclosing quotes
    and has doubled quotes undoubled; anything after its closing quote is
    kept as it is. Fields not starting with a quote are kept unchanged."""
    quoted = F.regexp_extract(value, f"^({_QUOTED})", 1)
    size = F.length(quoted)
    closed = (size >= 2) & quoted.endswith('"')
    inner = F.when(closed, quoted.substr(F.lit(2), size - 2)) \
             .otherwise(quoted.substr(F.lit(2), F.lit(_MAX)))
    rest = value.substr(size + 1, F.lit(_MAX))
    text = F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)
    return F.when(value.startswith('"'), text).otherwise(value)


def null_token(value: Column) -> Column:
    """NULL for the missing-value tokens, the text otherwise."""
    return F.when(value.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(value)


def split_fields(record: Column, sep: Column) -> Column:
    """Unquoted field texts of one record (no NULL mapping).

    A record without any quote is cut with a plain split; only records
    holding a quote go through the quote-aware expression.
    """
    plain = (F.when(sep == ",", F.split(record, ",", -1))
             .when(sep == ";", F.split(record, ";", -1))
             .otherwise(F.array(record)))
    raw = (F.when(sep == ",", F.regexp_extract_all(F.concat(F.lit(","), record),
                                                   F.lit(_FIELDS[","]), 1))
           .when(sep == ";", F.regexp_extract_all(F.concat(F.lit(";"), record),
                                                  F.lit(_FIELDS[";"]), 1))
           .otherwise(F.array(record)))
    return F.when(F.instr(record, '"') == 0, plain).otherwise(F.transform(raw, unquote))


def parse_files(feed_files: DataFrame) -> DataFrame:
    """One row per decodable file with its parse.

    Adds: encoding, text, md5, ``sep`` (sniffed, may be NULL), ``header``
    (index column removed), ``width`` (header fields without the index),
    ``has_index``, ``records`` (every data record after the header as
    ``struct(record_no, fields)``, fields as read, NULL tokens mapped) and
    ``kept`` (records no wider than the header, padded and without index).
    A file with no non-blank line has an empty header and no records.
    """
    decoded = decode_files(feed_files).withColumn("sep", sniff(F.col("text")))
    split = (decoded
             .withColumn("_used", fallback_delimiter(F.col("text"), F.col("sep")))
             .withColumn("_lines", split_records(F.col("text"), F.col("_used"))))
    headed = (split
              .withColumn("_header", F.when(
                  F.size("_lines") > 0,
                  split_fields(F.col("_lines")[0], F.col("_used")))
                  .otherwise(F.array().cast("array<string>")))
              .withColumn("has_index", F.coalesce(
                  F.try_element_at(F.col("_header"), F.lit(1)) == F.lit(""), F.lit(False)))
              .withColumn("_raw_width", F.size("_header")))
    data = F.slice(F.col("_lines"), F.lit(2), F.size("_lines") - 1)
    records = F.transform(data, lambda r, i: F.struct(
        (i + 1).cast("long").alias("record_no"),
        F.transform(split_fields(r, F.col("_used")), null_token).alias("fields")))
    with_records = headed.withColumn("records", F.when(
        F.size("_lines") > 1, records).otherwise(F.array().cast(
            "array<struct<record_no:bigint,fields:array<string>>>")))

    width = F.col("_raw_width")

    def shape(fields: Column) -> Column:
        padded = F.concat(fields, F.array_repeat(F.lit(None).cast("string"),
                                                 width - F.size(fields)))
        return F.when(F.col("has_index"), F.slice(padded, F.lit(2), width - 1)).otherwise(padded)

    kept = F.transform(
        F.filter(F.col("records"), lambda x: F.size(x["fields"]) <= width),
        lambda x: F.struct(x["record_no"].alias("record_no"),
                           shape(x["fields"]).alias("fields")))
    header = F.when(F.col("has_index"), F.slice(F.col("_header"), F.lit(2), width - 1)) \
              .otherwise(F.col("_header"))
    return (with_records
            .withColumn("kept", kept)
            .withColumn("header", header)
            .withColumn("width", F.size("header"))
            .drop("_used", "_lines", "_header", "_raw_width"))


def parsed_feed_files(feed_files: DataFrame, work_dir: str | None = None) -> DataFrame:
    """:func:`parse_files` computed once and written as a Parquet table.

    The parse is the costly step of every landed-file job, and its outputs
    are filtered and exploded downstream; Catalyst would otherwise inline
    the parse expressions into each pushed-down predicate and evaluate them
    several times per file. Writing the result to a new folder under the
    session's shared checkpoint folder (or ``work_dir``) cuts the lineage
    once: the parse runs once, later readers prune its columns, and the
    table survives the loss of an executor. The decoded text is not kept.

    Thousands of landed files may lie in one split of their table, so they are first dealt
    out to all tasks. Spark reads up to 4,096 rows of a Parquet file at a time, and a row
    here is a whole landed file: few are written to each, so that later readers
    hold few in memory, however many have landed.
    """
    spark = feed_files.sparkSession
    path = work_dir or fresh_work_dir(spark, "parsed-files")
    (parse_files(feed_files.repartition("file_id")).drop("text", "content")
     .write.option("maxRecordsPerFile", FILES_AT_A_TIME).parquet(path))
    return spark.read.parquet(path)


def explode_kept(parsed: DataFrame, *cols: str) -> DataFrame:
    """One row per kept record with its 1-based position ``row_no``."""
    exploded = parsed.select(*cols, F.posexplode_outer("kept").alias("pos", "rec"))
    return (exploded.where(F.col("pos").isNotNull())
            .withColumn("row_no", (F.col("pos") + 1).cast("long"))
            .drop("pos"))


def stage_feed_rows(feed_files: DataFrame) -> DataFrame:
    """One row per kept data record: file, feed, row number in file order, fields."""
    return (explode_kept(parsed_feed_files(feed_files), "file_id", "feed")
            .select("file_id", "feed", "row_no", F.col("rec.fields").alias("fields")))


def number_feed_rows(feed_files: DataFrame) -> DataFrame:
    """Gap-free ids 1..N of each file's kept records, beside their record number."""
    return (explode_kept(parsed_feed_files(feed_files), "file_id")
            .select("file_id", F.col("rec.record_no").alias("record_no"),
                    F.col("row_no").alias("id")))


def files_without_rows(feed_files: DataFrame) -> DataFrame:
    """Decodable files that carry no kept data record."""
    return (parsed_feed_files(feed_files).where(F.size("kept") == 0)
            .select("file_id", "feed", "path"))


def require_non_empty(feed_files: DataFrame, feed: str | None = None) -> None:
    """Fail, naming the files, when a decodable file of the feed has no data row."""
    files = feed_files if feed is None else feed_files.where(F.col("feed") == feed)
    empty = files_without_rows(files).select("path")
    # Only the error message is shortened: it names the first 20 paths and
    # gives the total; files_without_rows lists them all.
    shown = empty.limit(20).collect()
    if shown:
        names = ", ".join(r["path"] for r in shown)
        raise ValueError(f"{empty.count()} feed files without a data row: {names}")


def inferred_types(feed_files: DataFrame) -> DataFrame:
    """A loose reader's type for every header column of every parsed file.

    'int' when no value is NULL and all are integers; 'double' when all
    non-NULL values are numbers with '.' as the mark and some value is NULL
    or fractional (an all-NULL column too); 'bool' when all are exactly
    True or False; else 'string'. Cells are exploded and the checks run as
    a partial/final aggregate per (file, column).
    """
    parsed = parsed_feed_files(feed_files).where(F.size("kept") > 0)
    headers = parsed.select("file_id", F.posexplode("header").alias("pos", "column_name"))
    cells = (parsed.select("file_id", F.explode("kept").alias("rec"))
             .select("file_id", F.posexplode("rec.fields").alias("pos", "v")))
    v = F.col("v")
    is_int = v.rlike(r"^\s*[+-]?[0-9]+\s*$")
    is_num = v.rlike(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
    stats = (cells.groupBy("file_id", "pos")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.count("v").alias("filled"),
                  F.count(F.when(is_int, 1)).alias("ints"),
                  F.count(F.when(is_num, 1)).alias("nums"),
                  F.count(F.when(F.col("v").isin("True", "False"), 1)).alias("bools")))
    kind = (F.when((F.col("filled") == F.col("n")) & (F.col("ints") == F.col("n")), "int")
            .when(F.col("nums") == F.col("filled"), "double")
            .when(F.col("bools") == F.col("n"), "bool")
            .otherwise("string"))
    return (headers.join(stats, ["file_id", "pos"], "left")
            .select("file_id", (F.col("pos") + 1).cast("int").alias("position"),
                    "column_name", kind.alias("inferred_type")))
