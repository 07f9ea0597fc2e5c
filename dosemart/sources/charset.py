"""Character-set detection, decoding and fingerprints of landed files.

A file is UTF-16 when it starts with a UTF-16 byte-order mark, UTF-8 when
it starts with the UTF-8 mark or is valid UTF-8 throughout, and otherwise
ISO-8859-1, which maps every byte. Only UTF-16 can be undecodable: an odd
number of bytes after the mark, or a surrogate without its partner. All of
it runs as column expressions on the binary content, one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UTF8, UTF16, LATIN1 = "UTF-8", "UTF-16", "ISO-8859-1"

# Hex of the byte-order marks.
_BOM_UTF8, _BOM_LE, _BOM_BE = "EFBBBF", "FFFE", "FEFF"

# Surrogate code units, written as hex with a space after every unit.
# Little endian units read 'llhh', big endian 'hhll'.
_LE_HIGH, _LE_LOW = "..D[89AB]", "..D[C-F]"
_BE_HIGH, _BE_LOW = "D[89AB]..", "D[C-F].."


def _unpaired_surrogate(high: str, low: str) -> str:
    """A high unit not followed by a low one, or a low unit not preceded by a high one."""
    return (f"(?:^| ){high} (?!{low} )"
            f"|(?:^|(?<!{high}) ){low} ")


def _utf16_decodable(content: Column) -> Column:
    body = F.substring(content, 3, 2 ** 31 - 1)
    units = F.regexp_replace(F.hex(body), "(.{4})", "$1 ")
    little = F.hex(F.substring(content, 1, 2)) == F.lit(_BOM_LE)
    broken = F.when(little, units.rlike(_unpaired_surrogate(_LE_HIGH, _LE_LOW))) \
              .otherwise(units.rlike(_unpaired_surrogate(_BE_HIGH, _BE_LOW)))
    return (F.length(body) % 2 == 0) & ~broken


def with_encoding(files: DataFrame, content: str = "content") -> DataFrame:
    """Add ``encoding``, ``has_bom`` and ``decodable`` from the raw bytes."""
    c = F.col(content)
    head = F.hex(F.substring(c, 1, 3))
    utf16 = head.startswith(_BOM_LE) | head.startswith(_BOM_BE)
    utf8_bom = head == F.lit(_BOM_UTF8)
    valid_utf8 = F.is_valid_utf8(c.cast("string"))
    return (files
            .withColumn("encoding",
                        F.when(utf16, F.lit(UTF16))
                        .when(utf8_bom | valid_utf8, F.lit(UTF8))
                        .otherwise(F.lit(LATIN1)))
            .withColumn("has_bom", utf16 | utf8_bom)
            .withColumn("decodable", F.when(utf16, _utf16_decodable(c)).otherwise(F.lit(True))))


def decoded_text(content: Column, encoding: Column, decodable: Column) -> Column:
    """The content as text, byte-order mark removed; NULL when undecodable."""
    as_utf8 = F.regexp_replace(F.make_valid_utf8(content.cast("string")), "^\ufeff", "")
    return (F.when(~decodable, F.lit(None).cast("string"))
            .when(encoding == UTF16, F.decode(content, UTF16))
            .when(encoding == UTF8, as_utf8)
            .otherwise(F.decode(content, LATIN1)))


def fingerprint(text: Column) -> Column:
    """Lower-case hex MD5 of the text encoded as UTF-8."""
    return F.md5(text.cast("binary"))


def decode_files(files: DataFrame) -> DataFrame:
    """Decodable files with their encoding, text and fingerprint."""
    enc = with_encoding(files)
    return (enc.where("decodable")
            .withColumn("text", decoded_text(F.col("content"), F.col("encoding"),
                                             F.col("decodable")))
            .withColumn("md5", fingerprint(F.col("text"))))


def require_decodable(feed_files: DataFrame, feed: str | None = None) -> None:
    """Fail, naming the files, when a landed file of the feed cannot be decoded."""
    files = feed_files if feed is None else feed_files.where(F.col("feed") == feed)
    bad = with_encoding(files).where(~F.col("decodable")).select("path")
    # Only the error message is shortened: the first 20 paths and the total.
    shown = bad.limit(20).collect()
    if shown:
        names = ", ".join(r["path"] for r in shown)
        raise ValueError(f"{bad.count()} feed files cannot be decoded: {names}")


def detect_encoding(feed_files: DataFrame) -> DataFrame:
    """Per file: encoding, whether a byte-order mark starts it, and decodability."""
    return with_encoding(feed_files).select("file_id", "feed", "encoding", "has_bom",
                                            "decodable")


def decode_to_utf8(feed_files: DataFrame) -> DataFrame:
    """Every decodable file as text."""
    return decode_files(feed_files).select("file_id", "feed", "text")


def fingerprint_files(feed_files: DataFrame) -> DataFrame:
    """MD5 of each decodable file's text, the same whatever charset carried it."""
    return decode_files(feed_files).select("file_id", "feed", "md5")
