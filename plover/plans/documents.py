"""Text jobs over the ``documents`` table: word counts, grep for lines and
fragments, wc-style totals, content fingerprints, and the standard word
mapper."""

from __future__ import annotations

import re
import string


import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions import scalar as fx
from plover.functions import text as tx
from plover.operators import user
from plover.session import read_table


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word over all documents (words kept exactly).

    Words are exploded in the scan stage and counted with a partial
    aggregate, so even the most common word sends one partial count per
    task."""
    docs = _documents(spark, data_dir)
    return (
        docs.select(F.explode(tx.words(F.col("text"))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


WORDS_SQL = r"list_filter(regexp_split_to_array(text, '[ \t\n\r\x0B\f]+'), lambda w: w <> '')"

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS occurrences FROM (SELECT unnest({WORDS_SQL}) AS word FROM documents WHERE text IS NOT NULL)
GROUP BY 1
"""


def document_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, line_no, line)`` for every line of every document."""
    return docs.select("doc_id", F.posexplode(tx.lines(F.col("text"))).alias("_pos", "line")).select(
        "doc_id", (F.col("_pos") + 1).alias("line_no"), "line"
    )


DEFAULT_GREP = r"licen[cs]e"
DEFAULT_FRAGMENT = r"[0-9]+(\.[0-9]+)?"


def grep_lines(
    spark: SparkSession, data_dir: str, pattern: str = DEFAULT_GREP, ignore_case: bool = True
) -> DataFrame:
    """Lines of documents matching a regular expression (``^`` and ``$`` at
    the line's ends; optionally ignoring case)."""
    rows = document_lines(_documents(spark, data_dir))
    return rows.filter(F.col("line").rlike(tx.line_regex(pattern, ignore_case)))


LINES_SQL = """
WITH p AS (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text IS NOT NULL),
q AS (SELECT doc_id, CASE WHEN parts[-1] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS parts FROM p),
l AS (SELECT doc_id, CAST(generate_subscripts(parts, 1) AS INTEGER) AS line_no, unnest(parts) AS line FROM q)
"""

GREP_LINES_SQL = LINES_SQL + r"SELECT doc_id, line_no, line FROM l WHERE regexp_matches(line, '(?i)licen[cs]e')"


def grep_matches(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_FRAGMENT) -> DataFrame:
    """Every fragment matching a regular expression, left to right without
    overlap, one row per match numbered within its line."""
    rows = document_lines(_documents(spark, data_dir))
    found = F.regexp_extract_all(F.col("line"), F.lit(tx.line_regex(pattern)), 0)
    return rows.select("doc_id", "line_no", F.posexplode(found).alias("_i", "fragment")).select(
        "doc_id", "line_no", (F.col("_i") + 1).alias("match_no"), "fragment"
    )


GREP_MATCHES_SQL = LINES_SQL + r"""
, m AS (SELECT doc_id, line_no, regexp_extract_all(line, '[0-9]+(\.[0-9]+)?') AS f FROM l)
SELECT doc_id, line_no, CAST(generate_subscripts(f, 1) AS INTEGER) AS match_no, unnest(f) AS fragment FROM m
"""


def text_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, line feeds, words and UTF-8 bytes per source (``wc``)."""
    docs = _documents(spark, data_dir)
    text = F.col("text")
    return docs.groupBy("source").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum(tx.line_feeds(text)).cast("bigint").alias("lines"),
        F.sum(tx.word_count(text)).cast("bigint").alias("words"),
        F.sum(F.coalesce(F.octet_length(text), F.lit(0))).cast("bigint").alias("bytes"),
    )


TEXT_COUNTS_SQL = rf"""
SELECT source, count(*) AS documents,
  CAST(coalesce(sum(length(text) - length(replace(text, chr(10), ''))), 0) AS BIGINT) AS lines,
  CAST(coalesce(sum(len({WORDS_SQL})), 0) AS BIGINT) AS words,
  CAST(coalesce(sum(octet_length(encode(text))), 0) AS BIGINT) AS bytes
FROM documents GROUP BY 1
"""


def content_buckets(spark: SparkSession, data_dir: str, n: int = 64) -> DataFrame:
    """SHA-256 fingerprint of each document's text and its bucket among n
    (first 15 hex digits modulo n): identical texts land together."""
    docs = _documents(spark, data_dir)
    fp = fx.sha256_hex("text")
    return docs.select("doc_id", fp.alias("fingerprint")).withColumn(
        "bucket", fx.hex_prefix_bucket("fingerprint", n)
    )


CONTENT_BUCKETS_SQL = """
SELECT doc_id, sha256(text) AS fingerprint,
  CAST(('0x' || substr(sha256(text), 1, 15)) AS BIGINT) % 64 AS bucket
FROM documents
"""

_WS = re.compile(r"[ \t\n\r\x0b\x0c]+")


def emit_words(pdf: pd.DataFrame) -> pd.DataFrame:
    """Standard mapper: each word of a document with its 1-based position."""
    ids, pos, out = [], [], []
    for doc_id, text in zip(pdf["doc_id"], pdf["text"]):
        if text is None or (isinstance(text, float) and pd.isna(text)):
            continue
        ws = [w for w in _WS.split(text) if w]
        ids.extend([doc_id] * len(ws))
        pos.extend(range(1, len(ws) + 1))
        out.extend(ws)
    return pd.DataFrame({"doc_id": pd.Series(ids, dtype="int64"), "position": pd.Series(pos, dtype="int32"),
                         "word": pd.Series(out, dtype="object")})


def user_flat_map_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the standard user mapper that emits every word of a document."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    return user.flat_map_records(docs, emit_words, "doc_id bigint, position int, word string")


USER_FLAT_MAP_WORDS_SQL = f"""
SELECT doc_id, CAST(generate_subscripts(w, 1) AS INTEGER) AS position, unnest(w) AS word
FROM (SELECT doc_id, {WORDS_SQL} AS w FROM documents WHERE text IS NOT NULL)
"""


def words_of(text: str | None) -> list[tuple[int, str]]:
    """Each word of a text with its position from 1."""
    return list(enumerate(re.findall(r"[^\x20\x09-\x0D]+", text or ""), 1))


def user_sql_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard word mapper called from SQL as a table function, for users who write SQL only."""
    user.register_mapper(spark, "words_of", words_of, "position int, word string")
    docs = _documents(spark, data_dir).select("doc_id", "text")
    return spark.sql("SELECT d.doc_id, w.position, w.word FROM {docs} d, LATERAL words_of(d.text) w", docs=docs)


def document_character_map(
    spark: SparkSession,
    data_dir: str,
    source: str = string.ascii_lowercase,
    target: str = string.ascii_uppercase,
) -> DataFrame:
    """Every document with each character of ``source`` replaced by the one
    at the same place in ``target``, all at once; by default a-z become A-Z."""
    if len(source) != len(target) or len(set(source)) < len(source):
        raise ValueError("source and target must be equally long, and no character may occur twice in source")
    if "\0" in target:
        raise ValueError("no character can be mapped to NUL")
    return _documents(spark, data_dir).select("doc_id", F.translate("text", source, target).alias("mapped"))


DOCUMENT_CHARACTER_MAP_SQL = f"""
SELECT doc_id, translate(text, '{string.ascii_lowercase}', '{string.ascii_uppercase}') AS mapped FROM documents
"""
