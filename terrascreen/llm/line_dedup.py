"""Lines that repeat across documents, removed from all documents but the first.

Lines are exploded, hashed by their normalised form and counted by distinct
documents. Only hashes and positions are exchanged; each text travels once, to
be reassembled without its dropped lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrascreen.llm.tables import stored, table

_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def repeated_lines(docs: DataFrame, min_docs: int = 2, min_chars: int = 10,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except from the smallest id that holds them.

    A line's key is the line without ASCII white space at its ends and with A-Z
    in lower case; keys under ``min_chars`` characters stay everywhere. Returns
    one row per document: ``doc_id, text`` (the lines that stay, in order),
    ``n_lines`` before dropping and ``n_dropped``. A null or empty text is one
    empty line. Rows that repeat an id with different texts count as one
    document and each keep their own lines. Other columns are ignored.
    """
    text = F.coalesce(text_col, F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("version"), text.alias("text"))
    line = F.btrim("line", F.lit(_SPACE))
    # lower() agrees with the rule on ASCII text and is far faster than translate().
    key = F.when(F.length(line) == F.octet_length(line), F.lower(line)).otherwise(F.translate(line, _UPPER, _LOWER))
    lines = stored(texts.select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
                   .select("doc_id", "version", "pos", key.alias("key")).where(F.length("key") >= min_chars)
                   .select("doc_id", "version", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")), "lines")
    common = stored(
        lines.select("h1", "h2", "doc_id").distinct().groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.min("doc_id").alias("first_id"))
        .where(F.col("n_docs") >= min_docs).select("h1", "h2", "first_id"), "common-lines")
    # A line is common in many rows at once, so this join's hot keys are left for adaptive execution to split.
    dropped = lines.join(common, ["h1", "h2"]).where(F.col("doc_id") != F.col("first_id"))
    dropped = dropped.groupBy("doc_id", "version").agg(F.collect_set("pos").alias("dropped"))
    split = texts.join(dropped, ["doc_id", "version"], "left").select(
        "doc_id", "dropped", F.split("text", "\n").alias("lines"))
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("dropped", F.array().cast("array<int>")))
    return split.select(
        "doc_id", F.array_join(F.transform(places, lambda i: F.get("lines", i)), "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lines among all ``documents``, with a digest of what stays."""
    out = repeated_lines(table(spark, folder, "documents"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


DOCUMENT_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
  FROM documents
), keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines
), counted AS (
  SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM counted GROUP BY doc_id
"""
