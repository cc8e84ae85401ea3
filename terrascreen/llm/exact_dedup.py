"""Exact duplicates through content-defined chunk recipes.

A normalised text is cut where its own characters say so, which makes equal
stretches of text give equal chunks. Each distinct chunk travels once, to check
that its fingerprint names it alone; after that a document is only its recipe,
the ordered list of chunk identifiers, and equal recipes mean equal texts. Long
documents are never grouped or joined by their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrascreen.llm.tables import stored, table

#: A chunk has at least 512 characters and ends after the next of these letters that a space follows,
#: or at 4,096 characters where none does.
CHUNK = r"(?s).{511,4094}?[dgmnt] |.{1,4096}"


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty.

    The pattern passes over the runs that are one space already, nearly all of them.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose normalised texts are equal and keep the smallest id of each group.

    Returns one row per document: ``doc_id, keep_id, group_size, kept,
    text_sha256``. Null counts as an empty text, and all empty texts are one
    group. Rows that repeat an id count towards the group and are all returned.
    Other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("text"))
    chunks = F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0))
    # Fingerprints that name two different chunks; hardly ever any.
    shared = stored(
        texts.select(F.explode(chunks).alias("chunk")).distinct()
        .groupBy(F.xxhash64("chunk").alias("print")).count().where("count > 1").select("print"), "chunk-prints")
    recipes = texts.select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"),
        F.transform(chunks, lambda c: F.xxhash64(c)).alias("recipe"))
    if shared.isEmpty():
        recipes = recipes.withColumn("told_apart", F.lit(""))
    else:  # documents that hold such a chunk are told apart by their texts' digest as well
        unsure = recipes.select("doc_id", F.explode("recipe").alias("print")).join(shared, "print", "left_semi")
        unsure = unsure.select("doc_id", F.lit(True).alias("unsure")).distinct()
        recipes = recipes.join(unsure, "doc_id", "left").withColumn(
            "told_apart", F.when(F.col("unsure"), F.col("text_sha256")).otherwise("")).drop("unsure")
    recipes = stored(recipes, "recipes")
    groups = stored(recipes.groupBy("recipe", "told_apart").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1"), "recipe-groups")
    # Only copies need their group; the join on the recipe may be split where one group is large.
    out = recipes.join(groups, ["recipe", "told_apart"], "left")
    keep = F.coalesce("keep_id", "doc_id")
    return out.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                      (F.col("doc_id") == keep).alias("kept"), "text_sha256")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all rows of ``documents``."""
    return exact_duplicates(table(spark, folder, "documents"))


DOCUMENT_DUPLICATES_SQL = r"""
WITH t AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, sha256(text) AS text_sha256
FROM t WINDOW w AS (PARTITION BY text)
"""
