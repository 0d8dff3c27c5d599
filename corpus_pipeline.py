"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as a table with the columns of
``documents``; the last returns the pieces of the training sequences. Stages decide on rows,
not on ids, so rows that share a ``doc_id`` or have none are treated like all others. All
columns are carried along, whatever their names, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.llm.decontaminate import find_leaks
from crmlake.llm.langid import UNKNOWN, held_out, language, learn_languages, least_score
from crmlake.llm.minhash import link_similar
from crmlake.llm.packing import default_tokenizer, pack_documents
from crmlake.llm.storage import find_library, table
from crmlake.llm.substrings import remove_repeats
from crmlake.session import stored

#: Number of each row within a stage, and the result of an operator.
ROW, RESULT = "__row", "__result"
#: Shorter benchmark items are common phrases, which say nothing about a leak.
ITEM_WORDS = 8


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row: its ``doc_id`` or, if that is missing or not the only one, a higher number.

    Only rows of the second kind are stored, so that their numbers stay the same.
    """
    ids = docs.groupBy("doc_id").agg(F.count("*").alias("n"))
    ids = stored(ids.where("doc_id is null or n > 1").select(F.col("doc_id").alias(RESULT)), "repeated-ids")
    same = F.col("doc_id").eqNullSafe(F.col(RESULT))
    top = docs.agg(F.max("doc_id").cast("long")).first()[0] or 0
    others = docs.join(ids, same).drop(RESULT).withColumn(ROW, F.monotonically_increasing_id() + top + 1)
    return docs.join(ids, same, "left_anti").withColumn(ROW, F.col("doc_id").cast("long")).union(stored(others, "numbered-rows"))


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones have.

    A network learns the languages from three of four documents. A text goes if the network
    is clearly less sure of it, by a tenth, than of all but one in a thousand of the other
    labelled ones. Null texts and those without a letter go as well. Without labels, only
    these do.
    """
    find_library(spark)
    held = held_out(F.coalesce("doc_id", F.lit(0)), 4)
    net = learn_languages(docs.where(~held))
    if net is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    least = 0.9 * least_score(net, docs.where(held))
    found = docs.withColumn(RESULT, language(net, F.col("text")))
    return found.where((F.col(RESULT)["lang"] != UNKNOWN) & (F.col(RESULT)["score"] >= least)).drop(RESULT)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id.

    Rows that share an id or have none come last. Texts without words are no copies of each
    other.
    """
    find_library(spark)
    rows = numbered(docs)
    groups = link_similar(rows.select(F.col(ROW).alias("doc_id"), "text"))
    others = groups.where("doc_id != component_id").select(F.col("doc_id").alias(ROW))
    return rows.join(others, ROW, "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document has; a document that loses all its text goes."""
    find_library(spark)
    cut = remove_repeats(docs, length=50, into=RESULT, as_text=True)
    lost = F.col(RESULT)["removed"] > 0
    cut = cut.withColumn("text", F.when(lost, F.col(RESULT)["kept"]).otherwise(F.col("text"))).where(~lost | (F.col("text") != ""))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(lost, length).otherwise(F.col("n_chars")))
    return cut.select(*docs.columns)


def drop_leaked_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark of ``ITEM_WORDS`` words or more."""
    rows = numbered(docs)
    items = table(spark, sf_dir, "benchmark").where(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) >= ITEM_WORDS)
    leaks = find_leaks(rows.select(F.col(ROW).alias("doc_id"), "text"), items)
    # Once stored, their size is known, and the texts need no shuffle to drop a few of them.
    leaks = stored(leaks.select(F.col("doc_id").alias(ROW)).distinct(), "leaked-rows")
    return rows.join(leaks, ROW, "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the remaining texts into sequences of 4096 token ids."""
    find_library(spark)
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", keep_languages),
    ("near duplicates", keep_first_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark", drop_leaked_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
