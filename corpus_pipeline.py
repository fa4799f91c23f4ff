"""Cleans a corpus and turns it into token ids, stage by stage.

Each stage takes what the one before it kept, as stored Parquet, so a failed stage can be run again alone.
All but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm import byte_bpe, decontaminate, jobs, simhash, toxicity
from arenaflow.llm.common import read_documents, stored, tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    rows = docs.select(F.struct("*").alias("_row"), "text")
    scored = toxicity.score(rows, jobs.toxicity_model(spark, docs, tables_dir))
    return scored.where("predicted = 0").select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id.

    Rows are told apart by their place, so different texts that share an id, or have none, are judged apart.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("_row"), *docs.columns), "rows")
    groups = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words=3, radius=3)
    members = rows.select("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row").alias("_order")).join(
        groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
    first = members.groupBy("component_id").agg(F.min("_order").alias("_first")).select("_first._row")
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return decontaminate.remove_contaminated(docs, read_documents(spark, tables_dir, "benchmark"), window=10)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them again."""
    vocabulary = byte_bpe.read_vocabulary(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    coded = byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", same.alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the token ids of what they keep."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
