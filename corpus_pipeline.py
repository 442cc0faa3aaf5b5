"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)``: the documents that the stage before has kept,
and the folder of input tables. Its result is written as Parquet and read again as the next
stage's documents, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specflow.llm import jobs, packing, simhash, substrings
from specflow.llm.tables import attach_by_key, free_name, named_rows, read, stored, tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose toxicity is below their language's threshold, or the common one without a language."""
    model = jobs.fit_toxicity(docs, read(spark, folder, "labels"))
    score = free_name(docs, "score")
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    return docs.withColumn(score, model.score(F.col("text"))).where(~model.rejects(F.col(score), lang)).drop(score)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality classifier predicts to be good, or all of them where
    the labels do not show it both good and poor texts."""
    model = jobs.fit_quality(docs, read(spark, folder, "labels"))
    if not model.calibrated:
        return docs
    score = free_name(docs, "score")
    return docs.withColumn(score, model.score(F.col("text"))).where(F.col(score) >= 0.7).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate group, one with its smallest id."""
    rows, row = named_rows(docs)
    groups = simhash.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), jobs.SHINGLE_WORDS, jobs.DIFFERING_BITS)
    others = stored(groups.where("doc_id <> component_id").select(F.col("doc_id").alias(row)), "near-duplicates")
    return attach_by_key(rows, others, row, F.lit(16), "left_anti").select([F.col(f"`{c}`") for c in docs.columns])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds; no document goes, though one may end empty."""
    left = substrings.remove_repeated_passages(docs, jobs.PASSAGE_WORDS)
    return left.select([F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the tokens of all documents out in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
