"""Labelled texts for fitting classifiers: all of them, or a bounded, repeatable sample."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specflow.llm.tables import attach_by_key


def _texts(docs: DataFrame) -> DataFrame:
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    return docs.select("doc_id", lang.alias("lang"), F.coalesce("text", F.lit("")).alias("text"))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of all documents with ``labels(doc_id, label)`` 0 or 1; null texts count as empty.

    Columns: doc_id, lang (null where ``docs`` has none), text, label.
    """
    known = labels.where("label IN (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    return attach_by_key(_texts(docs), known, "doc_id", F.lit(16), "inner")


def least_hashed(rows: DataFrame, per_label: int) -> DataFrame:
    """At most ``per_label`` rows of each label, those with the smallest hashes of ``doc_id``."""
    return reduce(DataFrame.union, (rows.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for k in (0, 1)))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Texts of at most ``per_label`` documents of each label (0 and 1).

    ``labels(doc_id, label)`` rows with a null or another label are left out, null texts
    count as empty. The ids with the smallest hashes are taken, so the sample does not
    depend on row order; as their number is bounded they are broadcast to the texts, which
    are read once and not shuffled. Columns: doc_id, lang (null where ``docs`` has none),
    text, label.
    """
    chosen = least_hashed(labels.select("doc_id", F.col("label").cast("int").alias("label")), per_label)
    return _texts(docs).join(F.broadcast(chosen), "doc_id")
