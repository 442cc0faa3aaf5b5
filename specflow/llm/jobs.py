"""Jobs of the corpus operators over a folder of Parquet tables: ``job(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specflow.llm import archives, divergence, edits, neighbours, packing, pages, pieces, quality, simhash, substrings, toxicity, vectors
from specflow.llm.tables import read, tokenizer_file
from specflow.session import scratch_path

SHINGLE_WORDS, DIFFERING_BITS = 4, 4
PASSAGE_WORDS = 50
SEQUENCE_TOKENS = 2048


def _part(parts: int):
    """Stable split of the documents: a hash of the id modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity network, fitted without the held-out fifth of the labels."""
    return toxicity.fit_toxicity(docs, labels.where(_part(5) != 0).select("doc_id", F.col("toxic").alias("label")))


def fit_quality(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The quality classifier, fitted without the held-out quarter of the labels."""
    return quality.fit_quality(docs, labels.where(_part(4) != 2).select("doc_id", F.col("quality").alias("label")))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: score, prediction, and the decision by its language's threshold."""
    docs = read(spark, folder, "documents")
    model = fit_toxicity(docs, read(spark, folder, "labels"))
    score = F.col("score")
    return (docs.select("doc_id", "lang", (_part(5) == 0).alias("held_out"), model.score(F.col("text")).alias("score"))
            .select("doc_id", "held_out", "score", (score >= 0.5).cast("int").alias("predicted"),
                    model.rejects(score, F.col("lang")).alias("rejected")))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: score from 0 to 1, and prediction at 0.7."""
    docs = read(spark, folder, "documents")
    model = fit_quality(docs, read(spark, folder, "labels"))
    return (docs.select("doc_id", (_part(4) == 2).alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read(spark, folder, "documents"), SHINGLE_WORDS, DIFFERING_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words an earlier document's passages take, and a digest of the rest."""
    left = substrings.remove_repeated_passages(read(spark, folder, "documents").select("doc_id", "text"), PASSAGE_WORDS)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_words", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences."""
    return packing.pack_documents(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, and its length in characters."""
    return pages.main_text(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all web pages to archives that hold repeated payloads once, and read them back."""
    path = scratch_path(spark, "archives")
    archives.write_archives(read(spark, folder, "pages"), path)
    return archives.resolve_revisits(archives.read_records(spark, path))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    ids = pieces.encode(read(spark, folder, "documents"), model)
    return ids.select("doc_id", F.size("ids").alias("n_ids"), "ids", pieces.decode(F.col("ids"), model).alias("decoded"))


def edited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How alike every document's fingerprint is to that of its half-replaced text and of the next document."""
    return edits.spliced_texts(read(spark, folder, "documents")).withColumns(
        {c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")})


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Number of near-duplicates of every embedding, its group, and whether it is the one to keep."""
    links = vectors.linked_vectors(read(spark, folder, "embeddings"), least=0.9)
    return links.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches by inner product of every 20th embedding among all others."""
    return neighbours.top_products(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0).withColumn("rank", F.col("rank").cast("int"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the wording of every source lies from the others of its language, and by which terms."""
    return divergence.audit_sources(read(spark, folder, "documents"))
