"""Runnable jobs: each applies one operator to a stored table, whole.

Every job takes ``(spark, folder)``, where ``folder`` holds one Parquet dataset
per table. Jobs on tokenizers read their vocabulary files from the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.llm.byte_bpe import decode, encode, read_ranks
from billflow.llm.decontaminate import contained_items
from billflow.llm.divergence import source_divergence
from billflow.llm.language_id import fit_languages, identify_language
from billflow.llm.neardup import near_duplicates
from billflow.llm.neighbours import nearest_neighbours
from billflow.llm.quality import QualityModel, fit_quality, grade_documents
from billflow.llm.secret_scan import find_secrets, spans_text
from billflow.llm.substrings import remove_repeats
from billflow.llm.token_counts import count_tokens
from billflow.llm.token_files import read_token_files, write_token_files
from billflow.llm.toxicity import fit_toxicity, score_toxicity
from billflow.llm.whitening import fit_whitening, whiten
from billflow.session import run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, with the share of the item's shingles found."""
    return contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents on 3-word shingles with a similarity of 0.85 or more."""
    return near_duplicates(table(spark, folder, "documents"), length=3, percent=85)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to earlier documents, and a digest of what it keeps."""
    kept = remove_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and sentencepiece tokens of each document, and whether it exceeds 4,096 tokens."""
    return count_tokens(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token ids, read them back, and digest each document's ids."""
    files = run_folder(spark, "token_files")
    write_token_files(table(spark, folder, "documents"), files, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document by ranked merges of its bytes, decode it again, and digest both."""
    ranks = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return encode(table(spark, folder, "documents"), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode("ids", ranks), 256).alias("decoded_sha256"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts and a digest of the three basic kinds, and all spans."""
    basic = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    counts = [F.size(F.filter(F.col("spans")["kind"], lambda k: k.isin(kind))).cast("long").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    return find_secrets(table(spark, folder, "documents")).select(
        "doc_id", *counts, F.sha2(spans_text(basic).cast("binary"), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, searched among all embeddings."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Grades from labels: 0 for unreadable texts, 1 for readable but toxic ones, 2 for good ones."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return fit_quality(documents, labels.select("doc_id", grade.alias("grade")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's expected grade, and whether it is likely to be readable."""
    documents = table(spark, folder, "documents")
    graded = grade_documents(documents, quality_model(documents, table(spark, folder, "labels")))
    return graded.withColumn("kept", F.col("tail") >= 0.5)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, by a model that never saw a third of the labels."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_toxicity(documents, table(spark, folder, "labels").where(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's 16 components of most variance, without correlation, and how far it lies from the mean."""
    vectors = table(spark, folder, "embeddings")
    model = fit_whitening(vectors, components=16)
    explained = F.lit(model.explained).cast("array<double>")
    return whiten(vectors, model).select(
        "vec_id", F.posexplode("whitened").alias("place", "whitened"), "deviation").select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the terms of each source are from those of others in its language, and its 200 most telling terms."""
    return source_divergence(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by a model that never saw a fifth of the documents."""
    documents = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    return identify_language(documents, fit_languages(documents.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
