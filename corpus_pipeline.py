"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, folder)``, where ``docs`` has the columns of
the ``documents`` table and ``folder`` holds the other tables, and works on all
that the stage before kept. Ids may repeat or be missing: each row is judged by
its own text. ``run`` stores every stage's result and reads it
back for the next, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.llm import jobs
from billflow.llm.byte_bpe import decode, encode, read_ranks
from billflow.llm.decontaminate import contained_items
from billflow.llm.neardup import near_duplicates
from billflow.llm.quality import select_documents
from billflow.llm.secret_scan import mask_secrets
from billflow.session import run_folder


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents whose ``text_hash`` is not among the ids ``found``."""
    return docs.join(found.select(F.col("doc_id").alias("text_hash")).distinct(), "text_hash", "left_anti").drop("text_hash")


def readable(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are likely to be readable; the model learns from the labelled ones among them."""
    model = jobs.quality_model(docs, jobs.table(spark, folder, "labels"))
    return select_documents(docs, model)


def distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row, the one with the smallest id, of each group of near duplicates.

    Rows are told apart by a number of their own, so ids may repeat or be
    missing; rows without an id come last in their group. Texts without words
    are repeats only of others with the same id.
    """
    stored = f"{run_folder(spark, 'numbered_rows')}/rows"  # numbers must not change between reads
    docs.withColumn("row", F.monotonically_increasing_id()).write.parquet(stored)
    rows = spark.read.parquet(stored)
    groups = near_duplicates(rows, id_col="row").withColumnRenamed("doc_id", "row")
    repeats_id = (F.col("n_shingles") == 0) & F.col("doc_id").isNotNull()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = (rows.select("row", "doc_id").join(groups, "row")
            .groupBy(F.when(~repeats_id, F.col("component_id")), F.when(repeats_id, F.col("doc_id")))
            .agg(first.alias("first")).select("first.row"))
    return rows.join(kept, "row", "left_semi").select(docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    return _without(hashed, contained_items(hashed, jobs.table(spark, folder, "benchmark"), id_col="text_hash"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    masked = mask_secrets(docs)
    n_chars = F.when(F.col("n_secrets") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", n_chars).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, and the text that they decode to."""
    ranks = read_ranks(jobs.tokenizer_file("byte_bpe_50k.tiktoken"))
    return encode(docs, ranks).select("doc_id", F.size("ids").alias("n_tokens"), "ids",
                                      decode("ids", ranks).cast("string").alias("text"))


STAGES = [
    ("quality classifier", readable),
    ("near-duplicate removal", distinct),
    ("benchmark decontamination", uncontaminated),
    ("secret scan", without_secrets),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    out = run_folder(spark, "corpus")
    docs = jobs.table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
