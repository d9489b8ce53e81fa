"""From raw documents to token ids: the stages of a training corpus, each over all that the one before kept.

Every stage takes the session, the documents and the folder of tables, and
returns a frame; ``run`` writes each result and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import byte_bpe, decontamination, near_duplicates, personal_data, quality
from stationlake.llm.batches import stored

# Hundredths of two documents' shingles that have to be common for one of them to go.
SIMILAR = 80


def _with_text(documents: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``documents``, with the length of the changed texts."""
    return changed.withColumn("n_chars", F.char_length("text").cast("long")).select(documents.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_quality(docs, model).where("predicted = 1").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves one document of each group of near copies, that with the smallest id.

    Of rows that repeat both id and text, one stays.
    """
    groups = near_duplicates.near_duplicates(docs, similar=SIMILAR)
    gone = groups.where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of the benchmark, and drops documents that mostly consist of them."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _with_text(docs, decontamination.decontaminate(docs, items))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces identifiers of people by their kind."""
    return _with_text(docs, personal_data.mask_personal_data(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each text; a text that its ids don't give back fails the job."""
    # Written in between: a task that encodes and decodes holds two Python workers with a vocabulary each.
    ids = stored(byte_bpe.encode(docs.select("doc_id", "source", "lang", "text")), "token-ids")
    encoded = byte_bpe.decode(ids)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    checked = F.when(same, F.col("token_ids")).otherwise(F.raise_error("decoding gave another text").cast("binary"))
    return encoded.select("doc_id", "source", "lang", "n_tokens", checked.alias("token_ids"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark),
    ("personal_data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written to the shared folder."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, sf_dir), name)
    return documents
