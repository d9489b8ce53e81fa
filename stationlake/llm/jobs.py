"""Each operator over the tables of a folder, with production settings.

Every function takes a session and the folder and returns one row per input
row, or per result, of the whole table; texts come back as counts and digests,
which are small and can be compared.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import (
    byte_bpe,
    decontamination,
    hard_negatives,
    language,
    main_text,
    merkle,
    near_duplicates,
    near_vectors,
    neighbours,
    personal_data,
    quality,
    token_counts,
    web_archive,
)
from stationlake.llm.training import held_out
from stationlake.session import scratch_path

# Tokens of a text from which on it exceeds a training window.
CONTEXT_TOKENS = 2048


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being good, by a model trained on the labelled ones."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality.train(documents, _table(spark, folder, "labels"))
    scored = quality.score_quality(documents, model)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as token ids and decoded again, with digests of both."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    decoded = byte_bpe.decode(byte_bpe.encode(documents).drop("text"))
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and of which items."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(documents, _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a training window."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(documents)
    return counted.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by a model trained on the labelled ones."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language.identify(documents, language.train(documents))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers in each document: counts by fixed pattern, and all spans with those that contexts add."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(documents)
    count = lambda rank: F.size(F.filter("fixed", lambda span: span["rank"] == rank)).cast("long")
    return found.select(
        "doc_id",
        *(count(rank).alias(f"n_{kind}") for rank, kind in enumerate(personal_data.KINDS)),
        F.sha2(personal_data.described(F.col("fixed")).cast("binary"), 256).alias("base_sha256"),
        personal_data.described(F.array_sort(F.concat("fixed", "learned"))).alias("spans"),
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Each page as an archive in the shared folder holds it: payload, digest, and what it revisits."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    captures = web_archive.archive_pages(pages, scratch_path(spark, "archives"))
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at"
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all others."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of the documents, by language, and what it says of a copy in which some texts have changed.

    In the copy, the texts of about a third of the documents are in lower case.
    """
    documents = _table(spark, folder, "documents")
    digest = lambda text: merkle.leaf_digest(*(F.col(name) for name in ("doc_id", "source", "lang", "n_chars")), text)
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = documents.select("doc_id", "lang", digest(F.col("text")).alias("leaf"), digest(F.when(changed, lowered).otherwise(F.col("text"))).alias("seen"))
    checked = merkle.verify(merkle.manifest(leaves, "lang", "doc_id"), "seen")
    return checked.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, scored on components in 256ths.

    The labels of a seventh of the rows are moved on by one, as if they were annotated wrongly.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _table(spark, folder, "embeddings").where(finite)
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = vectors.select("vec_id", label.alias("label"), scaled.alias("vector"))
    return hard_negatives.mine(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's near copies of the same label: how many there are, and the one to keep."""
    return near_vectors.near_vectors(_table(spark, folder, "embeddings"))
