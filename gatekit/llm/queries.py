"""Queries that run each corpus operator on a dataset directory with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatekit.llm import (
    exact_duplicates,
    html_text,
    language_model,
    licenses,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    tokenizing,
    warc,
)
from gatekit.llm.byte_bpe import ByteBpe
from gatekit.llm.documents import held_out
from gatekit.sources.scratch import scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
# One in N documents is held out from training, and one in N vectors is used as a query.
LANGUAGE_MODEL_FOLDS = 10
QUALITY_FOLDS = 5
QUERY_ID_INTERVAL = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset's ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality model on a dataset's labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(QUALITY_FOLDS))
    return quality.train_quality_model(read_table(spark, data_dir, "documents"), labels)


def load_tokenizer(folder: str | None = None) -> ByteBpe:
    """Load the production tokenizer from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    return ByteBpe.load(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model fit on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    scores = language_model.score_documents(docs, ~held_out(LANGUAGE_MODEL_FOLDS))
    metric_cols = "n_tokens", "n_known", "train_tokens", "base_score", "score"
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), *metric_cols)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document names or quotes, with the positions of key phrases."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    phrases = F.filter("matches", lambda match: match["kind"] == "phrase")
    return scanned.withColumn("phrases", phrases).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").cast("long").alias("first_word"),
        F.array_max("phrases.start").cast("long").alias("last_word"),
        _listed("phrases.label").alias("base_labels"),
        _listed("matches.label").alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampled word count for a mix 1.5 times the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, mixing.round_robin_weights(*SOURCE_WEIGHTS))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read back the record metadata, failing on corrupt records."""
    folder = scratch_folder(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    records = warc.read_archives(spark, folder, payloads=False)
    error_message = F.concat_ws(" ", "archive", "offset", "error")
    valid_records = records.where(
        F.assert_true(F.isnull("error"), error_message).isNull()
    )
    return warc.resolve_revisits(valid_records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    texts = html_text.extract_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each whose id is a multiple of 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % QUERY_ID_INTERVAL == 0)
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings), queries
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.cluster_near_duplicates(docs).drop("row_key")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    score = quality_model(spark, data_dir).score().alias("score")
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", held_out(QUALITY_FOLDS).alias("held_out"), score)
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.THRESHOLD).cast("int")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates."""
    groups = exact_duplicates.find_exact_duplicates(
        spark, f"{data_dir}/documents.parquet"
    )
    return groups.drop("locator")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return tokenizing.encode_documents(docs, load_tokenizer(), decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def _listed(labels_col: str) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels_col)), ",")
