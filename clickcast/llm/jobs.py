"""Jobs that each apply a single operator to a full corpus table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.llm import neighbours, pieces
from clickcast.llm.decontamination import with_contained_items
from clickcast.llm.documents import WORD_PATTERN
from clickcast.llm.language_model import train_language_model
from clickcast.llm.lines import remove_repeated_lines
from clickcast.llm.near_duplicates import group_near_duplicates
from clickcast.llm.pseudonyms import pseudonymise
from clickcast.llm.quality import fit_quality_model
from clickcast.llm.storage import stored
from clickcast.llm.substrings import remove_repeated_spans
from clickcast.llm.subwords import SubwordTokenizer
from clickcast.llm.tables import (
    QUALITY_FOLDS,
    is_held_out,
    read_documents,
    read_table,
    read_trusted_ids,
)
from clickcast.llm.unigrams import count_unigrams, with_unigram_scores

logger = logging.getLogger(__name__)

LANGUAGE_MODEL_FOLDS = 5
# Spark redacts the values of config keys that contain "secret".
PSEUDONYM_SECRET_CONF = "spark.clickcast.pseudonym.secret"
DEMO_SECRET = "public key for trial runs"


def deduplicate_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50 or more words seen in an earlier document and hash the remaining text."""
    docs = remove_repeated_spans(read_documents(spark, data_dir), count_as="n_removed")
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN), 0)
    return docs.withColumn("words", words).select(
        "doc_id",
        (F.size("words") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("words", " "), 256).alias("kept_sha256"),
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained on positive labels, holding out one fold."""
    docs = read_documents(spark, data_dir)
    model = fit_quality_model(docs, read_trusted_ids(spark, data_dir))
    held_out = is_held_out(QUALITY_FOLDS).alias("held_out")
    scored = docs.select("doc_id", held_out, model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_with_language_model(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under an attention model and a unigram baseline.

    Both models are trained on the corpus with one of five folds held out.
    """
    tokenizer = SubwordTokenizer(ranks_path)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS).alias("held_out")
    docs = read_documents(spark, data_dir)
    encoded = stored(
        docs.select("doc_id", held_out, tokenizer.ids("text").alias("ids"))
    )
    training = encoded.filter("NOT held_out")
    model = train_language_model(training)
    unigrams = count_unigrams(training, tokenizer)
    scored = with_unigram_scores(
        encoded.withColumn("score", model.score(F.col("ids"))), unigrams
    )
    train_tokens = F.lit(unigrams.n_tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether its text round-trips."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return pieces.with_tokens(docs, pieces.load_piece_model(model_path)).drop("text")


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test items in each document and report the one with the highest containment."""
    benchmark = read_table(spark, data_dir, "benchmark")
    docs = with_contained_items(read_documents(spark, data_dir), benchmark, "items")
    best_match = "get(filter(items, item -> item.containment = containment), 0)"
    return docs.withColumn("containment", F.array_max("items.containment")).selectExpr(
        "doc_id",
        "items IS NOT NULL AS contaminated",
        "bigint(coalesce(array_size(items), 0)) AS n_items",
        f"{best_match}.item_id AS item_id",
        "coalesce(containment, 0D) AS containment",
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    groups = group_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines across the corpus, keeping the first occurrence."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_lines(docs, count_as="n_removed")


def pseudonymise_documents(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Replace PII (personal numbers, dates and addresses) in each document with keyed pseudonyms.

    If neither ``key`` nor the session's ``PSEUDONYM_SECRET_CONF`` is set, the publicly known
    ``DEMO_SECRET`` is used. Anyone can then reverse the pseudonyms, so it is only fit for demos.
    """
    key = key or spark.conf.get(PSEUDONYM_SECRET_CONF, None)
    if key is None:
        logger.warning(
            "%s is not set, so anybody can undo these pseudonyms", PSEUDONYM_SECRET_CONF
        )
    docs = pseudonymise(
        read_documents(spark, data_dir), key or DEMO_SECRET, kinds_as="kinds"
    )
    return docs.selectExpr(
        "doc_id", "text", "bigint(size(kinds)) AS n_replaced", "kinds"
    )


def find_nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Index all embeddings and run a k-NN search for each id divisible by ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    results = neighbours.search(neighbours.build_index(vectors), queries, k)
    return results.withColumnRenamed("distance", "score")
