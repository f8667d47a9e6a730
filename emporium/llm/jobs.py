"""Runnable jobs over the text tables: each takes a session and a folder and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import bpe, credentials, exact_dedup, language, packing, pivots, simhash, substring_dedup, toxicity, warc
from emporium.llm import line_templates as templates
from emporium.llm.common import learning_row, read_table
from emporium.session import checkpoint_dir


def packed_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document cut into pieces and packed into length-bucketed batches."""
    return packing.pack(read_table(spark, source_dir, "documents"))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays and the number of copies."""
    return exact_dedup.copy_groups(read_table(spark, source_dir, "documents"))


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    The vocabulary is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.round_trip_digests(read_table(spark, source_dir, "documents"), vocabulary)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, from insults learned on two thirds of the labelled ids."""
    docs = read_table(spark, source_dir, "documents")
    insults = learned_insults(spark, docs, source_dir)
    return toxicity.score(docs, insults).select(
        "doc_id", (~learning_row("doc_id")).alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def learned_insults(spark: SparkSession, docs: DataFrame, source_dir: str) -> dict[str, float]:
    labels = read_table(spark, source_dir, "labels").filter(learning_row("doc_id"))
    return toxicity.learn_insults(toxicity.labelled_sample(docs, labels))


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, its fingerprint and the group of near copies it belongs to."""
    return simhash.near_copy_groups(read_table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, how many words belong to passages seen earlier, and a digest of the rest."""
    found = substring_dedup.repeats(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def line_templates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that follow a template recurring across documents."""
    return templates.drop_template_lines(read_table(spark, source_dir, "documents"))


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, by a network trained on two thirds of the ids."""
    docs = read_table(spark, source_dir, "documents")
    tagger = language.train(docs.filter(learning_row("doc_id")))
    return language.predict(docs, tagger).select(
        "doc_id", (~learning_row("doc_id")).alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return pivots.top_scores(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where documents hold secrets, by fixed patterns and by the formats inferred from what these find."""
    docs = read_table(spark, source_dir, "documents")
    return credentials.span_report(credentials.find_secrets(docs, credentials.learn_formats(docs)))


def warc_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the archives of all pages hold, after being stored, normalised and read back."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"
    found = warc.round_trip(read_table(spark, source_dir, "pages"), folder)
    stored = F.col("payload").isNotNull()
    return found.select(
        "page_id", F.when(stored, F.length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to")
