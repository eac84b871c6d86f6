"""The corpus operators over a folder of tables: ``query(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import (collocations, language, line_dedup, merkle, mixing, packing, pii, quality_model, quality_rules, simhash, sketch,
                          tokens, url_filter)
from gridlens.session import stored
from gridlens.sources.tables import table


TOKENIZER = "word_bpe_49k.json"  # in the folder that TOKENIZER_DIR names
TOKEN_LIMIT = 2048


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near-duplicates."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's rule counts and whether the quality rules keep it."""
    docs = table(spark, tables_dir, "documents")
    return quality_rules.quality_rules(docs, line_model(spark, docs, tables_dir)).drop("content_share")


def line_model(spark: SparkSession, docs: DataFrame, tables_dir: str):
    """The line model fitted on the labelled documents among ``docs``; the labels chosen are few enough to broadcast."""
    labels = table(spark, tables_dir, "labels").where("quality IS NOT NULL").select("doc_id", "quality")
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(quality_rules.TRAIN_DOCS)
    return quality_rules.train_line_model(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def mix_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mixing.mix(table(spark, tables_dir, "documents")).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the passages that an earlier one has, and how many lines went."""
    return line_dedup.line_dedup(table(spark, tables_dir, "documents")).select(
        "doc.doc_id", F.col("removed").alias("removed_lines"), F.col("kept").alias("text"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's bytes and tokens, and whether it is longer than ``TOKEN_LIMIT`` tokens."""
    counted = tokens.token_prefixes(table(spark, tables_dir, "documents"), tokenizer_path())
    return counted.select("doc_id", "n_bytes", tokens.prefix_tokens().alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every tokenised document with its place in a training sequence."""
    return packing.pack(packing.token_pieces(table(spark, tables_dir, "documents"), tokenizer_path()))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds e-mail and network addresses, card and phone numbers."""
    return pii.find_pii(table(spark, tables_dir, "documents"), pii.train_pii_model())


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score; a third of the labels is held out, by a checksum of doc_id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    stats = stored(quality_model.document_statistics(table(spark, tables_dir, "documents")), "statistics")
    labels = table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "quality")
    scores = quality_model.quality_scores(stats, quality_model.train(stats.join(labels, "doc_id")))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each web page; the text model is counted over all documents."""
    model = language.train_text_model(table(spark, tables_dir, "documents"))
    return language.identify_languages(table(spark, tables_dir, "pages"), model)


def version_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, with their likeness."""
    return sketch.fingerprint_versions(table(spark, tables_dir, "documents"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's digests in the manifest, and whether its proof still leads to the root.

    To show what a proof is good for, a third of the documents (by a checksum of
    doc_id) are checked with A-Z in lower case, as if someone had changed them.
    """
    docs = table(spark, tables_dir, "documents")
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    small = merkle.leaf(*values, F.translate("text", string.ascii_uppercase, string.ascii_lowercase))
    leaves = docs.select("doc_id", "lang", merkle.leaf(*values, F.col("text")).alias("leaf"), F.when(changed, small).alias("changed"))
    proved = merkle.manifest(leaves, "lang", "doc_id", F.col("leaf"))
    return proved.select("row.doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings().cast("binary"), 256).alias("proof_sha256"),
                         merkle.folded(F.coalesce("row.changed", "leaf")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which filter rule decides on each web page's URL, and whether the page is blocked."""
    rules = spark.createDataFrame(url_filter.RULES, "verdict string, host string, path string")
    return url_filter.judge(table(spark, tables_dir, "pages"), rules)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together most tightly."""
    return collocations.collocations(table(spark, tables_dir, "documents"))
