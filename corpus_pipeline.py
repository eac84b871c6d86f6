"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, tables_dir) and returns the documents it leaves,
in the columns of ``documents``; the last returns the packed pieces.  ``run``
writes every stage's result to the shared work folder before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import line_dedup, mixing, packing, quality_rules, queries, simhash
from gridlens.session import stored
from gridlens.sources.tables import table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    verdicts = quality_rules.quality_rules(docs, queries.line_model(spark, docs, tables_dir), carry=True)
    return verdicts.where("kept").select("doc.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones; those with nothing left go."""
    found = line_dedup.line_dedup(docs).where("removed = 0 OR kept <> ''")
    changed = {"text": F.col("kept"), "n_chars": F.when(F.col("removed") > 0, F.length("kept")).otherwise(F.col("doc.n_chars"))}
    return found.select(*[changed.get(c, F.col(f"doc.`{c}`")).cast(t).alias(c) for c, t in docs.dtypes])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id."""
    return simhash.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in a training sequence."""
    return packing.pack(packing.token_pieces(docs, queries.tokenizer_path()))


STAGES = [
    ("quality_rules", keep_good),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a table folder."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
