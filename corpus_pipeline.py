"""A corpus from raw documents to tokens, in stages that each write what they keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bpe, language, mixing, near_duplicates, repeated_bytes
from starloom.session import materialize

#: Texts less like every known language than this (a cosine) are in none of them.
LEAST_LIKENESS = 0.05


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no known language; name the language where it is missing."""
    found = language.detect_language(docs, language.fit_languages(docs), keep_text=True)
    kept = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LIKENESS))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate class."""
    classes = near_duplicates.near_duplicates(docs)
    return docs.join(classes.where("doc_id <> class_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and drop documents of which nothing is left."""
    cut = repeated_bytes.remove_repeats(docs).where("kept <> ''")
    return cut.withColumns({"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target shares."""
    return mixing.mix_sources(docs).select(*docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text, and return its tokens beside the text decoded from them."""
    coded = bpe.with_tokens(docs, bpe.default_ranks())
    return coded.withColumn("text", F.col("decoded").cast("string")).drop("decoded")


STAGES = [
    ("language ID", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("source mix", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
