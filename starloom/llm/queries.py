"""Queries over whole tables, each returning what one operator of this package finds."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bpe, language, licences, mixing, near_duplicates, neighbours, repeated_bytes
from starloom.llm import similar_fingerprints as fingerprints
from starloom.llm import top_scores, toxicity
from starloom.llm import vector_codes as codes
from starloom.llm.tiles import usable_vectors
from starloom.session import materialize


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out() -> Column:
    """Whether a document is kept from learning: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def highest_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors of highest whole-number inner product for every twentieth vector."""
    vectors = usable_vectors(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    whole = vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 64).cast("double")))
    return top_scores.top_scores(whole.where("id % 20 = 0"), whole, 20)


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences stated in each document, and the licence sentences found."""
    return licences.scan_licences(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, and digests of its ids and of the text decoded from them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.with_tokens(docs, bpe.default_ranks(), digests=True)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents sampled so that sources, languages and topics meet their target shares."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents")).drop("text")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from labels outside the held-out quarter."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, _table(spark, tables_dir, "labels").where(~held_out()))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from texts outside the held-out quarter."""
    docs = _table(spark, tables_dir, "documents")
    profiles = language.fit_languages(docs.where(~held_out()))
    found = language.detect_language(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors of largest cosine for every fiftieth vector."""
    vectors = usable_vectors(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return neighbours.nearest(vectors.where("id % 50 = 0"), vectors, 5)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of each document."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def repeated_byte_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier documents."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_bytes.remove_repeats(docs, digests=True)


def fingerprint_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document, and the component of near-equal fingerprints it is in."""
    found = fingerprints.similar_fingerprints(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector as four codebook entries, with its error, that of its label, and a digest of the codebooks."""
    vectors = codes.whole_vectors(usable_vectors(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", "label"), 1024)
    books = codes.fit_codebooks(vectors)
    coded = materialize(codes.encode_vectors(vectors, books), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("known")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    found = coded.join(totals, F.col("label").eqNullSafe(F.col("known")))
    return found.select(F.col("id").alias("vec_id"), code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
