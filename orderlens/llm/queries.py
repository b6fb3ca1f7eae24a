"""The operators over the tables of a data folder, one function ``(spark, folder) -> DataFrame`` each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import byte_bpe, license_scan, line_dedup, packing, repeats, secrets, simhash, toxicity, vector_search, whitening
from orderlens.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.tokenize(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(digests)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many credentials of each kind it holds, where they are, and a digest of the named ones."""
    found = F.col("secrets")
    named = F.filter(found, lambda x: x["kind"].isin(*secrets.PATTERN_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter(found, lambda x: x["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return secrets.with_secrets(documents).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in secrets.PATTERN_KINDS],
        F.sha2(listed(named), 256).alias("base_sha256"), listed(found).alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest id of its group of near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth embedding, the ten others with the highest integer inner product."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", vector_search.quantised(F.col("embedding")).alias("vector"))
    return vector_search.top_k(vectors, vectors.where("vec_id % 100 = 0"), 10)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the number and digest of its byte-level BPE tokens, and the digest of what they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.decode(byte_bpe.encode(read_table(spark, folder, "documents"), ranks), ranks)
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the licence notices in its text, with labels as text."""
    found = license_scan.scan(read_table(spark, folder, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many bytes repeat passages that stand earlier, and a digest of the others."""
    found = repeats.without_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the probability that it is toxic, and whether its id is held out from training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    classifier = toxicity.learn(documents, read_table(spark, folder, "labels"))
    return toxicity.with_score(documents, classifier).select(
        "doc_id", toxicity.held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its lines stand in an earlier document, and a digest of the text without them."""
    found = line_dedup.without_common_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding and principal component: the whitened value, with the component's share of the variance."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    fitted = whitening.learn(vectors)
    return whitening.with_whitened(vectors, fitted).select(
        "vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(fitted.explained.tolist()), "at").alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))
