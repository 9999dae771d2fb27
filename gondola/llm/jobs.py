"""Ready-to-run corpus jobs: ``job(spark, folder)`` over ``documents``, ``pages``, ``labels`` and ``embeddings``."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gondola.llm import (
    alignment,
    bpe,
    clustering,
    exact_dedup,
    fingerprints,
    line_dedup,
    minhash,
    packing,
    passages,
    quality,
    simhash,
    toxicity,
    warc,
)
from gondola.llm.tables import read_table, staged
from gondola.plans.storage import fresh_dir


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives that store equal payloads once, and read the archives back."""
    pages = read_table(spark, folder, "pages")
    out = fresh_dir(spark, "archives")
    warc.write_archives(pages, staged(warc.resolve_revisits(pages), "page-headers"), out)
    return warc.read_archives(spark, out)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical texts; the largest doc_id of each group stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that at least five documents share, dropped from all but one; returns counts and the kept text's digest."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least three quarters of their five-word runs; one of each group stays."""
    return minhash.near_duplicates(read_table(spark, folder, "documents"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents to token ids and decode them again; returns counts and digests of ids and decoded bytes."""
    tokeniser = bpe.ByteBpe()
    encoded = read_table(spark, folder, "documents").select("doc_id", tokeniser.encode("text").alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(tokeniser.decode("ids"), 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenise all documents and pack them into training sequences of 2048 tokens; one row per piece."""
    pieces = packing.token_pieces(read_table(spark, folder, "documents"))
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(staged(digests, "pieces"))


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with passages that stand in several places left in one of them only."""
    return passages.drop_repeated_passages(read_table(spark, folder, "documents"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint all documents, and measure likeness to an edited version and to the next document."""
    return fingerprints.compare_with_edits(read_table(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity with a model trained on a part of the labels."""
    return toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for quality with a model trained on a part of the labels."""
    return quality.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def align_tokenisers(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of two tokenisers in all documents, and rate each document's links by the whole corpus."""
    aligned = alignment.align_tokens(read_table(spark, folder, "documents"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    rated = alignment.with_pair_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose 64-bit fingerprints differ in two bits at most."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all embeddings around 16 centroids; returns each vector's cluster, and how tight the clusters are."""
    assigned, centroids = clustering.cluster_vectors(read_table(spark, folder, "embeddings"))
    assigned = staged(assigned, "assigned-vectors")
    digests = [(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row for each centroid.
    clusters = inertia.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    clusters = clusters.withColumn("inertia", inertia.agg(F.sum("cluster_inertia")).scalar())
    return assigned.join(clusters, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
