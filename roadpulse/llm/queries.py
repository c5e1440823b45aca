"""The corpus operators over the stored tables of a folder.

Each function takes a session and the folder and returns one row per document, page,
piece or neighbour, with digests in place of long texts and id lists.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.bpe import decode_documents, encode_documents
from roadpulse.llm.centroids import centroid_digests, cluster_vectors
from roadpulse.llm.common import read_corpus_table, stored
from roadpulse.llm.divergence import source_divergence
from roadpulse.llm.exact import exact_groups
from roadpulse.llm.neighbours import nearest_neighbours
from roadpulse.llm.packing import pack_documents
from roadpulse.llm.passages import remove_repeats
from roadpulse.llm.secrets import scan_documents
from roadpulse.llm.similar import similar_components
from roadpulse.llm.toxicity import held_out, toxicity_score, train_toxicity
from roadpulse.llm.warc import read_archives, sha1_base32, write_archives
from roadpulse.sources.workspace import new_work_folder


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts per kind and the places of all."""
    found = scan_documents(read_corpus_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    spans = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(spans, 256).alias("base_sha256"),
        spans.alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut and packed into training sequences of 1024 tokens."""
    pieces = pack_documents(read_corpus_table(spark, folder, "documents"), tokenizer_file(), size=1024)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical text, and which document of each stays."""
    return exact_groups(read_corpus_table(spark, folder, "documents")).drop("row")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones outside the held-out fifth."""
    docs = read_corpus_table(spark, folder, "documents")
    model = train_toxicity(docs, read_corpus_table(spark, folder, "labels").where(~held_out()))
    return docs.select(
        "doc_id", held_out().alias("held_out"), toxicity_score(model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    encoded = encode_documents(read_corpus_table(spark, folder, "documents"), tokenizer_file())
    return decode_documents(encoded, tokenizer_file()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back, repeated payloads as revisits."""
    path = new_work_folder(spark, "archives")
    write_archives(read_corpus_table(spark, folder, "pages"), path)
    records = read_archives(spark, path).select(
        F.col("record_id").try_cast("long").alias("page_id"),
        F.col("type").alias("record_type"),
        F.col("refers_to").try_cast("long").alias("refers_to"),
        F.octet_length("payload").cast("long").alias("bytes"),
        F.when(F.col("type") == "response", sha1_base32(F.col("payload"))).otherwise(F.col("digest")).alias("digest"),
    )
    records = stored(records, "archive-index")
    # A revisit has the payload of the response it refers to.
    full = records.where("record_type = 'response'").groupBy("digest").agg(F.max("bytes").alias("payload_bytes"))
    return records.join(full, "digest").select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to"
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by cosine."""
    return nearest_neighbours(read_corpus_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors in sixteen clusters, with their distances to the centroids."""
    assigned, centroids = cluster_vectors(read_corpus_table(spark, folder, "embeddings"), clusters=16, rounds=3)
    assigned = stored(assigned, "vector-clusters")
    by_cluster = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row per cluster.
    by_cluster = by_cluster.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    return assigned.join(F.broadcast(by_cluster), "cluster").select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        centroid_digests(centroids)[F.col("cluster")].alias("centroid_sha256"),
    )


def word_use(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which ones."""
    return source_divergence(read_corpus_table(spark, folder, "documents"), least_docs=3, top=200)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share three quarters of their five-word shingles."""
    return similar_components(read_corpus_table(spark, folder, "documents"), similarity=0.75, words=5)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier one holds."""
    spans = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeats(read_corpus_table(spark, folder, "documents"), length=50).select(
        "doc_id",
        "n_bytes",
        spans.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
