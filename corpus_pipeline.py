"""Prepare a document table for language-model training, stage by stage.

``STAGES`` lists the stages in order. Each takes the session, the documents that the
stage before kept, and the folder of the stored tables. Near duplicates are told
apart by ``doc_id``; rows without one are never dropped as such.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.common import read_corpus_table, stored
from roadpulse.llm.exact import exact_groups
from roadpulse.llm.packing import pack_documents
from roadpulse.llm.queries import tokenizer_file
from roadpulse.llm.secrets import redact_documents
from roadpulse.llm.similar import similar_components
from roadpulse.llm.toxicity import held_out, toxicity_score, train_toxicity


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``dropped``."""
    gone = dropped.select(F.col("doc_id").alias("dropped_id"))
    return docs.join(gone, docs["doc_id"] == gone["dropped_id"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject; all if no label is there to learn from."""
    model = train_toxicity(docs, read_corpus_table(spark, folder, "labels").where(~held_out()))
    if not model:
        return docs
    return docs.where(toxicity_score(model, docs["text"]) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each distinct text, also where a ``doc_id`` is null or repeated."""
    # Written first, as rows that are computed again may get other numbers.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-rows")
    copies = exact_groups(rows.select("row", "doc.doc_id", "doc.text"), row="row").where("not kept")
    return rows.join(copies.select("row"), "row", "left_anti").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones."""
    return _without(docs, similar_components(docs).where("doc_id != component_id"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials blanked out."""
    return redact_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as pieces of training sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file(), size=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the stored documents through all stages; each result is written and read again."""
    docs = read_corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
