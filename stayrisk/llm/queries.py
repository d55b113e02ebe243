"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and processes its entire input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayrisk.functions.sql import literals
from stayrisk.llm import mixing, sharding
from stayrisk.llm.corpus import (
    DOCUMENT_COLUMNS,
    IS_HELD_OUT,
    load,
    load_documents,
    load_training_labels,
)
from stayrisk.llm.embedding_duplicates import cluster_embeddings
from stayrisk.llm.fingerprints import cluster_by_fingerprint
from stayrisk.llm.near_duplicates import cluster_near_duplicates
from stayrisk.llm.packing import pack_documents
from stayrisk.llm.personal_data import get_surrogate_key, replace_personal_data
from stayrisk.llm.quality import fit_quality_model
from stayrisk.session import fresh_folder, materialize

NUM_SHARDS = 256

PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)

_SCORE_COLUMNS = ("doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampling probabilities and flags that keep half the words, rebalanced by source, language and topic."""
    enriched = mixing.with_tokens_and_topic(load_documents(spark, data_dir))
    profiles = materialize(
        enriched.select("doc_id", "source", "lang", "topic", "tokens")
    )
    return mixing.fit_mixture(profiles).draw(profiles)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    return pack_documents(load_documents(spark, data_dir)).select(*PIECE_COLUMNS)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 256 shards and read them back with their slot and shard."""
    documents = load(spark, data_dir, "documents").select(*DOCUMENT_COLUMNS)
    lookup_table = sharding.build_lookup_table(sharding.make_uniform_shards(NUM_SHARDS))
    sharded = sharding.write_shards(
        documents, lookup_table, fresh_folder(spark, "shards")
    )
    return sharded.select(*DOCUMENT_COLUMNS, "slot", "shard")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of their four-word shingles."""
    return cluster_near_duplicates(load_documents(spark, data_dir), shingle_words=4)


def spot_signature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with the same prose content, at 80% similarity of their spot signatures."""
    return cluster_by_fingerprint(load_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained on the labels that are not held out."""
    documents = load_documents(spark, data_dir)
    scored = fit_quality_model(
        documents, load_training_labels(spark, data_dir, "quality")
    ).classify(documents)
    return scored.selectExpr(*_SCORE_COLUMNS, "strength")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and cluster within its label, at a cosine similarity of at least 0.98."""
    return cluster_embeddings(load(spark, data_dir, "embeddings"))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every text with its personal data pseudonymized, along with the surrogate spans."""
    pseudonymized = replace_personal_data(
        load_documents(spark, data_dir), get_surrogate_key(spark)
    )
    return pseudonymized.selectExpr(
        "doc_id", "text", "bigint(size(entities)) AS n_entities", "entities"
    )
