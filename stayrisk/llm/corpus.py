"""Load corpus tables from a data directory and sample labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from stayrisk.operators.frames import spread
from stayrisk.operators.sampling import sample_rows
from stayrisk.session import materialize
from stayrisk.sources.tables import get_table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Deterministic 20% holdout by document id, excluded from training and used to evaluate classifiers.
IS_HELD_OUT = "coalesce(crc32(CAST(doc_id AS STRING)) % 5 = 0, false)"

MAX_LABELLED = 50_000


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(get_table_path(data_dir, name))


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if there are too few files to use all cores."""
    return spread(load(spark, data_dir, "documents"), "doc_id")


def load_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Return ``doc_id`` and the given labels-table column as ``label``, excluding the holdout set."""
    return (
        load(spark, data_dir, "labels")
        .filter(f"NOT {IS_HELD_OUT}")
        .select("doc_id", col(column).alias("label"))
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for at most ``max_labelled`` documents, sampled uniformly by id.

    Labels other than 0 and 1, conflicting labels and labels for unknown documents are ignored.
    """
    mean_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    valid_labels = mean_labels.filter("label IN (0, 1)").join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    candidates = materialize(valid_labels.selectExpr("doc_id", "int(label) AS label"))
    return materialize(sample_rows(candidates, max_labelled, key="doc_id"))
