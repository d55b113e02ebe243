"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and all but the last return
the documents table schema. Stage outputs are checkpointed as Parquet in the shared directory, so losing an
executor only recomputes work in the current stage. Every stage supports empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stayrisk.llm import mixing
from stayrisk.llm.corpus import DOCUMENT_COLUMNS, load_documents, load_training_labels
from stayrisk.llm.near_duplicates import drop_near_duplicates
from stayrisk.llm.packing import pack_documents
from stayrisk.llm.personal_data import get_surrogate_key, replace_personal_data
from stayrisk.llm.quality import fit_quality_model
from stayrisk.llm.queries import PIECE_COLUMNS
from stayrisk.session import fresh_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model trained on the labels in ``sf_dir``. Keep all if there are no labels."""
    model = fit_quality_model(
        load_documents(spark, sf_dir), load_training_labels(spark, sf_dir, "quality")
    )
    return model.classify(docs).filter("predicted = 1").select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% five-word shingle overlap, keeping each group's smallest id and all blank documents."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and update ``n_chars`` for modified documents. No rows are dropped."""
    masked_df = replace_personal_data(docs, get_surrogate_key(spark))
    n_chars = expr("IF(size(entities) > 0, bigint(length(text)), n_chars)")
    return masked_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement to half the word count, rebalancing sources, languages and topics."""
    profiled_df = mixing.with_tokens_and_topic(docs)
    return (
        mixing.fit_mixture(profiled_df)
        .draw(profiled_df)
        .filter("sampled")
        .select(*DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 1,024-token sequence."""
    return pack_documents(docs).select(*PIECE_COLUMNS, "ids")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_per_group),
    ("personal_data", hide_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    docs = load_documents(spark, sf_dir)
    staging_dir = fresh_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs
