"""Shared corpus fixtures, including the edge cases that every operator must handle."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import create_map, lit

from stayrisk.operators.frames import create_local_df
from stayrisk.session import materialize
from tests.llm.helpers import COLLIDING_COLUMN_NAMES, SCHEMA, generate_text


@pytest.fixture(scope="session")
def large_dir(data_dir) -> str:
    """Return the path to the large dataset (10,000 documents)."""
    return str(Path(data_dir).with_name("sf0.1"))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Build synthetic documents with nulls, blank and very long texts, duplicate rows and colliding column names."""
    rng = np.random.default_rng(1)
    normal_text = generate_text(rng, 80)
    rows = [
        (1, None, "en", "a", None),
        (2, "", None, "a", 0),
        (3, " \t\n", "en", None, 3),
        (4, normal_text, "en", "a", 5),
        (4, normal_text, "en", "a", 5),
        (5, normal_text.upper(), "fr", "O'Neil \\ ${x}", -1),
        (6, generate_text(rng, 300_000), "en", "b", None),
        (7, "x" * 200_000, "en", "b", 200_000),
        (8, "\U0001f600 Straße \x00 世界", "de", "b", 13),
        (-(2**63), "word", "es", "c", 4),
        (None, normal_text, None, None, None),
    ]
    documents_df = create_local_df(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("mine"))
    )
    return materialize(
        documents_df.withColumn("a.b `c", create_map(lit(1), lit(2))).repartition(2)
    )


@pytest.fixture(scope="session")
def no_documents(spark):
    return create_local_df(spark, [], SCHEMA)
