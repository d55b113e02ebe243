"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stayrisk.plans import inputs
from stayrisk.session import build_session, materialize
from stayrisk.sources.tables import SCHEMAS

pytest.register_assert_rewrite("tests.helpers")

# Synthetic values that expose quoting, trimming and arithmetic bugs.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "\u00a0Direct\t",
    "O'Neil \\ ${x} {y}",
    "Unknown",
    "Other",
    "unKNOWN",
    "\U0001f3e8",
    "\uff5e",
]
EDGE_CASE_DOUBLES = [float("nan"), float("inf"), float("-inf"), -0.0, 1e7]
EDGE_CASE_INTS = [-3, 0, 31, 2_000]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to the smallest dataset (2,000 bookings)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_dir) -> str:
    """Return the path to the medium dataset (20,000 bookings)."""
    return str(Path(data_dir).with_name("sf0.01"))


@pytest.fixture(scope="session")
def export_folder(data_dir, tmp_path_factory) -> str:
    """Write the ``export_lines`` table as CSV files and return their directory."""
    output_dir = tmp_path_factory.mktemp("exports")
    lines_pdf = (
        pq.read_table(f"{data_dir}/export_lines.parquet").sort_by("line_no").to_pandas()
    )
    for file_name, file_lines in lines_pdf.groupby("file_name"):
        (output_dir / file_name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / file_name).write_text(
            "".join(f"{line}\n" for line in file_lines.line_text), encoding="utf-8"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def rough_dir(data_dir, tmp_path_factory) -> str:
    """Copy the dataset, injecting nulls and edge cases and making a third of the rows identical except for the key."""
    output_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    key_column_counts = {"bookings": 1, "reservations": 1, "intake_forms": 3}
    for name in SCHEMAS:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        if name in key_column_counts:
            table = _inject_edge_cases(
                table, table.column_names[key_column_counts[name] :], rng
            )
        if name == "intake_forms":
            _, first_indices, inverse_indices = np.unique(
                table["form_id"].to_numpy(), return_index=True, return_inverse=True
            )
            table = table.take(first_indices[inverse_indices])
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=500)
    return str(output_dir)


def _inject_edge_cases(
    table: pa.Table, columns: list[str], rng: np.random.Generator
) -> pa.Table:
    edge_cases_by_type = {
        pa.string(): EDGE_CASE_STRINGS,
        pa.float64(): EDGE_CASE_DOUBLES,
    }
    for name in columns:
        dtype = table[name].type
        values = table[name].to_pylist()
        choices = [
            None,
            *rng.choice(
                edge_cases_by_type.get(dtype, EDGE_CASE_INTS), 3, replace=False
            ).tolist(),
        ]
        for index in np.flatnonzero(rng.random(len(values)) < 0.04):
            values[index] = choices[rng.integers(len(choices))]
        values[::3] = [table[name][3].as_py()] * len(values[::3])
        table = table.set_column(
            table.schema.get_field_index(name), name, pa.array(values, dtype)
        )
    return table


@pytest.fixture(scope="session")
def history(spark, data_dir):
    return materialize(inputs.load_history(spark, data_dir))


@pytest.fixture(scope="session")
def forms(spark, data_dir):
    return materialize(inputs.load_forms(spark, data_dir))
