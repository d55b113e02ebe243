"""Tests for reading CSV exports and publishing outputs."""

import csv
import gzip
import shutil
from types import SimpleNamespace

import pytest
from stayrisk.plans import inputs
from stayrisk.session import get_shared_dir
from stayrisk.sources import outputs
from tests.helpers import column

# Synthetic test data, including the malformed lines.
LONG_EXPORT = (
    '\ufeff"hotel", is_canceled ,adr,agent,remarks,arrival_date_month\r\n'
    '"Spa, ""Le Lac""",1, 80.5 ,12.0,"a,b",July \r\n'
    "\r\n"
    "City,2,1d,NULL,,Juli\r\n"
    "City,0\r\n"
    'NA,0.0,1e2," 7","",\r\n'
)
SHORT_EXPORT = (
    "booking_status,Booking_ID,arrival_month,lead_time\n"
    + "Canceled ,R1,13,Infinity\n" * 2
    + ",,,,"
)


def test_rerun_overwrites_output_only_on_success(spark, tmp_path):
    output_path = str(tmp_path / "table")
    outputs.publish_table(spark.range(5), output_path)
    outputs.publish_table(spark.range(3), output_path)
    with pytest.raises(RuntimeError), outputs.new_version(
        spark, output_path
    ) as version_dir:
        spark.range(9).write.parquet(version_dir)
        raise RuntimeError("stopped midway")
    assert outputs.read_table(spark, output_path).count() == 3
    outputs.publish_table(spark.range(4), output_path)
    assert outputs.read_table(spark, output_path).count() == 4


def test_reports_round_trip_through_csv(spark, tmp_path):
    records = [(' a, "b"\nc ', 0.1 + 0.2), ("", None), (None, 1e-300)]
    df = spark.createDataFrame(records, "name string, score double").coalesce(1)
    assert outputs.publish_report(df, str(tmp_path)).collect() == records


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
