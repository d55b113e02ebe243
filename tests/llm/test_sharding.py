"""Tests that the shard lookup table is balanced and stable, and that shard assignment requires no shuffle."""

from collections import Counter

import pytest

from stayrisk.llm import queries, sharding
from stayrisk.llm.corpus import DOCUMENT_COLUMNS, load
from stayrisk.llm.sharding import build_lookup_table, make_uniform_shards
from tests.llm.helpers import get_physical_plan


def owners(lookup_table):
    return [lookup_table.names[shard_index] for shard_index in lookup_table.owners]


def test_assigns_first_free_preferred_slot_round_robin(monkeypatch):
    preferences = {
        "a": [3, 0, 4, 1, 5, 2, 6],
        "b": [0, 2, 4, 6, 1, 3, 5],
        "c": [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        sharding, "_preferences", lambda name, slots: iter(preferences[name])
    )
    assert "".join(owners(build_lookup_table(dict.fromkeys("cab", 1), 7))) == "babacca"


def test_slot_counts_are_proportional_to_weights():
    assert set(
        Counter(build_lookup_table(make_uniform_shards(256)).owners).values()
    ) == {256, 257}
    assert Counter(owners(build_lookup_table({"a": 1, "b": 3}, 401))) == {
        "a": 101,
        "b": 300,
    }


def test_adding_a_shard_remaps_few_slots_between_existing_shards():
    before, after = (
        owners(build_lookup_table(make_uniform_shards(num_shards)))
        for num_shards in (50, 51)
    )
    assert sum(
        old != new != "shard-00050" for old, new in zip(before, after)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    ("weights", "slots"),
    [({}, 7), ({"a": 0}, 7), ({"a": 1}, 9), (make_uniform_shards(8), 7)],
)
def test_rejects_invalid_weights_or_slot_count(weights, slots):
    with pytest.raises(ValueError):
        build_lookup_table(weights, slots)


def test_shard_assignment_is_balanced_without_shuffle_or_python_udf(spark):
    lookup_table = build_lookup_table(make_uniform_shards(10))
    sharded_df = sharding.with_shards(spark.range(50_000).toDF("doc_id"), lookup_table)
    assert not any(
        keyword in get_physical_plan(sharded_df)
        for keyword in ("hashpartitioning", "Python", "RDD")
    )
    sharded_pdf = sharded_df.toPandas()
    shard_by_slot = owners(lookup_table)
    assert sharded_pdf.shard.tolist() == [
        shard_by_slot[slot] for slot in sharded_pdf.slot
    ]
    assert sharded_pdf.shard.value_counts().between(4_700, 5_300).all()


def test_written_shards_preserve_all_documents(spark, data_dir):
    written_df = queries.sharded_documents(spark, data_dir)
    assert sorted(written_df.select(*DOCUMENT_COLUMNS).collect()) == sorted(
        load(spark, data_dir, "documents").collect()
    )


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents, tmp_path):
    lookup_table = build_lookup_table({"007": 1, "it's": 1}, 11)
    written_df = sharding.write_shards(
        odd_documents, lookup_table, str(tmp_path / "odd")
    ).select("doc_id", "slot", "shard")
    assert written_df.count() == 11 and written_df.distinct().count() == 10
    assert all(
        row.shard == owners(lookup_table)[row.slot] for row in written_df.collect()
    )
    assert sharding.write_shards(
        no_documents, lookup_table, str(tmp_path / "none")
    ).isEmpty()
