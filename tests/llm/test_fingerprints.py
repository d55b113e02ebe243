"""Tests for spot signature extraction and matching against a reference implementation."""

from itertools import combinations

import pytest
import regex

from stayrisk.llm import fingerprints, queries
from stayrisk.llm.common_words import COMMON_WORDS
from stayrisk.llm.corpus import load
from tests.helpers import column
from tests.llm.helpers import (
    jaccard_components,
    generate_near_duplicates,
    get_physical_plan,
    table,
)


def plain_signatures(text, chain=3, distance=1):
    anchors = {"_", *COMMON_WORDS}
    words = regex.findall(
        r"[\p{L}\p{M}\p{N}_]+", f"\n{text or ''}".lower().replace("\n", " _ ")
    )
    chains = (
        (
            word,
            *[
                next_word
                for next_word in words[index + 1 :]
                if next_word not in anchors
            ][distance - 1 :: distance][:chain],
        )
        for index, word in enumerate(words)
        if word in anchors
    )
    return {signature for signature in chains if len(signature) > 1}


@pytest.mark.parametrize("spotting", [{}, {"chain": 2, "distance": 2}])
def test_signature_counts_and_overlaps_match_reference(spark, spotting):
    texts = [
        "The cat, and THE dog\n\nfür Bären; the",
        "the cat and the dog",
        "the of",
        "?",
        None,
    ]
    texts += generate_near_duplicates(1)[:40]
    signatures_df = fingerprints.with_fingerprints(table(spark, texts), **spotting)
    actual = list(map(set, column(signatures_df.orderBy("doc_id"), "signatures")))
    expected = [plain_signatures(text, **spotting) for text in texts]
    assert list(map(len, actual)) == list(map(len, expected))
    assert [len(a & b) for a, b in combinations(actual, 2)] == [
        len(a & b) for a, b in combinations(expected, 2)
    ]
    assert (
        "Python" not in get_physical_plan(signatures_df)
        and get_physical_plan(signatures_df).count("split(") == 1
    )


def test_pruning_and_length_buckets_are_consistent_with_jaccard_similarity(spark):
    pairs_df = spark.range(3_600).selectExpr(
        "sequence(0, id % 60) AS a", "sequence(id % 2, id DIV 60 + 1) AS b"
    )
    comparison_df = pairs_df.selectExpr(
        f"{fingerprints.jaccard_similarity('a', 'b')} >= 0.8D AS high",
        f"{fingerprints.alike('a', 'b')} AS alike",
        f"abs({fingerprints.length_class('a')} - {fingerprints.length_class('b')}) AS apart",
    )
    assert comparison_df.filter("high <> alike OR alike AND apart > 1").isEmpty()
    assert not comparison_df.filter("alike AND apart = 1").isEmpty()


@pytest.mark.parametrize("members_per_block", [fingerprints.MEMBERS_PER_BLOCK, 7])
def test_clusters_match_brute_force(spark, monkeypatch, members_per_block):
    monkeypatch.setattr(fingerprints, "MEMBERS_PER_BLOCK", members_per_block)
    texts = generate_near_duplicates(2)
    expected = jaccard_components(dict(enumerate(map(plain_signatures, texts))), 70)
    clusters_df = fingerprints.cluster_by_fingerprint(
        table(spark, texts), min_percent=70
    )
    assert dict(clusters_df.select("doc_id", "component_id").collect()) == expected


def test_query_matches_reference_clusters(spark, data_dir):
    signatures = {
        row.doc_id: plain_signatures(row.text)
        for row in load(spark, data_dir, "documents").collect()
    }
    expected = [
        (doc_id, len(signatures[doc_id]), root, doc_id == root)
        for doc_id, root in jaccard_components(signatures, 80).items()
    ]
    assert sorted(queries.spot_signature_groups(spark, data_dir).collect()) == sorted(
        expected
    )


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    digests = dict(
        fingerprints.with_fingerprints(odd_documents)
        .select("doc_id", "fingerprint")
        .collect()
    )
    assert (
        digests[1]
        == digests[2]
        == digests[3]
        == ""
        != digests[4]
        == digests[5]
        == digests[None]
    )
    assert len({digests[doc_id] for doc_id in (1, 4, 6, 7, 8, -(2**63))}) == 6
    rows = fingerprints.cluster_by_fingerprint(odd_documents).collect()
    assert len(rows) == 9 and [
        (row.doc_id, row.component_id) for row in rows if not row.kept
    ] == [(5, 4)]
    assert fingerprints.cluster_by_fingerprint(no_documents).isEmpty()
