"""Spot signatures (Theobald, Siddharth and Paepcke 2008), in SQL functions alone.

A signature is a common word followed by a chain of the next content words. Running prose yields many,
menus and lists hardly any, so a fingerprint follows what a page says rather than what surrounds it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stayrisk.functions.sql import literal, literals, with_columns
from stayrisk.llm import grouping
from stayrisk.llm.common_words import COMMON_WORDS
from stayrisk.operators.frames import window_clause, union_all
from stayrisk.session import materialize

MIN_SIMILARITY_PERCENT = 80
MEMBERS_PER_BLOCK = 1_000

_LINE_START = "_"
_SIGNATURE_BITS = 48


def spot_signatures(
    text: str, anchors: Sequence[str] = COMMON_WORDS, chain: int = 3, distance: int = 1
) -> str:
    """An expression for the ascending, different signatures of a text, each hashed to a number.

    A chain takes every ``distance``-th content word after its anchor, and ends early with the text. The
    start of a line is an anchor too, so that texts in other languages get signatures. Case and punctuation
    are ignored. A text that is null or has no content word has no signatures.
    """
    marked = (
        rf"replace(concat('\n', lower(coalesce({text}, ''))), '\n', ' {_LINE_START} ')"
    )
    words = rf"split({marked}, '[^\\p{{L}}\\p{{M}}\\p{{N}}{_LINE_START}]+')"
    is_anchor = f"word IN ({literals([_LINE_START, *anchors])})"
    content = f"filter(words, word -> word <> '' AND NOT {is_anchor})"
    spots = f"filter(transform(words, (word, place) -> IF({is_anchor}, place, 0)), place -> place > 0)"
    # Before the n-th anchor stand n anchors and the empty word that the split begins with; the rest is content.
    links = [
        f"get(content, spot - n + {step * distance - 2})"
        for step in range(1, chain + 1)
    ]
    hashed = f"shiftrightunsigned(xxhash64(words[spot], {', '.join(links)}), {64 - _SIGNATURE_BITS})"
    chains = f"transform({spots}, (spot, n) -> IF({links[0]} IS NULL, -1L, {hashed}))"
    signatures = f"sort_array(array_distinct(array_remove({chains}, -1L)))"
    return _let("words", words, _let("content", content, signatures))


def fingerprint(signatures: str) -> str:
    """An expression for signatures as one text of hexadecimal numbers; empty if there are none."""
    return f"array_join(transform({signatures}, signature -> hex(signature)), ' ')"


def length_class(signatures: str, min_percent: int = MIN_SIMILARITY_PERCENT) -> str:
    """An expression for a set's partition by length. Sets that are ``min_percent`` alike differ by at most one."""
    return f"floor(ln(greatest(size({signatures}), 1)) / {literal(math.log(100 / min_percent) + 1e-9)})"


def jaccard_similarity(own: str, theirs: str) -> str:
    """An expression for the Jaccard similarity of two sets of signatures; 1 if both are empty."""
    jaccard = (
        f"coalesce(try_divide(overlap, size({own}) + size({theirs}) - overlap), 1D)"
    )
    return _let("overlap", f"size(array_intersect({own}, {theirs}))", jaccard)


def alike(own: str, theirs: str, min_percent: int = MIN_SIMILARITY_PERCENT) -> str:
    """An expression for whether ``likeness`` reaches ``min_percent``. Sets too unequal in length are not opened."""
    sizes = f"size({own})", f"size({theirs})"
    bounds = f"least({', '.join(sizes)})", f"size(array_intersect({own}, {theirs}))"
    return f"({' AND '.join(grouping.meets_jaccard_threshold(overlap, *sizes, min_percent) for overlap in bounds)})"


def with_fingerprints(
    documents: DataFrame, **spotting: Sequence[str] | int
) -> DataFrame:
    """Add ``signatures``, ``fingerprint`` and ``length_class`` to every row, replacing columns of those names.

    They depend on the whole text alone. A null text is empty, and has the empty fingerprint.
    """
    signed = with_columns(
        documents, {"signatures": spot_signatures("text", **spotting)}
    )
    return with_columns(
        signed,
        {
            "fingerprint": fingerprint("signatures"),
            "length_class": length_class("signatures"),
        },
    )


def cluster_by_fingerprint(
    documents: DataFrame,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    **spotting: Sequence[str] | int,
) -> DataFrame:
    """Per ``doc_id``: ``n_signatures``, the smallest id reachable by ``alike`` as ``component_id``, and ``kept``.

    The search is exact. Only each document's rarest signatures are indexed, within its length class and
    the next. Members of an index list are first compared with its leader; afterwards only documents of
    different components are paired, and only where the signatures left could still give enough overlap.
    A long list is cut into tiles for that, so that no task meets more than a bounded part of it at once.

    A document without signatures is linked with nothing. Rows that share an id are one document, with the
    signatures of one of them. Rows without an id are left out.
    """
    if not 0 < min_percent <= 100:
        raise ValueError(f"The similarity must be 1 to 100 percent, not {min_percent}.")
    rows = documents.selectExpr(
        "bigint(doc_id) AS node", f"{spot_signatures('text', **spotting)} AS own"
    )
    signed = materialize(
        rows.filter("node IS NOT NULL").groupBy("node").agg(F.max("own").alias("own"))
    )
    digested = signed.filter("size(own) > 0").withColumn(
        "digest", expr("struct(xxhash64(own), xxhash64(1, own))")
    )
    originals, copies = grouping.split_exact_duplicates(digested)
    followers = materialize(
        _build_prefix_index(originals, min_percent).filter("node <> leader")
    )

    def confirmed(pairs: DataFrame) -> DataFrame:
        paired = (
            pairs.distinct()
            .join(signed, "node")
            .join(signed.toDF("other", "theirs"), "other")
        )
        return paired.filter(alike("own", "theirs", min_percent)).select(
            "node", "other"
        )

    stars = grouping.connected_components(
        confirmed(followers.selectExpr("node", "leader AS other"))
    )
    joining = confirmed(
        _find_candidate_pairs(
            materialize(grouping.with_component_id(followers, stars)), min_percent
        )
    )

    sizes = signed.selectExpr("node AS doc_id", "bigint(size(own)) AS n_signatures")
    grouped = grouping.with_component_id(
        sizes,
        grouping.connected_components(union_all([copies, stars, joining])),
        "doc_id",
    )
    return grouped.withColumn("kept", expr("doc_id = component_id"))


def _let(name: str, value: str, body: str) -> str:
    """``body`` with ``value`` computed once. Written inside a lambda, it would be computed for every element."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _build_prefix_index(originals: DataFrame, percent: int) -> DataFrame:
    """The index lists with several members. ``remaining`` counts a member's signatures from this one on.

    With all sets ordered from rare to frequent, two sets that are alike first meet at a signature from
    which ``percent`` of each still remain. A signature that only one document has can be skipped.
    """
    postings = originals.selectExpr(
        "node",
        "size(own) AS size",
        f"{length_class('own', percent)} AS length_class",
        "explode(own) AS signature",
    )
    entries = (
        grouping.with_group_aggregates(
            postings, "signature", {"holders": "count(*)"}, "holders > 1"
        )
        .withColumn(
            "remaining",
            expr(f"row_number() {window_clause(['node'], 'holders DESC, signature')}"),
        )
        .filter(f"100L * remaining >= {percent}L * size")
        .selectExpr("*", "explode(array(length_class, length_class + 1)) AS part")
        .selectExpr("node", "size", "remaining", "xxhash64(part, signature) AS bucket")
    )
    shared = grouping.find_shared_buckets(materialize(entries))
    return shared.groupBy("bucket", "leader", "node", "size").agg(
        F.max("remaining").alias("remaining")
    )


def _find_candidate_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs in one list but different components that lengths and positions do not rule out."""
    counted = materialize(
        grouping.with_group_aggregates(members, "component_id", {"fellows": "count(*)"})
    )
    totals = {
        "home": "max(struct(fellows, component_id)).component_id",
        "shortest": "min(size)",
    }
    listed = grouping.with_group_aggregates(counted, "bucket", totals)
    hopeful = listed.filter(
        grouping.meets_jaccard_threshold("remaining", "size", "shortest", percent)
    ).selectExpr(
        "bucket",
        "node",
        "size",
        "remaining",
        "component_id",
        "1 AS weight",
        "component_id = home AS resting",
    )
    tiles = materialize(grouping.assign_tiles(materialize(hopeful), MEMBERS_PER_BLOCK))
    probes, targets = (
        grouping.repartition_by_tile(tiles.filter(role)) for role in ("probe", "target")
    )
    return (
        probes.alias("a")
        .join(targets.alias("b").hint("merge"), list(grouping.TILE_COLUMNS))
        .filter("a.component_id <> b.component_id AND (low < high OR a.node < b.node)")
        .filter(
            grouping.meets_jaccard_threshold(
                "least(a.remaining, b.remaining)", "a.size", "b.size", percent
            )
        )
        .selectExpr(
            "greatest(a.node, b.node) AS node", "least(a.node, b.node) AS other"
        )
    )
