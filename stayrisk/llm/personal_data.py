"""Pseudonymize personal data (PII) with realistic surrogates, without a shuffle."""

from __future__ import annotations

import logging
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce
from pyspark.sql.pandas.types import from_arrow_type

from stayrisk.functions.sql import to_aliased_columns
from stayrisk.llm.entities import (
    GIVEN_NAME,
    PII_PREFILTER_PATTERN,
    SURNAME,
    Entity,
    find_entities,
)
from stayrisk.llm.surrogates import Surrogates
from stayrisk.llm.texts import TextBatch, map_text_batches

# Spark redacts config keys containing "secret" in its logs.
SURROGATE_KEY_CONF = "spark.stayrisk.surrogates.secret"

_INSECURE_DEFAULT_KEY = "for trial runs only"
_NUMERIC_KINDS = ("card", "iban", "phone", "ssn")
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "surrogate": pa.string(),
    "entity": pa.int64(),
}
_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "entities": pa.list_(pa.struct(_SPAN_FIELDS))}
)

_log = logging.getLogger(__name__)


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate key. If it is unset, log a warning and fall back to an insecure default."""
    key = spark.conf.get(SURROGATE_KEY_CONF, None)
    if not key:
        _log.warning(
            "%s is not set, so anyone could trace the surrogates back.",
            SURROGATE_KEY_CONF,
        )
    return key or _INSECURE_DEFAULT_KEY


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """Pseudonymize ``text`` and add or replace ``entities``. Anyone with ``key`` can re-identify the surrogates.

    Replaces names, email and IP addresses, and phone, card, bank account and social security numbers.
    ``entities`` lists each mention's ``kind``, its ``start`` and ``end`` in the new text, its normalized
    ``surrogate``, and a keyed hash of the original value (``entity``).

    Within a document, all mentions of a value map to one surrogate, regardless of case or separators, which is
    distinct from every other surrogate and original value in that document. The mapping is consistent across
    documents except on collisions, which in practice affect only given names. If a document exhausts the
    candidates for a format, the remaining values get numbered placeholders. Text that is null, empty or free
    of personal data is left unchanged.
    """
    if not key:
        raise ValueError("Surrogates need a key.")
    result = map_text_batches(
        documents,
        partial(_replace_in_batch, Surrogates(key)),
        from_arrow_type(_RESULT_TYPE).simpleString(),
    )
    return documents.withColumns(
        {"text": coalesce(result["text"], "text"), "entities": result["entities"]}
    )


def count_surrogate_collisions(pseudonymized_df: DataFrame) -> DataFrame:
    """Count distinct ``entities`` and cross-document surrogate collisions per ``kind`` in a pseudonymized corpus.

    ``merged`` counts surrogates shared by several entities, and ``split`` counts entities with several surrogates.
    """
    mappings = (
        pseudonymized_df.selectExpr("inline(entities)")
        .select("kind", "entity", "surrogate")
        .distinct()
    )

    def aggregate_by_kind(column: str, **agg_exprs: str) -> DataFrame:
        return (
            mappings.groupBy("kind", column)
            .count()
            .groupBy("kind")
            .agg(*to_aliased_columns(agg_exprs))
        )

    entity_stats = aggregate_by_kind(
        "entity", entities="count(*)", split="count_if(count > 1)"
    )
    return entity_stats.join(
        aggregate_by_kind("surrogate", merged="count_if(count > 1)"), "kind"
    )


def replace_in_text(surrogates: Surrogates, text: str) -> tuple[str, list[dict]]:
    """Return the pseudonymized text and the spans of its replaced mentions."""
    entities = find_entities(text)
    values = [
        _plain(entity.kind, text[entity.start : entity.end]) for entity in entities
    ]
    surrogate_by_value = _assign_surrogates(surrogates, dict(zip(values, entities)))
    parts, spans, cursor, shift = [], [], 0, 0
    for (start, end, kind, _), value in zip(entities, values):
        replacement = _match_format(kind, text[start:end], surrogate_by_value[value])
        parts += [text[cursor:start], replacement]
        offsets = {"start": start + shift, "end": start + shift + len(replacement)}
        spans.append(
            {
                "kind": kind,
                **offsets,
                "surrogate": surrogate_by_value[value],
                "entity": surrogates.digest(value),
            }
        )
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return "".join([*parts, text[cursor:]]), spans


def _replace_in_batch(surrogates: Surrogates, texts: TextBatch) -> pa.Array:
    """Pseudonymize a batch. Unchanged texts are returned as null to avoid serializing them back to the JVM."""
    results = [(None, [])] * len(texts)
    for i in np.flatnonzero(
        pc.match_substring_regex(texts.strings(), PII_PREFILTER_PATTERN)
    ):
        text, spans = replace_in_text(surrogates, texts[i].decode(errors="replace"))
        if spans:
            results[i] = (text, spans)
    return pa.array(results, _RESULT_TYPE)


def _assign_surrogates(
    surrogates: Surrogates, entities: dict[str, Entity]
) -> dict[str, str]:
    """Map each value in a document to its first candidate that is neither an original value nor already assigned."""
    reserved, surrogate_by_value = set(entities), {}
    for value, entity in entities.items():
        available = (
            candidate
            for candidate in surrogates.candidates(entity.kind, value, entity.gender)
            if candidate not in reserved
        )
        surrogate_by_value[value] = next(
            available, f"[{entity.kind}-{len(surrogate_by_value)}]"
        )
        reserved.add(surrogate_by_value[value])
    return surrogate_by_value


def _plain(kind: str, mention: str) -> str:
    return (
        "".join(filter(str.isalnum, mention)) if kind in _NUMERIC_KINDS else mention
    ).lower()


def _match_format(kind: str, mention: str, surrogate: str) -> str:
    """Format a surrogate with the separators and casing of the mention it replaces."""
    if surrogate.startswith("["):
        return surrogate
    if kind in _NUMERIC_KINDS:
        characters = iter(surrogate.upper())
        return "".join(next(characters) if old.isalnum() else old for old in mention)
    if mention.isupper():
        return surrogate.upper()
    if len(mention) == len(surrogate):
        return "".join(
            new.upper() if old.isupper() else new
            for old, new in zip(mention, surrogate)
        )
    return surrogate.title() if kind in (GIVEN_NAME, SURNAME) else surrogate
