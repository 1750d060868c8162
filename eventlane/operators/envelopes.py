"""Flattening and enrichment of nested-event envelopes.

An envelope is ``{"dt": ..., "countryCode": ..., "data": [element, ...]}``. The
clean job emits one row per element, with the envelope's ``dt`` and the area the
lookup gives its country code replacing any ``dt``/``area`` of the element.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane.functions.json import element_columns, envelope_columns, parse_variant
from eventlane.functions.once import computed_once
from eventlane.operators.lookup import Lookup, lookup_as_of

RECORD_KEY = ["kafka_partition", "kafka_offset"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (kafka_partition, kafka_offset); redelivered copies are identical."""
    return records.repartition(*RECORD_KEY).dropDuplicates(RECORD_KEY)


def decode_envelopes(records: DataFrame) -> DataFrame:
    """Add the decoded envelope columns (doc, reason, data, dt, country_code)."""
    parsed = records.select("*", parse_variant("payload").alias("_parsed"))
    cols = envelope_columns("payload", F.col("_parsed"))
    return computed_once(parsed.select(*records.columns, *[c.alias(n) for n, c in cols.items()]), list(cols))


def enrich(decoded: DataFrame, snapshots: DataFrame | Lookup | None, time_col: str = "broker_ts"
           ) -> DataFrame:
    """Add snapshot_id and area from the lookup version in force at ``time_col``.

    The lookup joins one row per record, before the elements are exploded. With no
    snapshots every area is null.
    """
    if snapshots is None:
        return (decoded.withColumn("snapshot_id", F.lit(None).cast("long"))
                .withColumn("area", F.lit(None).cast("string")))
    return lookup_as_of(decoded, snapshots, time_col, "country_code")


def flatten(enriched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per element of usable records, elem_index from 0.

    ``data`` is null for unusable records. An inner explode would filter them first, below
    the decode, and so parse each payload again; the outer one drops them afterwards.

    Columns named in ``keep`` (such as the arrival time) are carried along.
    """
    exploded = enriched.select(*RECORD_KEY, "dt", "area", *keep,
                             F.posexplode_outer("data").alias("elem_index", "element")).where(
        F.col("elem_index").isNotNull())
    fields = element_columns(F.col("element"))
    return exploded.select(*RECORD_KEY, F.col("elem_index").cast("int"),
                           fields["type"].alias("type"), fields["score"].alias("score"),
                           fields["level"].alias("level"), "area", "dt", *keep)


def flatten_passthrough(enriched: DataFrame) -> DataFrame:
    """One JSON object per element keeping every field as given.

    ``dt`` and ``area`` are set from the envelope and lookup, replacing the
    element's own; when they are null they are left out of the object.
    """
    exploded = enriched.select(*RECORD_KEY, "dt", "area",
                             F.posexplode_outer("data").alias("elem_index", "element")).where(
        F.col("elem_index").isNotNull())
    fields = F.coalesce(F.try_variant_get("element", "$", "map<string,variant>"),
                        F.create_map().cast("map<string,variant>"))
    kept = F.map_filter(fields, lambda k, v: ~k.isin("dt", "area"))
    envelope_fields = F.try_variant_get(
        F.to_variant_object(F.struct(F.col("dt").alias("dt"), F.col("area").alias("area"))),
        "$", "map<string,variant>")
    added = F.map_filter(envelope_fields, lambda k, v: v.isNotNull() & ~F.is_variant_null(v))
    obj = F.map_concat(kept, added)
    return exploded.select(*RECORD_KEY, F.col("elem_index").cast("int"),
                           F.to_json(obj).alias("json"))


def clean_enrich(records: DataFrame, snapshots: DataFrame | None) -> DataFrame:
    """Distinct records -> decode -> as-of lookup -> one typed row per element."""
    decoded = decode_envelopes(distinct_records(records))
    return flatten(enrich(decoded, snapshots))


def quarantine(records: DataFrame) -> DataFrame:
    """Distinct records that cannot be flattened, with the first reason that applies."""
    decoded = decode_envelopes(distinct_records(records))
    return decoded.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "reason", "payload")
