"""The refreshing area lookup: snapshots of a hash, versions in force, and as-of matching.

A snapshot is one read of the hash ``area -> "c1,c2,..."``. A read is good when it
holds at least one entry; failed (null) and empty reads never take effect, so the
previous good read stays in force. Matching picks the *version* first and the key
second, so a code removed in the version in force has no area even if an older
version had it.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from eventlane.functions.text import comma_fields
from eventlane.operators.joins import join_small
from eventlane.session import materialize

# Width of the time buckets used to match facts to versions. Reads happen about
# once a minute, so a bucket overlaps one or two versions.
VERSION_BUCKET_SECONDS = 60


def good_reads(snapshots: DataFrame) -> DataFrame:
    """Reads that take effect: non-null entries with at least one entry."""
    return snapshots.where(F.coalesce(F.size("entries") > 0, F.lit(False)))


def _invert(reads: DataFrame, id_col: str) -> DataFrame:
    entries = reads.select(id_col, F.inline("entries"))
    codes = entries.select(id_col, F.col("field").alias("area"),
                           F.explode(comma_fields("value")).alias("country_code"))
    return codes.groupBy(id_col, "country_code").agg(F.max("area").alias("area"))


def invert_mapping(snapshots: DataFrame) -> DataFrame:
    """Rows (snapshot_id, country_code, area) of every good read.

    Each entry's value is split at every comma (trailing empty pieces dropped,
    others kept, nothing trimmed). A code listed under several areas takes the
    greatest area name, so the mapping is deterministic and one-to-one.
    """
    return _invert(good_reads(snapshots), "snapshot_id")


def invert_contents(snapshots: DataFrame, version_table: DataFrame | None = None) -> DataFrame:
    """Rows (content_id, country_code, area), one mapping per distinct run of reads.

    Consecutive good reads usually return the same hash, so matching against
    the content version instead of every read shrinks the replicated lookup to
    one mapping per change.
    """
    vt = versions(snapshots) if version_table is None else version_table
    changed = vt.where(F.col("snapshot_id") == F.col("content_id"))
    reads = good_reads(snapshots).join(changed.select("snapshot_id"), "snapshot_id")
    return _invert(reads.withColumnRenamed("snapshot_id", "content_id"), "content_id")


def versions(snapshots: DataFrame) -> DataFrame:
    """Good reads with the span each one is in force: [valid_from, valid_to).

    ``valid_to`` is the next good read's time, null for the last. ``content_id``
    is the first read of the run of consecutive reads with identical entries. The table has
    one row per poll of the hash (about 1,440 a day), independent of the event
    volume, so ordering it in one partition is cheap.
    """
    w = Window.orderBy("read_at", "snapshot_id")
    changed = F.coalesce(F.lag("entries").over(w) != F.col("entries"), F.lit(True))
    spans = (good_reads(snapshots)
             .select("snapshot_id", F.col("read_at").alias("valid_from"),
                     F.lead("read_at").over(w).alias("valid_to"),
                     F.size("entries").alias("n_entries"),
                     F.when(changed, F.col("snapshot_id")).alias("_changed_at"), "read_at"))
    content = F.max("_changed_at").over(w.rowsBetween(Window.unboundedPreceding,
                                                      Window.currentRow))
    return spans.select("snapshot_id", "valid_from", "valid_to", "n_entries",
                        content.alias("content_id"))


def _bucket(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def version_stats(version_table: DataFrame, bucket_seconds: int = VERSION_BUCKET_SECONDS):
    """One small job over the version table: its last version and the number of
    (version, bucket) rows the bucketed match expands it to."""
    span = (_bucket(F.coalesce("valid_to", "valid_from"), bucket_seconds)
            - _bucket(F.col("valid_from"), bucket_seconds) + 1)
    return version_table.agg(
        F.max_by(F.struct("snapshot_id", "content_id", "valid_from"),
                 F.struct("valid_from", "snapshot_id")).alias("last"),
        F.sum(span).alias("expanded_rows")).first()


def version_at(facts: DataFrame, version_table: DataFrame, time_col: str,
               bucket_seconds: int = VERSION_BUCKET_SECONDS, stats=None) -> DataFrame:
    """Add ``snapshot_id`` and ``content_id`` of the version with valid_from <= time < valid_to.

    Versions are expanded to the time buckets they overlap and joined to the facts
    on the bucket, so each fact is compared with a handful of versions instead of
    all of them. Facts after the start of the open last version, in buckets past
    its first, take that version; facts before the first version get null.
    """
    vt = version_table.select("snapshot_id", "valid_from", "valid_to", "content_id")
    stats = version_stats(vt, bucket_seconds) if stats is None else stats
    last = stats["last"]
    if last is None:
        return (facts.withColumn("snapshot_id", F.lit(None).cast("long"))
                .withColumn("content_id", F.lit(None).cast("long")))
    expanded = vt.select(
        F.col("snapshot_id").alias("_vid"), F.col("content_id").alias("_cid"),
        F.col("valid_from").alias("_vfrom"),
        F.col("valid_to").alias("_vto"),
        F.explode(F.sequence(_bucket(F.col("valid_from"), bucket_seconds),
                             _bucket(F.coalesce("valid_to", "valid_from"), bucket_seconds)))
        .alias("_vbucket"))
    t = F.col(time_col)
    keyed = facts.withColumn("_vbucket", _bucket(t, bucket_seconds))
    cond = [keyed["_vbucket"] == expanded["_vbucket"], t >= expanded["_vfrom"],
            expanded["_vto"].isNull() | (t < expanded["_vto"])]
    matched = join_small(keyed, expanded, cond, "left", rows=stats["expanded_rows"])
    after_last = t >= F.lit(last["valid_from"])
    return (matched
            .withColumn("snapshot_id", F.coalesce(
                F.col("_vid"), F.when(after_last, F.lit(last["snapshot_id"]))).cast("long"))
            .withColumn("content_id", F.coalesce(
                F.col("_cid"), F.when(after_last, F.lit(last["content_id"]))).cast("long"))
            .drop("_vid", "_cid", "_vfrom", "_vto", "_vbucket"))


def lookup_area(facts: DataFrame, mapping: DataFrame, code_col: str = "country_code"
                ) -> DataFrame:
    """Add ``area``: the mapping of (content_id, exact code); null when absent."""
    m = mapping.select(F.col("content_id").alias("_cid"), F.col("country_code").alias("_code"),
                       F.col("area").alias("area"))
    cond = [F.col("content_id") == F.col("_cid"), F.col(code_col) == F.col("_code")]
    return join_small(facts, m, cond, "left").drop("_cid", "_code")


class Lookup(NamedTuple):
    """A lookup ready for matching: its versions, their mappings and the versions' figures."""

    versions: DataFrame
    mapping: DataFrame
    stats: Row


def prepare(snapshots: DataFrame) -> Lookup:
    """Derive versions (one row per poll) and content mappings once, as written tables.

    Size checks and joins then reuse them; a stream prepares them once per refresh.
    """
    vt = materialize(versions(snapshots), "lookup-versions")
    return Lookup(vt, materialize(invert_contents(snapshots, vt), "lookup-mappings"),
                  version_stats(vt))


def apply_with_lookup(facts: DataFrame, snapshots: DataFrame | Lookup, time_col: str,
                      fn: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """A caller's function of two inputs: facts, and the lookup in force at their time.

    ``fn`` gets the facts with ``snapshot_id`` and ``content_id`` of their version, and the
    mappings (content_id, country_code, area); a fact's whole mapping has its content_id.
    """
    ready = snapshots if isinstance(snapshots, Lookup) else prepare(snapshots)
    return fn(version_at(facts, ready.versions, time_col, stats=ready.stats), ready.mapping)


def lookup_as_of(facts: DataFrame, snapshots: DataFrame | Lookup, time_col: str,
                 code_col: str = "country_code") -> DataFrame:
    """Add ``snapshot_id`` and ``area`` from the lookup version in force at ``time_col``."""
    return apply_with_lookup(facts, snapshots, time_col, lambda f, mapping: lookup_area(
        f, mapping, code_col).drop("content_id"))


def change_log(snapshots: DataFrame) -> DataFrame:
    """Codes whose area changed, appeared or disappeared at each new version.

    Each good read is compared with the previous good read (the first with an
    empty mapping); null means unmapped.
    """
    vt = versions(snapshots).drop("content_id")
    w = Window.orderBy("valid_from", "snapshot_id")
    pairs = vt.select("snapshot_id", F.lag("snapshot_id").over(w).alias("prev_id"))
    inv = invert_mapping(snapshots)
    new_side = inv.join(pairs, "snapshot_id").select(
        "snapshot_id", "country_code", F.col("area").alias("new_area"))
    old_side = (inv.withColumnRenamed("snapshot_id", "prev_id")
                .join(pairs.where(F.col("prev_id").isNotNull()), "prev_id")
                .select("snapshot_id", "country_code", F.col("area").alias("old_area")))
    both = new_side.join(old_side, ["snapshot_id", "country_code"], "full")
    return (both.where(~F.col("old_area").eqNullSafe(F.col("new_area")))
            .select("snapshot_id", "country_code", "old_area", "new_area"))
