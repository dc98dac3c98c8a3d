"""Incremental merge of a batch of lab records into the cleaned organ-score labs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(batch: DataFrame, order=("arrived_at", "path", "record_no")) -> DataFrame:
    """One row per non-null labevent_id: the version from the latest file, last record within it.

    A ``max`` over a struct led by the ordering columns, so each id's
    versions combine map-side rather than being sorted in one task.
    """
    columns = [c for c in batch.columns if c not in order]
    latest = (
        batch.where(F.col("labevent_id").isNotNull())
        .groupBy("labevent_id")
        .agg(F.max(F.struct(*order, *[c for c in columns if c != "labevent_id"])).alias("_v"))
    )
    return latest.select("labevent_id", *[F.col(f"_v.{c}").alias(c) for c in columns if c != "labevent_id"]).select(
        *columns
    )


def upsert_lab_batch(current: DataFrame, batch: DataFrame, order=("arrived_at", "path", "record_no")) -> DataFrame:
    """Merge by labevent_id: batch versions replace current rows of the same id.

    ``batch`` carries the ordering columns (file arrival time, path, record
    position) beside the lab columns. Current rows with a null id or an id
    absent from the batch stay unchanged (repeats kept); each batch id
    contributes its latest version once; batch rows with a null id are all
    added. Replaying the merge of the same batch onto the same base gives the
    same rows, and keyed rows do not change when a batch is merged twice.
    """
    columns = current.columns
    batch_ids = batch.where(F.col("labevent_id").isNotNull()).select("labevent_id").distinct()
    kept = current.join(batch_ids, "labevent_id", "left_anti").select(*columns)
    newest = latest_versions(batch, order).select(*columns)
    unkeyed = batch.where(F.col("labevent_id").isNull()).select(*columns)
    return kept.unionByName(newest).unionByName(unkeyed)


def merge_loaded_labs(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merges newly loaded labs into labs that earlier loads were merged into.

    Both carry ``loaded_from``, the place of a record among the loaded files
    (null for labs that no load brought). Of all loaded versions of a
    labevent_id the latest counts, also if its file is merged before an older one.
    """
    loaded_before = F.col("labevent_id").isNotNull() & F.col("loaded_from").isNotNull()
    versions = batch.unionByName(stored.where(loaded_before)).withColumn("_order", F.col("loaded_from"))
    return upsert_lab_batch(stored.where(~loaded_before), versions, order=("_order",))
