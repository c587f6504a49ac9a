"""Recovery of rescued values after an upstream producer changes a field's type."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql.functions import coalesce, explode, lit, map_keys, try_element_at

from tillstream.folders import Folder
from tillstream.functions.names import column
from tillstream.plans.medallion import build_pipeline_from_bronze
from tillstream.plans.pipeline import PipelineLocations
from tillstream.plans.repairs import backfill_revenue
from tillstream.sources.schema_store import SchemaStore
from tillstream.streaming.runner import StreamGroup
from tillstream.tables import BatchTag


def recover_drifted_values(
    site: PipelineLocations, **pipeline_kwargs: object
) -> list[str]:
    """Restore rescued values to their Bronze columns, and return the affected field names.

    Those fields are permanently widened to string. Bronze is rewritten as a new edition, which
    triggers a full refresh of Silver, quarantine and Gold, each overwritten atomically. The Bronze
    stream keeps its record of ingested files. ``pipeline_kwargs`` is passed to
    ``build_pipeline_from_bronze``.

    Run this only while the streams are stopped. It is idempotent: a rerun completes an interrupted
    recovery and otherwise changes nothing.
    """
    namespace, names = site.namespace, site.tables
    bronze_table = namespace.append_table(names.bronze)
    bronze_df = bronze_table.read()
    # Safe to collect: at most one row per field.
    rescued_fields = (
        bronze_df.select(explode(map_keys("_rescued"))).distinct().collect()
    )
    if drifted_names := sorted(name for (name,) in rescued_fields):
        restored_cols = {
            field.column: coalesce(
                try_element_at("_rescued", lit(field.name)),
                column(field.column).cast("string"),
            )
            for field in SchemaStore(
                Folder(namespace.spark, site.schema_location)
            ).widen(drifted_names)
        }
        null_map = lit(None).cast(bronze_df.schema["_rescued"].dataType)
        edition = namespace.edition(*names) + 1
        tag = BatchTag("type drift recovery", edition, edition)
        bronze_table.write(
            bronze_df.withColumns(restored_cols | {"_rescued": null_map}), tag
        )
    streams = build_pipeline_from_bronze(site, **pipeline_kwargs).run_once()
    # Only closed windows can be missing orders, and a stream with a new checkpoint has none.
    cutoff = _get_last_watermark(streams, namespace.qualified(names.revenue))
    backfill_revenue(namespace, names.silver, names.revenue, until=cutoff)
    return drifted_names


def _get_last_watermark(streams: StreamGroup, query_name: str) -> datetime | None:
    """Return the watermark the named query applied to its last batch, or None if not reported."""
    progress = next(
        query.lastProgress for query in streams.queries if query.name == query_name
    )
    watermark = progress.eventTime.get("watermark") if progress else None
    return datetime.fromisoformat(watermark) if watermark else None
