"""Bedside readings as a stream, with those that leave the range of the readings before them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.relational import melt
from tessera.operators.series import outside_band
from tessera.session import save_table, source_tag
from tessera.sources.tables import SCHEMAS
from tessera.streaming.sinks import read_batches, run_available, stream_dirs, stream_source, write_batch


def anomaly_stream(spark: SparkSession, source: str, vitals: Sequence[str],
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in all readings that have arrived, then flag the unusual ones; the flags are saved by name.

    A late reading changes the band of those after it, so flags come from the
    readings kept so far and not from a batch alone.
    """
    schema = SCHEMAS["vitals"]
    checkpoint, out = stream_dirs(spark, "vital_readings", source)
    run_available(stream_source(spark, source, schema, max_files_per_trigger), checkpoint,
                  lambda batch, batch_id: write_batch(batch, out, batch_id))
    readings = melt(read_batches(spark, out, schema), ["stay_id", "charted_at"], vitals, "vital", "value")
    return save_table(outside_band(readings, ["stay_id", "vital"], "charted_at", "value"),
                      f"vital_anomalies_{source_tag(source)}")
