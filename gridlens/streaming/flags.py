"""Live flag counts per month and rule, from flag files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridlens.operators import report as R


def flag_counts_stream(spark: SparkSession, source_dir: str, schema: T.StructType, checkpoint: str,
                       out_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Consume every flag file under ``source_dir`` and return the (month, criterion, n) counts.

    A streaming aggregation without a watermark: its state (one entry per
    month and rule, small whatever the volume) lives in ``checkpoint``, so a
    restart neither loses nor repeats rows, and late flags update months
    already emitted.  Each micro-batch writes the complete current counts to
    ``out_dir``; rewriting a batch after a failure writes the same table.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    counts = R.month_rule_counts(R.normalize_flags(reader.parquet(source_dir)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    q = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(publish).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(out_dir)
