"""Streams over landed files, exactly once across stops and restarts.

Both streams use ``foreachBatch`` with a checkpoint folder as the progress
record. The order-file stream relies on the file guard: a replayed
micro-batch finds its file names in the final table and loads nothing, and
the archive append skips rows it already holds. The scoring stream writes
each micro-batch into its own ``batch_id`` folder with overwrite, so a
replayed batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from emporion.plans.intent import score_requests
from emporion.plans.loads import load_files
from emporion.sources.store import TableStore
from emporion.specs import EntitySpec


def stream_file_loads(spark: SparkSession, landing: str, schema, spec: EntitySpec, store: TableStore,
                      files_per_trigger: int = 1) -> DataFrame:
    """Run the file load of ``spec`` over every file landed in ``landing``.

    Processes what has landed and stops (``availableNow``); rerunning with
    the same store resumes from the checkpoint. Returns the final table.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(landing))

    def apply(batch: DataFrame, batch_id: int) -> None:
        load_files(batch, spec, store)

    query = (stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", store.path(f"{spec.name}_stream_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store.read(f"{spec.name}_final")


def stream_scoring(spark: SparkSession, landing: str, schema, model_path: str, store: TableStore,
                   files_per_trigger: int = 1) -> DataFrame:
    """Score landed prediction requests with the stored model, loaded once."""
    model = PipelineModel.load(model_path)
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(landing))
    out = store.path("scores")

    def apply(batch: DataFrame, batch_id: int) -> None:
        score_requests(model, batch).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    query = (stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", store.path("scores_stream_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out).drop("batch_id")
