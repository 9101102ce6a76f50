"""Keep the activity archive current from landed export files.

Landed files are read incrementally with a fixed schema.  Each micro-batch is
merged insert-only into the stored archive, so a replayed micro-batch adds
nothing; the checkpoint records which files were processed, so a restarted run
resumes where it stopped.  No row is dropped for being late: there is no
watermark, an id is simply archived the first time it is seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vigilo.operators.archive import ARCHIVE_FIELDS, ArchiveStore


def run_archive_stream(spark: SparkSession, landing: str, schema: StructType, archive_path: str,
                       checkpoint: str, max_files_per_trigger: int = 50) -> DataFrame:
    """Process all landed files available now, then stop (for hourly scheduling); returns the archive."""
    store = ArchiveStore(spark, archive_path)
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing))

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch)

    query = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    archive = store.read()
    if archive is None:
        return spark.createDataFrame([], schema).select(*ARCHIVE_FIELDS)
    return archive.select(*ARCHIVE_FIELDS)
