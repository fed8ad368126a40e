"""Start streaming queries."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from helpgauge.session import with_settings

# End each run with a no-data micro-batch, so an advanced watermark closes windows and evicts state.
_STREAMING_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}


def run_available(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all new data since the writer's checkpoint, then stop."""
    with with_settings(spark, _STREAMING_CONF):
        query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
