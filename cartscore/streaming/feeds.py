"""File stream sources: directories that continuously receive new files for one table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartscore.schemas import TABLE_SCHEMAS
from cartscore.session import configured
from cartscore.sources.upsert_table import BatchId, UpsertTable

# Late rows must not be dropped, so state never expires. RocksDB keeps the state off-heap, and
# changelog checkpointing uploads only the changes from each micro-batch.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class FileStreamSource:
    """The Parquet input directory (`inbox`) and checkpoint location (`progress`) of one query.

    Without a trigger `interval`, such as "1 minute", the query processes the available files and
    stops. When restarted with the same checkpoint location, it resumes where it left off.

    `state_partitions` defaults to the session's shuffle partitions. It cannot change after the
    first run, so size it for future growth in the number of keys.
    """

    spark: SparkSession
    inbox: str
    progress: str
    interval: str | None = None
    files_per_batch: int = 1000
    state_partitions: int | None = None

    def read(self, table: str) -> DataFrame:
        """Read the input directory as a streaming DataFrame with the table's declared schema."""
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "recursiveFileLookup": True,
            # By default Spark silently skips a file that is a week older than the newest.
            "maxFileAge": "36500d",
        }
        return (
            self.spark.readStream.schema(TABLE_SCHEMAS[table])
            .options(**options)
            .parquet(self.inbox)
        )

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query on this source. The session's state store settings take precedence."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        state_conf = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_STORE_SETTINGS.items()
        }
        if self.state_partitions:
            state_conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with configured(self.spark, state_conf):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.progress)
                .start()
            )

    def start_upserts(
        self, aggregated_df: DataFrame, table: UpsertTable
    ) -> StreamingQuery:
        """Start a query that upserts the updated rows of a streaming aggregation.

        The query's state covers only its own input, so it rejects a table written by another query.
        """

        def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
            batch_id = get_current_batch_id(batch_df.sparkSession, batch_no)
            if any(
                committed.writer != batch_id.writer for committed in table.batches()
            ):
                raise ValueError(
                    f"{table.folder} can't be continued without the progress folder that wrote it."
                )
            if table.needs(batch_id):
                table.upsert(batch_df, batch_id)
            else:
                # The batch is already committed, but must be evaluated to update the state store.
                batch_df.write.format("noop").mode("append").save()

        return self.start(
            aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
        )


def get_current_batch_id(spark: SparkSession, batch_no: int) -> BatchId:
    """Return a batch ID for the calling query, stable across restarts from the same checkpoint."""
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if query_id is None:
        raise RuntimeError("Only a running stream has batches.")
    return BatchId(f"stream_{query_id}", batch_no)
