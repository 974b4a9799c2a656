"""Shared streaming utilities: checkpoints, state store settings and idempotent sinks.

After a restart, Spark replays the unfinished micro-batch with the same input and epoch ID. Every
sink here is idempotent, so no data is lost or double-counted.

No stream sets a watermark, because duplicates must be dropped and late events counted no matter
how late they arrive. State therefore grows with the number of distinct keys. It is stored off-heap
in RocksDB, and each micro-batch accesses only the keys it contains.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import SHUFFLE_PARTITIONS, default_settings, get_partition_count
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import LoadId, Warehouse

Trigger = Mapping[str, str | bool]

EVERY_MINUTE: Trigger = {"processingTime": "1 minute"}
AVAILABLE_NOW: Trigger = {"availableNow": True}

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct key once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send every row of a hot key to one task. An aggregation combines
    duplicates before the shuffle. A key is new if all its rows have the same trigger timestamp.
    """
    return (
        df.withColumn("_trigger", current_timestamp())
        .groupBy(*keys)
        .agg((F.min("_trigger") == F.max("_trigger")).alias("is_new"))
        .filter("is_new")
    )


class Stream:
    """A named stream whose checkpoint and metadata are stored in one warehouse directory."""

    def __init__(self, warehouse: Warehouse, name: str, trigger: Trigger):
        self._warehouse = warehouse
        self._trigger = trigger
        self._folder = f"_streams/{name}"

    def start(
        self,
        df: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start the query, passing each micro-batch and its epoch ID to ``write_batch``."""
        spark = self._warehouse.spark
        writer = (
            df.writeStream.outputMode(output_mode)
            .foreachBatch(write_batch)
            .trigger(**self._trigger)
            .option("checkpointLocation", f"{self._warehouse.root}/{self._folder}")
        )
        shuffle_settings = {SHUFFLE_PARTITIONS: str(get_partition_count(spark))}
        with default_settings(spark, {**_STATE_SETTINGS, **shuffle_settings}):
            return writer.start()

    def load_id(self, epoch_id: int) -> LoadId:
        """Return the load ID for a micro-batch. A stream that is reset never reuses old IDs."""
        fs = self._warehouse.files
        path = f"{self._warehouse.root}/{self._folder}/id"
        if not fs.exists(path):
            fs.write(path, uuid.uuid4().hex[:12].encode())
        return LoadId(f"stream-{fs.read(path).decode()}", f"{epoch_id:09d}")

    def append_to(
        self,
        table: Table,
        changes: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> StreamingQuery:
        """Apply ``transform`` to each micro-batch and append the result to ``table`` as one load."""

        def write_batch(batch_df: DataFrame, epoch_id: int) -> None:
            if self._warehouse.load_number(table, self.load_id(epoch_id)):
                _force_state_update(batch_df)
            else:
                self._warehouse.append(
                    table, transform(batch_df), self.load_id(epoch_id)
                )

        return self.start(changes, "update", write_batch)

    def fold_into(
        self,
        table: Table,
        changes: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> StreamingQuery:
        """Combine each micro-batch with a small ``table`` using ``merge`` and overwrite the table.

        The table's note records the last load ID, so a replayed micro-batch is not applied twice
        and a stream that is reset starts from an empty table.
        """
        warehouse = self._warehouse

        def write_batch(batch_df: DataFrame, epoch_id: int) -> None:
            manifest = warehouse.manifest(table)
            load_id = self.load_id(epoch_id)
            if manifest.note == load_id._asdict():
                _force_state_update(batch_df)
                return
            stored_df = warehouse.read(table, manifest)
            base_df = (
                stored_df
                if manifest.note.get("writer") == load_id.writer
                else stored_df.limit(0)
            )
            warehouse.replace(table, merge(base_df, batch_df), load_id._asdict())

        return self.start(changes, "update", write_batch)


@contextmanager
def stopped_afterwards(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop ``query`` when the block exits, even if it raises."""
    try:
        yield query
    finally:
        query.stop()


def _force_state_update(batch_df: DataFrame) -> None:
    """Evaluate an already committed micro-batch, since its state is updated only when computed."""
    batch_df.write.format("noop").mode("append").save()
