"""Streaming sink that applies each micro-batch to the warehouse exactly once."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardrecon.storage.scratch import job_scope
from cardrecon.storage.warehouse import Snapshot, Transaction, Warehouse

# Reports can arrive arbitrarily late, so state is never evicted and must be able to exceed the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame], object],
    every: str | None = None,
    after_batch: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Start the streaming job `name`, or resume it from its checkpoint.

    `every` is the trigger interval, such as "5 minutes"; if omitted, the job processes all
    available data and stops. A batch's changes and ID are committed atomically, so a batch
    replayed after a restart is detected and skipped. `after_batch` also runs for skipped batches.
    """
    spark = warehouse.spark
    last_batch_key = f"{name}.last_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as txn:
            last_batch_id = txn.marks.get(last_batch_key, -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"the checkpoint of {name} is older than the warehouse"
                )
            if batch_id == last_batch_id:
                # Spark commits a batch's state only after all of its rows have been consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                apply_batch(txn, batch_df)
                txn.marks[last_batch_key] = batch_id

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with job_scope(spark):
            commit_batch(batch_df, batch_id)
            if after_batch:
                after_batch()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # Use one state partition per core: the count is fixed on the first run and never adapts.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with _apply_default_conf(spark, _ROCKSDB_STATE_STORE_CONF | shuffle_conf):
        return writer.option(
            "checkpointLocation", f"{warehouse.root}/_streams/{name}"
        ).start()


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, so a stream copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class MergeOnReadTable:
    """A large table with one current row per key, where each batch updates only a few keys.

    Batches append only changed rows, and reads select the latest row per key. The table is
    compacted once it reaches `most_appends` folders, which keeps reads cheap.
    """

    name: str
    keys: Sequence[str]
    schema: str
    most_appends: int = 64

    def create(self, txn: Transaction) -> None:
        """Create the table in the warehouse if it does not exist."""
        txn.create(self.name, f"{self.schema}, changed_in bigint")

    def upsert(self, txn: Transaction, updates_df: DataFrame) -> DataFrame:
        """Upsert rows, which must be unique by key, and return a scan of the written rows."""
        if len(txn.tables[self.name].folders) >= self.most_appends:
            compacted_df = self.read(txn).withColumn("changed_in", F.lit(txn.version))
            txn.overwrite(self.name, compacted_df)
        return txn.append(
            self.name, updates_df.withColumn("changed_in", F.lit(txn.version + 1))
        )

    def read(self, snapshot: Snapshot, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally restricted to the keys in `only`."""
        changes_df = snapshot.read(self.name)
        if only is not None:
            changes_df = changes_df.join(only, list(self.keys), "left_semi")
        value_struct = F.struct(*changes_df.drop(*self.keys, "changed_in").columns)
        latest_df = changes_df.groupBy(*self.keys).agg(
            F.max_by(value_struct, "changed_in").alias("row")
        )
        return latest_df.select(*self.keys, "row.*")
