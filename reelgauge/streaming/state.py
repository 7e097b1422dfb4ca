"""State store configuration for streaming queries."""

from pyspark.sql import SparkSession

from reelgauge.session import apply_default_settings

ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only each batch's changelog instead of a full state snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Share one memory limit across an executor's state stores, and disable disk preallocation.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def enable_rocksdb_state_store(spark: SparkSession) -> None:
    """Configure RocksDB as the default state store.

    Call this before a query first starts, as its checkpoint pins the provider from then on.
    """
    apply_default_settings(spark, ROCKSDB_STATE_STORE_CONFIG)
