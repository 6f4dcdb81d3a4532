"""Spark session configuration and the shared directory for intermediate job results."""

import tempfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import assayhouse
from assayhouse.sources import files

REQUIRED_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # JSON objects may contain duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Joins rely on adaptive query execution (AQE) to split partitions skewed by hot keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Applied to every session, unless it already sets the option.
DEFAULT_SPARK_CONF = {
    # Spark chooses broadcast joins by file size, but text data is about ten times larger in memory.
    "spark.sql.sources.fileCompressionFactor": "10",
    # Prefer shuffled hash join to sort-merge join when every partition of one side fits within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Tables have one directory per write or day. Listing this few on the driver is faster than running a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Limit Arrow batches sent to Python workers by byte size, regardless of text length.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Keep streaming state off-heap, and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Applied only to sessions that the library starts.
RECOMMENDED_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # No job adds classes to its session, so executors can skip remote class lookups during code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Jobs run many small query plans that reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "assayhouse", settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended configuration, extended or overridden by ``settings``."""
    options = RECOMMENDED_SPARK_CONF | (settings or {})
    return configure_session(
        SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Configure an existing session. The library's readers call this automatically."""
    for name, value in REQUIRED_SPARK_CONF.items():
        spark.conf.set(name, value)
    for name, value in DEFAULT_SPARK_CONF.items():
        spark.conf.set(name, spark.conf.get(name, value))
    # Serialize Python helpers with each task, so executors do not need the package installed.
    cloudpickle.register_pickle_by_value(assayhouse)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = files.create_temp_dir(spark, tempfile.gettempdir())
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path in the shared directory. It is deleted when the application exits."""
    return files.join(files.create_temp_dir(spark, get_shared_dir(spark)), "data")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``frame`` to a new Parquet directory, by default under the shared one, and read it back.

    Unlike a checkpoint, the result has size statistics and supports column pruning. Spark can therefore
    broadcast it when it is small, without first shuffling the large side of the join.
    """
    spark = frame.sparkSession
    folder = folder or new_scratch_path(spark)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. It has size statistics and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results once all have finished."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
