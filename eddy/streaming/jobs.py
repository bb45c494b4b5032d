"""Streaming jobs: sources, per-batch writers and the job definitions.

Sinks are files with a checkpoint, so a stopped query resumes from the last
committed micro-batch with nothing lost or repeated: the file sink commits
its output with the batch, and ``foreachBatch`` writers below overwrite a
folder named after the batch id, which makes a replayed batch idempotent.
Jobs take a trigger; production runs use a processing-time interval
(``{"processingTime": "6 seconds"}``), tests ``{"availableNow": True}``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.functions.text import tokenize
from eddy.operators.rolling import ArgBest, Count, First, Max, Sum
from eddy.functions.parse import keep_where
from eddy.plans.kafka import TOPIC, decoded_readings, kafka_lines, keyed_readings, rejects_of
from eddy.plans.lines import parsed_readings, with_output
from eddy.plans.sensors import aggregates_view, all_aggregates, high_temp_warnings, latest_state
from eddy.operators.routing import tag_by_threshold
from eddy.sources.kafka import read_kafka
from eddy.sources.text_files import read_lines
from eddy.streaming.state import rolling_batches
from eddy.streaming.store import keep_newest, stored_rows

BatchWriter = Callable[[DataFrame, int], None]
DEFAULT_TRIGGER = {"processingTime": "6 seconds"}
#: Tasks that list a watched folder's subfolders and files.
LISTING_TASKS = 32


# -- starting queries ------------------------------------------------------------------


def start_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Append the stream to files under ``path``, exactly once, checkpointed at ``checkpoint``."""
    writer = df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.outputMode("append").trigger(**(trigger or DEFAULT_TRIGGER)).start()


def per_batch_folders(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that puts batch ``n`` into ``path/batch_id=n``, replacing it on replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")

    return write


def per_batch_outputs(
    derive: Callable[[DataFrame], DataFrame], path: str, fmt: str = "parquet"
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer of several outputs from one pass over each micro-batch.

    ``derive`` tags every row of all outputs in the column ``output``. One
    partitioned write puts them into ``path/batch_id=n/output=<name>``, which
    replaces the whole batch on replay.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        derive(batch).write.mode("overwrite").partitionBy("output").format(fmt).save(f"{path}/batch_id={batch_id}")

    return write


def start_batches(
    df: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``write`` on every micro-batch, checkpointed at ``checkpoint``."""
    return (
        df.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


# -- sources ---------------------------------------------------------------------------


def watch_text_files(spark: SparkSession, folder: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """A stream naming the files that arrive anywhere under ``folder``, one row per file.

    Only file names are listed (the ``binaryFile`` source reads no content
    unless asked); which files were seen is kept in the query's checkpoint, so
    a file is delivered once across restarts.

    Spark would list every subfolder, and later every new file, in a task of its
    own, and each task reports to the driver. The session's listing is therefore
    limited to ``LISTING_TASKS`` tasks, for as long as the stream may run.
    """
    limit = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    spark.conf.set(limit, str(min(LISTING_TASKS, int(spark.conf.get(limit)))))
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema).option("recursiveFileLookup", "true")
    return reader.option("maxFilesPerTrigger", str(max_files_per_trigger)).load(folder).select("path")


def lines_of_new_files(batch: DataFrame) -> DataFrame:
    """``(path, line_no, value)`` of the files of a micro-batch of :func:`watch_text_files`.

    The files are read with exact line numbers (see
    :func:`eddy.sources.text_files.read_lines`). A micro-batch names at most
    ``maxFilesPerTrigger`` files, so collecting the names is bounded.
    """
    files = [r[0] for r in batch.select("path").collect()]
    spark = batch.sparkSession
    if not files:
        return spark.createDataFrame([], "path string, line_no bigint, value string")
    return read_lines(spark, files)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines read from a TCP socket as a client, with their arrival time.

    The socket carries no positions and cannot be replayed, so a restart
    cannot recover lines that arrived while the query was down; use a file or
    Kafka source where that matters.
    """
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", str(port))
        .option("includeTimestamp", "true")
        .load()
    )


# -- job definitions ---------------------------------------------------------------------


def rolling_readings(out: str, states: str, **kw) -> BatchWriter:
    """All rolling aggregates per sensor, one row per reading of the stream, as the batch job gives them."""
    write = per_batch_folders(out)
    return rolling_batches("id", ["seq"], all_aggregates(["seq"]), states, lambda df, n: write(aggregates_view(df), n), **kw)


def rolling_latest_max(out: str, states: str, **kw) -> BatchWriter:
    """Each reading's own timestamp with its sensor's highest temperature so far."""
    write = per_batch_folders(out)
    view = lambda df: df.select("seq", "id", "timestamp", F.col("highest").alias("temperature"))
    return rolling_batches("id", ["seq"], {"highest": Max("temperature")}, states, lambda df, n: write(view(df), n), **kw)


def rolling_sum(out: str, states: str, **kw) -> BatchWriter:
    """The running sum per reading, carrying the sensor's first timestamp."""
    write = per_batch_folders(out)
    aggs = {"first": First({"timestamp": F.col("timestamp")}), "total": Sum("temperature")}
    view = lambda df: df.select("seq", "id", "first.timestamp", F.col("total").alias("temperature"))
    return rolling_batches("id", ["seq"], aggs, states, lambda df, n: write(view(df), n), **kw)


def rolling_max_by(out: str, states: str, **kw) -> BatchWriter:
    """The record holding the sensor's highest temperature so far, per reading."""
    write = per_batch_folders(out)
    record = {"best_seq": F.col("seq"), "timestamp": F.col("timestamp"), "temperature": F.col("temperature")}
    view = lambda df: df.select("seq", "id", "best.*")
    return rolling_batches("id", ["seq"], {"best": ArgBest("temperature", record)}, states, lambda df, n: write(view(df), n), **kw)


def kafka_latest_max(out: str, states: str, topic: str = TOPIC, **kw) -> BatchWriter:
    """Per parsed, keyed message of a Kafka stream: key, own timestamp and the key's highest temperature.

    Order within a key is (partition, offset); a key stays in one partition.
    """
    write = per_batch_folders(out)
    rows = lambda messages: keyed_readings(decoded_readings(messages, topic))
    view = lambda df: df.withColumn("temperature", F.col("highest")).drop("highest")
    order = ["partition", "offset"]
    return rolling_batches("key", order, {"highest": Max("temperature")}, states, lambda df, n: write(view(df), n), rows, **kw)


def running_word_counts(write: BatchWriter, states: str, order: str = "line_id", value: str = "value", **kw) -> BatchWriter:
    """``(order, pos, word, cnt)`` for every word on a stream of lines, counts continuing across batches."""
    rows = lambda lines: tokenize(lines.select(order, value), value, [order])
    put = lambda df, n: write(df.select(order, "pos", "word", "cnt"), n)
    return rolling_batches("word", [order, "pos"], {"cnt": Count()}, states, put, rows, **kw)


def word_count_updates(lines: DataFrame, value: str = "value") -> DataFrame:
    """Each word's total count so far; in update mode only changed words are emitted per batch."""
    tokens = tokenize(lines.select(value), value, [])
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def sensor_state_updates(readings: DataFrame) -> DataFrame:
    """Each sensor's rolling state; in update mode only changed sensors are emitted per batch."""
    return latest_state(readings)


def parsed_outputs(files: DataFrame) -> DataFrame:
    """Readings and rejects of the files that a micro-batch of :func:`watch_text_files` names."""
    return with_output(parsed_readings(lines_of_new_files(files)))


def decoded_outputs(messages: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Readings and rejects of a micro-batch of Kafka messages."""
    return with_output(decoded_readings(messages, topic))


#: A stored reading's key, and what tells which message is newer.
STORE_KEY, STORE_ORDER = ["id", "timestamp"], ["sent", "partition", "offset"]


def sensor_store(store: str, rejects: str, topic: str = TOPIC) -> BatchWriter:
    """Keep one reading per sensor and time in the folder ``store``, from the newest message for it.

    Messages that give no reading go to the folder ``rejects``.
    """
    keep, set_aside = keep_newest(store, STORE_KEY, STORE_ORDER), per_batch_folders(rejects)

    def update(messages: DataFrame, batch_id: int) -> None:
        decoded = decoded_readings(messages, topic).persist()
        set_aside(rejects_of(decoded), batch_id)
        keep(keep_where(decoded, F.col("ok"), [*STORE_KEY, "temperature", *STORE_ORDER]), batch_id)
        decoded.unpersist()

    return update


def stored_readings(spark: SparkSession, store: str) -> DataFrame:
    """The readings that :func:`sensor_store` keeps, as they stand."""
    return stored_rows(spark, store, STORE_KEY, STORE_ORDER).select("id", "timestamp", "temperature", "partition", "offset")


def print_topic(
    spark: SparkSession, brokers: str, topic: str, group: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Print every value of a Kafka topic, from the latest offsets on, as ``kafka> value``."""
    lines = kafka_lines(read_kafka(spark, brokers, topic, group), topic).select(F.col("line").alias("value"))
    writer = lines.writeStream.format("console").option("checkpointLocation", checkpoint).option("truncate", "false")
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def connect_warnings(readings: DataFrame) -> DataFrame:
    """Warnings for high readings and normal rows for low ones, merged (stateless)."""
    return high_temp_warnings(readings, ["seq", "id"])


def tagged(readings: DataFrame) -> DataFrame:
    """Readings tagged high or low at 30 degrees, for a sink partitioned by tag."""
    return tag_by_threshold(readings, "temperature", 30.0)


def count_lines(counts: DataFrame) -> DataFrame:
    """``(word,count)`` lines."""
    return counts.select(F.concat(F.lit("("), "word", F.lit(","), F.col("cnt").cast("string"), F.lit(")")).alias("value"))


def print_counts(counts: DataFrame, batch_id: int) -> None:
    """Print ``(word,count)`` lines to the console."""
    count_lines(counts).write.format("console").option("truncate", "false").mode("append").save()


def socket_word_count(
    spark: SparkSession, host: str, port: int, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Word count over a socket: running counts per word, printed to the console, checkpointed.

    Lines are ordered by arrival time. Checkpoints are taken with every
    micro-batch (every 6 seconds by default).
    """
    count = running_word_counts(print_counts, f"{checkpoint}/counts", order="timestamp")
    return start_batches(socket_lines(spark, host, port), count, checkpoint, trigger)


def latest_updates(updates: DataFrame, key: str, by: str) -> DataFrame:
    """From the updates an update-mode job wrote, the one per key with the greatest ``by``.

    Each key has at most one update per micro-batch, so a key's group is
    bounded by the number of batches.
    """
    w = Window.partitionBy(key).orderBy(F.col(by).desc_nulls_last())
    return updates.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
