"""Structured Streaming jobs over the record table.

Every job reads records as a file stream, keeps its state in a checkpoint
folder, and adds each micro-batch through ``foreachBatch`` to a table
(:func:`add_batch`).  A batch replayed after a failure runs and is written
again; readers take one complete attempt of each batch
(:func:`read_batches`), so restarts neither lose nor repeat rows and nothing
is ever deleted.  :func:`latest_rows` gives the newest row per key.

Aggregations run in update mode without a watermark, so late rows are
counted in their own buckets, whatever their lateness; state then holds one
row per key (a template, pattern or bucket), never input rows.  Pass a
``watermark`` to bound state when late data may be dropped.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logsift.functions.gateway import HTTP, label_gateway
from logsift.functions.text import ENVOY_SUFFIX, SERVICE_SUFFIX, epoch_seconds, floor_ts, is_usable
from logsift.operators.fold import TemplateMiner
from logsift.operators.matching import match_lines
from logsift.operators.mining import (
    DEFAULT_DEPTH,
    DEFAULT_MAX_CHILDREN,
    DEFAULT_SHARDS,
    DEFAULT_ST,
    merge_templates,
    ship_package,
)
from logsift.operators.records import usable_records, with_masked_lines
from logsift.plans.common import path_exists, run_folder
from logsift.plans.records import TYPED_COLUMNS
from logsift.sources.tables import LOG_RECORDS_SCHEMA, load_table

BATCH = "batch"


def record_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Records read as a stream from Parquet files under ``source`` (a folder or a glob).

    When the files present now arrive in fewer splits than the cluster has
    cores (small files of one row group), each micro-batch is hash-spread on
    the record position so the per-row masking runs on every core; a source
    of many splits is read as it is.
    """
    reader = spark.readStream.schema(LOG_RECORDS_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(source)
    cores = spark.sparkContext.defaultParallelism
    if spark.read.schema(LOG_RECORDS_SCHEMA).parquet(source).rdd.getNumPartitions() < cores:
        stream = stream.repartition(cores, "source_file", "file_row")
    return stream


def table_source(base: str) -> str:
    """Stream source path of a folder's record table (a glob, so a single file works too)."""
    return f"{base.rstrip('/')}/log_records.parque[t]"


def add_batch(df: DataFrame, table: str, batch_id: int, then: Callable[[DataFrame, int], None] | None = None) -> None:
    """Add a micro-batch to ``table``; ``then`` gets the stored rows before they are published.

    The rows go to a folder of this attempt alone.  One small row in ``table/done``
    publishes the attempt, so a write that stopped half-way is never read.
    """
    spark, attempt = df.sparkSession, f"a{uuid.uuid4().hex}"
    rows = f"{table}/rows/{BATCH}={batch_id}/attempt={attempt}"
    df.write.parquet(rows)
    if then is not None:
        then(spark.read.schema(df.schema).parquet(rows), batch_id)
    mark = spark.range(1).select(F.lit(batch_id).cast("long").alias(BATCH), F.lit(attempt).alias("attempt"))
    mark.coalesce(1).write.mode("append").parquet(f"{table}/done")


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The published rows of ``table`` and their ``batch``, each batch once; none if nothing was published."""
    schema = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType()), T.StructField("attempt", T.StringType())])
    if not path_exists(spark, f"{table}/done"):
        return spark.createDataFrame([], schema).drop("attempt")
    done = spark.read.schema(f"{BATCH} long, attempt string").parquet(f"{table}/done")
    done = done.groupBy(BATCH).agg(F.min("attempt").alias("attempt"))
    rows = spark.read.schema(schema).parquet(f"{table}/rows")
    return rows.join(done, [BATCH, "attempt"], "left_semi").select(*[f.name for f in schema.fields if f.name != "attempt"])


def latest_rows(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest row per key of an update table."""
    values = [c for c in table.columns if c not in (*keys, BATCH)]
    newest = table.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_newest"))
    return newest.select(*[c if c in keys else F.col("_newest")[c].alias(c) for c in table.columns if c != BATCH])


def run_until_done(
    sdf: DataFrame, checkpoint: str, table: str, mode: str = "update", then: Callable[[DataFrame, int], None] | None = None
) -> DataFrame:
    """Process everything available (in as many micro-batches as the source allows), stop, and read ``table``."""
    q = (
        sdf.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: add_batch(df, table, batch_id, then))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return read_batches(sdf.sparkSession, table, sdf.schema)


# ---------------------------------------------------------------- gateway patterns


def gateway_pattern_counts_stream(records: DataFrame) -> DataFrame:
    """Streaming lines per (env, call pattern) over usable gateway rows."""
    df = records.filter(F.col("log_name").endswith(ENVOY_SUFFIX) & is_usable("value"))
    return label_gateway(df).groupBy("env", "pattern").agg(F.count(F.lit(1)).alias("lines"))


def gateway_pattern_counts_into(spark: SparkSession, source: str, root: str, max_files: int | None = None) -> DataFrame:
    """Run the pattern-count stream over ``source`` with state and table under ``root``; the current counts."""
    sdf = gateway_pattern_counts_stream(record_stream(spark, source, max_files))
    return latest_rows(run_until_done(sdf, f"{root}/checkpoint", f"{root}/table"), ["env", "pattern"])


def streaming_gateway_pattern_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per-pattern gateway line counts kept by a checkpointed stream; the final table."""
    return gateway_pattern_counts_into(spark, table_source(base), run_folder(spark, "gateway-pattern-counts"))


# ---------------------------------------------------------------- error share


def error_share_stream(records: DataFrame, width: int = 300) -> DataFrame:
    """Streaming HTTP error share per (env, 5-minute window)."""
    df = records.filter(F.col("log_name").endswith(ENVOY_SUFFIX) & is_usable("value"))
    df = label_gateway(df).withColumn("_s", epoch_seconds("timestamp"))
    df = df.filter((F.col("kind") == HTTP) & F.col("status").isNotNull() & F.col("_s").isNotNull())
    out = df.groupBy("env", floor_ts("_s", width).alias("window")).agg(
        F.count(F.lit(1)).alias("with_status"), F.count_if(F.col("status").try_cast("int") >= 400).alias("errors")
    )
    return out.withColumn("error_share", F.col("errors") / F.col("with_status"))


def error_share_into(spark: SparkSession, source: str, root: str, max_files: int | None = None) -> DataFrame:
    sdf = error_share_stream(record_stream(spark, source, max_files))
    return latest_rows(run_until_done(sdf, f"{root}/checkpoint", f"{root}/table"), ["env", "window"])


def streaming_error_share(spark: SparkSession, base: str) -> DataFrame:
    """Five-minute HTTP error shares per environment kept by a checkpointed stream."""
    return error_share_into(spark, table_source(base), run_folder(spark, "error-share"))


# ---------------------------------------------------------------- catalogue matching


def catalog_window_stream(records: DataFrame, catalog: DataFrame, width: int = 300) -> DataFrame:
    """Streaming line counts per (env, log_type, template, 5-minute window)."""
    df = with_masked_lines(usable_records(records)).withColumn("_s", epoch_seconds("timestamp"))
    df = df.filter(F.col("_s").isNotNull())
    labelled = match_lines(df, catalog, tokens=F.col("tokens"))
    return labelled.groupBy("env", "log_type", "template_id", floor_ts("_s", width).alias("window")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def catalog_matching_into(
    spark: SparkSession, source: str, catalog: DataFrame, root: str, max_files: int | None = None
) -> DataFrame:
    sdf = catalog_window_stream(record_stream(spark, source, max_files), catalog)
    return latest_rows(run_until_done(sdf, f"{root}/checkpoint", f"{root}/table"), ["env", "log_type", "template_id", "window"])


def streaming_catalog_matching(spark: SparkSession, base: str) -> DataFrame:
    """Five-minute line counts per catalogue template kept by a checkpointed stream."""
    cat = load_table(spark, base, "template_catalog")
    return catalog_matching_into(spark, table_source(base), cat, run_folder(spark, "catalog-matching"))


# ---------------------------------------------------------------- new line alerts


def unmatched_line_stream(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Streaming first time and row count of every masked line no template covers."""
    df = with_masked_lines(usable_records(records))
    df = df.withColumn("ts", F.timestamp_seconds(epoch_seconds("timestamp")))
    labelled = match_lines(df, catalog, tokens=F.col("tokens")).filter(F.col("template_id").isNull())
    out = labelled.groupBy("log_type", "line").agg(
        F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("lines"), F.max("n_tokens").alias("_n")
    )
    return out.filter(F.col("_n") > 0).drop("_n")


def alert_once(alerts: str) -> Callable[[DataFrame, int], None]:
    """Add lines that no earlier batch alerted to the ``alerts`` table (keyed by log_type and line)."""

    def write(df: DataFrame, batch_id: int) -> None:
        new = df.select("log_type", "line", "first_ts")
        earlier = read_batches(df.sparkSession, alerts, new.schema).filter(F.col(BATCH) < batch_id)
        add_batch(new.join(earlier, ["log_type", "line"], "left_anti"), alerts, batch_id)

    return write


def new_line_alerts_into(
    spark: SparkSession, source: str, catalog: DataFrame, root: str, max_files: int | None = None
) -> DataFrame:
    """Run the alert stream; alerts go to ``root/alerts`` once per line, counts to ``root/table``."""
    sdf = unmatched_line_stream(record_stream(spark, source, max_files), catalog)
    counts = run_until_done(sdf, f"{root}/checkpoint", f"{root}/table", then=alert_once(f"{root}/alerts"))
    return latest_rows(counts, ["log_type", "line"])


def streaming_new_line_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Lines no catalogue template covers, alerted once as they first appear; first time and rows."""
    cat = load_table(spark, base, "template_catalog")
    return new_line_alerts_into(spark, table_source(base), cat, run_folder(spark, "new-line-alerts"))


# ---------------------------------------------------------------- ingest


def typed_record_stream(records: DataFrame) -> DataFrame:
    """Usable typed records, each file position once (stateful de-duplication)."""
    df = usable_records(records).withColumn("ts", F.timestamp_seconds(epoch_seconds("timestamp")))
    return df.dropDuplicates(["source_file", "file_row"]).select(*TYPED_COLUMNS)


def rejected_record_stream(records: DataFrame) -> DataFrame:
    """Rows left out of the typed table, with ``no_value`` or ``unknown_type``."""
    typed = F.col("log_name").endswith(ENVOY_SUFFIX) | F.col("log_name").endswith(SERVICE_SUFFIX)
    reason = F.when(~is_usable("value"), F.lit("no_value")).when(typed.isNull() | ~typed, F.lit("unknown_type"))
    return records.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def log_ingest_into(spark: SparkSession, source: str, root: str, max_files: int | None = None) -> DataFrame:
    """Ingest into ``root/table`` (typed rows, once per file position) and ``root/quarantine``."""
    stream = record_stream(spark, source, max_files)
    run_until_done(rejected_record_stream(stream), f"{root}/quarantine-checkpoint", f"{root}/quarantine", mode="append")
    return run_until_done(typed_record_stream(stream), f"{root}/checkpoint", f"{root}/table", mode="append").drop(BATCH)


def streaming_log_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Ingest records into the typed table exactly once per file position; the final table."""
    return log_ingest_into(spark, table_source(base), run_folder(spark, "log-ingest"))


# ---------------------------------------------------------------- template mining


MINED_SCHEMA = T.StructType(
    [
        T.StructField("log_type", T.StringType()),
        T.StructField("n_tokens", T.IntegerType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("template", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("st", T.DoubleType()),
    ]
)
STATE_SCHEMA = T.StructType([T.StructField("miner", T.StringType())])


def mining_state_fn(depth: int, max_children: int, st: float, auto_st: bool):
    """The state function of a (log_type, n_tokens, shard): fold the batch's lines, emit changed templates.

    A batch's equal lines are counted first and then folded heaviest first, so memory
    holds its distinct lines and the result does not depend on the order of arrival.
    """

    def update(key, pdfs, state: GroupState):
        log_type, n_tokens, shard = key[0], int(key[1]), int(key[2])
        if n_tokens == 0:
            return
        if state.exists:
            miner = TemplateMiner.from_state(json.loads(state.get[0]), n_tokens, depth, max_children, st, auto_st)
        else:
            miner = TemplateMiner(n_tokens, depth, max_children, st, auto_st)
        weights: Counter[str] = Counter()
        for pdf in pdfs:
            for line, weight in zip(pdf["line"], pdf["weight"]):
                weights[line] += weight
        before = list(zip(miner.count, miner.st, map(tuple, miner.tokens)))
        for line, weight in sorted(weights.items(), key=lambda w: (-w[1], w[0])):
            miner.add(line.split(" "), weight)
        state.update((json.dumps(miner.to_state()),))
        thresholds = miner.st
        now = zip(miner.count, thresholds, map(tuple, miner.tokens))
        changed = [i for i, template in enumerate(now) if i >= len(before) or before[i] != template]
        yield pd.DataFrame(
            {
                "log_type": [log_type] * len(changed),
                "n_tokens": [n_tokens] * len(changed),
                "shard": [shard] * len(changed),
                "ordinal": changed,
                "template": [miner.template(i) for i in changed],
                "count": [miner.count[i] for i in changed],
                "st": thresholds[changed],
            }
        )

    return update


def count_equal_lines(lines: DataFrame) -> DataFrame:
    """Rows with ``weight`` for each Arrow batch of equal rows, so that a frequent line is shuffled as a few rows."""
    schema = f"{', '.join(f'{name} {kind}' for name, kind in lines.dtypes)}, weight long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([([], "count_all")])
            yield from counted.rename_columns([*batch.schema.names, "weight"]).to_batches()

    return lines.mapInArrow(count, schema)


def template_mining_stream(
    records: DataFrame, depth: int = DEFAULT_DEPTH, max_children: int = DEFAULT_MAX_CHILDREN,
    st: float = DEFAULT_ST, auto_st: bool = False, shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Partial templates of each shard of lines, kept in state; emits those that a batch changed.

    Lines are dealt to shards as the batch miner deals them, so a stream read in one
    batch has the same partial templates.
    """
    ship_package()
    lines = with_masked_lines(usable_records(records))
    shard = F.pmod(F.xxhash64("line"), F.lit(shards)).cast("int").alias("shard")
    lines = lines.select("log_type", F.col("n_tokens").cast("int"), shard, "line")
    return count_equal_lines(lines).groupBy("log_type", "n_tokens", "shard").applyInPandasWithState(
        mining_state_fn(depth, max_children, st, auto_st), MINED_SCHEMA, STATE_SCHEMA, "update",
        GroupStateTimeout.NoTimeout,
    )


def template_mining_into(spark: SparkSession, source: str, root: str, max_files: int | None = None, **settings) -> DataFrame:
    """Run the mining stream over ``source`` and merge the shards' current templates."""
    sdf = template_mining_stream(record_stream(spark, source, max_files), **settings)
    partials = run_until_done(sdf, f"{root}/checkpoint", f"{root}/table")
    return merge_templates(latest_rows(partials, ["log_type", "n_tokens", "shard", "ordinal"]))


def streaming_template_mining(spark: SparkSession, base: str) -> DataFrame:
    """Templates per log type kept current by a checkpointed stream; the final templates."""
    return template_mining_into(spark, table_source(base), run_folder(spark, "template-mining"))
