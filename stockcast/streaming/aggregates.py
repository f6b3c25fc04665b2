"""Running totals kept current while ledger rows stream in.

Each job is a stateful streaming aggregation in update mode: the state store
(under the query's checkpoint) holds the running totals per key, so a
restart resumes them.  Every micro-batch writes the keys it changed, with
their new totals, into its own ``changes/batch_id=N`` folder; a retried batch
rewrites the same folder.  Every ``FOLD_AFTER`` batches the newest row per key is
written to a ``totals/before=N`` folder, and readers go on from there: reading the
totals costs a row per key and a few batches, however long the stream has run.

No watermark is used: the totals never close, because a late posting for an
earlier year must still update that year.  The state therefore grows with
the number of keys (parts x years, parts), not with the number of rows.  Only
the forecast also keeps every record of its years, to count repeats once.  State
is held in RocksDB, on the executors' disks, so that it may outgrow their memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stockcast.config import DEFAULT_CONFIG, ForecastConfig
from stockcast.functions.columns import eligible_part, year_window
from stockcast.operators.demand import yearly_columns
from stockcast.operators.service import finish_service_stats, service_moments, weighted_issues
from stockcast.sources.files import exists, list_names, make_dirs
from stockcast.sources.schemas import INVOICES_SCHEMA, LEDGER_SCHEMA, RECORD_COLUMNS


def ledger_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Stored ledger rows arriving as Parquet files in ``folder``."""
    return (spark.readStream.schema(LEDGER_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


#: Batches whose changes are folded into the totals at once.
FOLD_AFTER = 20

_STATE = "spark.sql.streaming.stateStore"
#: How state is kept, unless the session says otherwise: on disk, with bounded memory for all stores of an
#: executor; a batch saves what it changed.
STATE_SETTINGS = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state as ``STATE_SETTINGS`` say; a
    stream takes the session's settings along when it starts."""
    added = [k for k in STATE_SETTINGS if spark.conf.get(k, None) is None]
    for key in added:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest batch for every key."""
    values = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def _changes(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """The last complete totals and the changes after them."""
    schema = StructType([*schema.fields, StructField("batch_id", LongType())])
    folded = [n for n in list_names(spark, f"{out_dir}/totals", dirs=True) if exists(spark, f"{out_dir}/totals/{n}/_SUCCESS")]
    last = max(folded, key=lambda n: int(n.partition("=")[2]), default=None)
    first_left = int(last.partition("=")[2]) if last else 0
    changes = spark.read.schema(schema).parquet(f"{out_dir}/changes").where(F.col("batch_id") >= first_left)
    return changes.unionByName(spark.read.schema(schema).parquet(f"{out_dir}/totals/{last}")) if last else changes


def changelog_writer(out_dir: str, keys: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % FOLD_AFTER == 0:
            _newest(_changes(batch.sparkSession, out_dir, batch.schema), keys).write.mode("overwrite").parquet(f"{out_dir}/totals/before={batch_id}")
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{out_dir}/changes"))
    return write


def start_changelog(agg: DataFrame, keys: list[str], out_dir: str, checkpoint: str, available_now: bool = True):
    make_dirs(agg.sparkSession, f"{out_dir}/changes")  # so that totals can be read before the first row arrives
    writer = (agg.writeStream.outputMode("update").foreachBatch(changelog_writer(out_dir, keys))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_on_disk(agg.sparkSession):
        return writer.start()


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def current_totals(spark: SparkSession, out_dir: str, keys: list[str], schema: StructType) -> DataFrame:
    """The newest value of every key in a change log of totals with the given
    schema; no rows if nothing has arrived."""
    return _newest(_changes(spark, out_dir, schema), keys).select(*schema.names)


def annual_issue_totals(issues: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Streaming totals of issue quantity and rows per part and year."""
    return (issues.where(year_window("txn_date", cfg.first_year, cfg.n_years))
            .groupBy("part_id", F.year("txn_date").cast("int").alias("year"))
            .agg(F.sum("original_qty").alias("demand"), F.count(F.lit(1)).alias("movements")))


def start_annual_demand(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                        cfg: ForecastConfig = DEFAULT_CONFIG, available_now: bool = True, files_per_batch: int = 1):
    return start_changelog(annual_issue_totals(ledger_stream(spark, source, files_per_batch), cfg), ["part_id", "year"], out_dir, checkpoint,
                           available_now)


def current_annual_demand(spark: SparkSession, out_dir: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    return current_totals(spark, out_dir, ["part_id", "year"], annual_issue_totals(no_rows(spark, LEDGER_SCHEMA), cfg).schema)


def streaming_service_moments(issues: DataFrame, invoices: DataFrame) -> DataFrame:
    """Weighted service moments per part from streaming issues joined to the
    static invoice multiplicities (a stream-static left join)."""
    return service_moments(weighted_issues(issues, invoices))


def start_service_stats(spark: SparkSession, source: str, invoices: DataFrame, out_dir: str, checkpoint: str,
                        available_now: bool = True, files_per_batch: int = 1):
    return start_changelog(streaming_service_moments(ledger_stream(spark, source, files_per_batch), invoices), ["part_id"],
                           out_dir, checkpoint, available_now)


def current_service_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    moments = streaming_service_moments(no_rows(spark, LEDGER_SCHEMA), no_rows(spark, INVOICES_SCHEMA))
    return finish_service_stats(current_totals(spark, out_dir, ["part_id"], moments.schema))


def distinct_yearly_demand(issues: DataFrame, adjustments: DataFrame,
                           cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Streaming yearly demand per eligible part over the distinct union of
    the issue and adjustment streams: a record seen twice, in any batch or
    either stream, counts once (the de-duplication state holds the records
    of the forecast window)."""
    union = (issues.select(*RECORD_COLUMNS).unionByName(adjustments.select(*RECORD_COLUMNS))
             .where(year_window("txn_date", cfg.first_year, cfg.n_years) & eligible_part("part_id", cfg)))
    return yearly_columns(union.dropDuplicates(RECORD_COLUMNS), cfg, "sale_")


def start_stock_forecast(spark: SparkSession, issues_source: str, adjustments_source: str, out_dir: str,
                         checkpoint: str, cfg: ForecastConfig = DEFAULT_CONFIG, available_now: bool = True,
                         files_per_batch: int = 1):
    agg = distinct_yearly_demand(ledger_stream(spark, issues_source, files_per_batch),
                                 ledger_stream(spark, adjustments_source, files_per_batch), cfg)
    return start_changelog(agg, ["part_id"], out_dir, checkpoint, available_now)


def current_yearly_demand(spark: SparkSession, out_dir: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """The yearly totals behind the streaming forecast."""
    none = no_rows(spark, LEDGER_SCHEMA)
    return current_totals(spark, out_dir, ["part_id"], distinct_yearly_demand(none, none, cfg).schema)
