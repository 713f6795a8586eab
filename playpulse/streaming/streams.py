"""The streaming jobs.

All jobs share one shape: `readStream` over a table folder -> transformations ->
`writeStream.foreachBatch` into an output folder, with the checkpoint at
`<out>/_checkpoints/<job>`. Pass `available_now=True` to process what is there
and stop (a scheduled incremental run); otherwise a processing-time trigger
keeps the query running.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from playpulse.functions.numeric import DEFAULT_SHARE, GROSS_TYPE, gross_sum, net_of
from playpulse.functions.payload import COIN_CURRENCIES, is_currency_grant, payload_cost, payload_currency
from playpulse.functions.time import ALL_DAYS, DateRange, date_of_millis, date_of_seconds
from playpulse.operators import economy, ingest, players, sessions
from playpulse.plans import storage
from playpulse.sources.schemas import RAW_EVENTS, SCHEMAS
from playpulse.sources.tables import table_path

CLEAN = "raw_events_clean"
QUARANTINE = "raw_events_quarantine"
SESSIONS = "session_summaries"
SESSION_SUMMARIES = "event_user long, b long, lo long, hi long, n long, period date, batch_id long"
BATCH_COL = "batch_id"
# Stored clean events carry the id of the batch that wrote them.
STORED_EVENTS = StructType(RAW_EVENTS.fields + [StructField(BATCH_COL, LongType(), True)])


def read_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table with its declared schema.

    A table stored as a folder is streamed as it is; a table stored as one file
    is streamed from the folder that holds it, filtered to that file name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base, name)
    if storage.is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
    return reader.parquet(path)


def checkpoint_of(out: str, job: str) -> str:
    return f"{out.rstrip('/')}/_checkpoints/{job}"


def _start(stream: DataFrame, out: str, job: str, handler, available_now: bool, mode: str = "update") -> StreamingQuery:
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_of(out, job))
        .foreachBatch(handler)
        .queryName(f"{job}_{abs(hash(out)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name} failed: {err}")


# ---------------------------------------------------------------- ingest


def ingest_batch(spark: SparkSession, out: str):
    """The per-batch handler of the raw event ingest.

    Quarantined rows of batch b go to partition batch_id=b. Clean rows are
    de-duplicated within the batch and against events already stored by
    earlier batches for the same storage days (copies share their day), then
    written to (day, batch_id=b). The batch's days, a few dates, are fetched
    first and prune the stored events as literals. A replayed batch replaces
    its own output, so after a stop nothing is lost or written twice.
    """
    clean_path = table_path(out, CLEAN)
    quarantine_path = table_path(out, QUARANTINE)

    def handle(batch: DataFrame, batch_id: int) -> None:
        bad = ingest.quarantined_events(batch).withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        storage.overwrite_partitions(bad, quarantine_path, BATCH_COL)
        fresh = ingest.clean_events(batch)
        if storage.path_exists(spark, clean_path):
            stored = (
                spark.read.schema(STORED_EVENTS)
                .parquet(clean_path)
                .where(F.col(BATCH_COL) != batch_id)
                .select("day", "event_id")
            )
            days = [r["day"] for r in batch.select("day").distinct().collect()]
            fresh = fresh.join(stored.where(F.col("day").isin(days)), ["day", "event_id"], "left_anti")
        storage.overwrite_partitions(fresh.withColumn(BATCH_COL, F.lit(batch_id).cast("long")), clean_path, "day", BATCH_COL)

    return handle


def with_session_summaries(spark: SparkSession, out: str, store):
    """Extend the ingest handler `store`: summarise the clean events that each batch added for its sessions.

    Per player and half hour, a batch leaves the first and last event and their number, by date
    and batch. A replayed batch replaces its own summaries.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        store(batch, batch_id)
        added = spark.read.schema(STORED_EVENTS).parquet(table_path(out, CLEAN)).where(F.col(BATCH_COL) == batch_id)
        rows = sessions.bucket_summaries(added).withColumn("period", date_of_millis(F.col("b") * sessions.SESSION_GAP_MS))
        storage.overwrite_partitions(rows.withColumn(BATCH_COL, F.lit(batch_id).cast("long")), table_path(out, SESSIONS), "period", BATCH_COL)

    return handle


def start_ingest(spark, source, out, available_now=True, max_files_per_trigger=None, session_summaries=False) -> StreamingQuery:
    """Start the ingest. Choose `session_summaries` from the first run on: events stored without them have none."""
    stream = read_stream(spark, source, "raw_events", max_files_per_trigger)
    handler = ingest_batch(spark, out)
    if session_summaries:
        handler = with_session_summaries(spark, out, handler)
    return _start(stream, out, "ingest", handler, available_now, mode="append")


def read_session_lengths(spark: SparkSession, out: str, rng: DateRange | None = ALL_DAYS) -> DataFrame:
    """Daily session lengths from the stored summaries; the events themselves aren't read again."""
    stored = spark.read.schema(SESSION_SUMMARIES).parquet(table_path(out, SESSIONS))
    return sessions.daily_lengths(sessions.stored_sessions(stored, rng))


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    return (
        spark.read.schema(STORED_EVENTS)
        .parquet(table_path(out, CLEAN))
        .select(*RAW_EVENTS.fieldNames())
    )


# ---------------------------------------------------------------- player days


def player_days_batch(spark: SparkSession, out: str):
    """Per batch: upsert the batch's (player, event date) maxima into player_days.

    Late events update the row of their own event date. A replayed batch, or
    one whose swap was stopped half-way, is merged again without any change.
    """
    target = table_path(out, "player_days")
    staging = f"{out.rstrip('/')}/_staging/player_days"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = players.player_days_from_events(batch)
        storage.merge_partitions(spark, rows, target, staging, "day", players.latest_per_day)

    return handle


def start_player_days(spark, source, out, available_now=True, max_files_per_trigger=None) -> StreamingQuery:
    stream = read_stream(spark, source, "raw_events", max_files_per_trigger)
    return _start(stream, out, "player_days", player_days_batch(spark, out), available_now, mode="append")


# ---------------------------------------------------------------- daily aggregates
# Each batch is reduced to summaries that add up, and these are stored by event date and batch.
# Readers add them up. A batch writes only the dates it touches, whatever came before, late events
# count in full, and a replayed batch replaces its own summaries.


def summary_batch(out: str, job: str, summarise):
    path = table_path(out, job)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = summarise(batch).withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        storage.overwrite_partitions(rows, path, "period", BATCH_COL)

    return handle


def active_players(raw_events: DataFrame) -> DataFrame:
    """Each player once per UTC date of event time; a date without known players keeps one row."""
    return raw_events.select(date_of_millis("event_time").alias("period"), "event_user").distinct()


def dau_from_summaries(stored: DataFrame) -> DataFrame:
    return stored.groupBy("period").agg(F.count_distinct("event_user").alias("dau"))


def coins(raw_events: DataFrame, currencies=COIN_CURRENCIES) -> DataFrame:
    purchases = raw_events.where(F.col("event_type") == "purchase")
    cost = payload_cost()
    return purchases.groupBy(date_of_millis("event_time").alias("period")).agg(
        F.sum(F.when(is_currency_grant(), cost)).cast("long").alias("coins_earned"),
        F.sum(F.when(payload_currency().isin(list(currencies)), cost)).cast("long").alias("coins_spent"),
    )


def boosts(currency_stream: DataFrame) -> DataFrame:
    keep_in, value_in = economy.currency_rule(economy.BOOST_IN)
    keep_out, value_out = economy.currency_rule(economy.BOOST_OUT)
    kept = currency_stream.where(keep_in | keep_out)
    return kept.groupBy(date_of_millis("event_time").alias("period")).agg(
        F.sum(F.when(keep_in, value_in)).cast("long").alias("boosts_received"),
        F.sum(F.when(keep_out, value_out)).cast("long").alias("boosts_used"),
    )


def _added_up(*columns: str):
    def read(stored: DataFrame) -> DataFrame:
        return stored.groupBy("period").agg(*[F.sum(c).cast("long").alias(c) for c in columns])

    return read


def payer_totals(payments: DataFrame) -> DataFrame:
    """Per storage date and payer: payment rows and exact gross."""
    return payments.groupBy(date_of_seconds("day").alias("period"), "event_user").agg(
        F.count("*").alias("payments"), gross_sum().alias("gross")
    )


def revenue_from_summaries(stored: DataFrame, share: Decimal | str = DEFAULT_SHARE) -> DataFrame:
    daily = stored.groupBy("period").agg(
        F.sum("payments").cast("long").alias("payments"),
        F.count_distinct("event_user").alias("payers"),
        F.sum("gross").cast(GROSS_TYPE).alias("gross"),
    )
    return daily.withColumn("net", net_of(F.col("gross"), share))


#: Per job: the table it streams, the summaries of a batch, and the result of all summaries.
AGGREGATES = {
    "dau_events": ("raw_events", active_players, dau_from_summaries),
    "coins_daily": ("raw_events", coins, _added_up("coins_earned", "coins_spent")),
    "boosts_daily": ("currency_stream", boosts, _added_up("boosts_received", "boosts_used")),
    "revenue_daily": ("payments", payer_totals, revenue_from_summaries),
}


def start_aggregate(spark, job, source, out, available_now=True, max_files_per_trigger=None) -> StreamingQuery:
    table, summarise, _ = AGGREGATES[job]
    stream = read_stream(spark, source, table, max_files_per_trigger)
    return _start(stream, out, job, summary_batch(out, job, summarise), available_now, mode="append")


def read_aggregate(spark: SparkSession, out: str, job: str) -> DataFrame:
    _, summarise, result = AGGREGATES[job]
    schema = summarise(spark.createDataFrame([], SCHEMAS[AGGREGATES[job][0]])).schema
    return result(spark.read.schema(schema).parquet(table_path(out, job))).orderBy("period")


# ---------------------------------------------------------------- check SQL
# DuckDB statements of the final results once the whole table has streamed, over
# tables registered as views under their own names.

_P_MS = "(DATE '1970-01-01' + CAST(floor(event_time / 86400000) AS INTEGER))"
STREAM_DAU_EVENTS_SQL = (
    f"SELECT {_P_MS} AS period, COUNT(DISTINCT event_user) AS dau FROM raw_events GROUP BY 1 ORDER BY period"
)
STREAM_COINS_DAILY_SQL = (
    f"SELECT {_P_MS} AS period, "
    f"CAST(SUM(CASE WHEN {economy.GRANT_SQL} THEN {economy.COST_SQL} END) AS BIGINT) AS coins_earned, "
    f"CAST(SUM(CASE WHEN {economy.CURRENCY_SQL} IN ('Coins', 'RealCoins') THEN {economy.COST_SQL} END) AS BIGINT) "
    "AS coins_spent FROM raw_events WHERE event_type = 'purchase' GROUP BY 1 ORDER BY period"
)
STREAM_BOOSTS_DAILY_SQL = (
    f"SELECT {_P_MS} AS period, "
    "CAST(SUM(CASE WHEN currency = 'BoostIn.Unlimited' THEN 1 WHEN currency = 'BoostIn' THEN quantity END) AS BIGINT) "
    "AS boosts_received, "
    "CAST(SUM(CASE WHEN currency = 'BoostOut.Unlimited' THEN 1 WHEN currency = 'BoostOut' THEN quantity END) AS BIGINT) "
    "AS boosts_used FROM currency_stream "
    "WHERE currency IN ('BoostIn', 'BoostIn.Unlimited', 'BoostOut', 'BoostOut.Unlimited') GROUP BY 1 ORDER BY period"
)
STREAM_REVENUE_DAILY_SQL = (
    "SELECT (DATE '1970-01-01' + CAST(floor(day / 86400) AS INTEGER)) AS period, COUNT(*) AS payments, "
    "COUNT(DISTINCT event_user) AS payers, CAST(SUM(offer_price) AS DECIMAL(38, 2)) AS gross, "
    "CAST(CAST(SUM(offer_price) AS DECIMAL(30, 2)) * 0.66 AS DECIMAL(38, 4)) AS net FROM payments "
    "GROUP BY 1 ORDER BY period"
)
