"""Confirmation of reported new ids against telco profiles that land within a time window.

Most telco rows never match a pair, so holding weeks of them in a state store would dominate the
cost of a stream-stream join. Instead, both feeds are appended to a Parquet log, and each
micro-batch is joined to the relevant date range of that log. This join can split skewed keys and
never drops late-arriving rows.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, datediff, lit, to_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from idpair.functions.ids import is_tracked
from idpair.functions.months import to_year_month
from idpair.operators.joins import balanced_join, anti_join
from idpair.sources.schemas import PAIRS, TELCO
from idpair.sources.tables import union_by_name
from idpair.storage.files import join_path
from idpair.storage.versioned import VersionedTable
from idpair.storage.workspace import resolve_output_folder
from idpair.streaming.batches import create_idempotent_writer
from idpair.streaming.feeds import start, stream_table

# How long before or after a pair a profile may land and still confirm it (bounds are inclusive).
WINDOW_BEFORE = timedelta(days=7)
WINDOW_AFTER = timedelta(days=45)

NEW_ID_KEY = ["new_ifa", "market"]
PAIR_KEY = ["market", "data_month", "old_ifa", "new_ifa"]
PROFILE_COLUMNS = ["telco_month", "connection_type", "wait_days"]

PAIR_FEED = PAIRS.only(*PAIR_KEY, "landed_at")
TELCO_FEED = TELCO.only("market", "data_month", "ifa", "connection_type", "landed_at")

LANDING_SCHEMA = "market string, data_month int, old_ifa string, new_ifa string, landed_at timestamp_ntz"
LOG_SCHEMA = f"{LANDING_SCHEMA}, connection_type string, batch string, feed string, landing_month int"
MATCHES_SCHEMA = (
    f"{LANDING_SCHEMA}, telco_month int, connection_type string, wait_days int"
)


def start_confirmation(
    pairs: DataFrame, telco: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Log both streams under ``folder`` and write each match once both sides have arrived."""
    spark = pairs.sparkSession
    log, matches = _open_tables(spark, folder)
    profiles = telco.select(*TELCO_FEED.schema.names).withColumnRenamed(
        "ifa", "new_ifa"
    )
    events = pairs.select(
        *PAIR_KEY, "landed_at", lit("pairs").alias("feed")
    ).unionByName(
        profiles.filter(is_tracked("new_ifa")).withColumn("feed", lit("telco")),
        allowMissingColumns=True,
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        if log.last_label() != label:
            metadata_cols = {
                "batch": lit(label),
                "landing_month": to_year_month("landed_at"),
            }
            log.append(batch.withColumns(metadata_cols), label)
        matches.append(
            new_matches(log.read(StructType.fromDDL(LOG_SCHEMA)), label), label
        )

    return start(
        spark, create_idempotent_writer(events, matches, process_batch), folder, every
    )


def new_matches(log: DataFrame, batch: str) -> DataFrame:
    """Return the matches whose pair, profile or both arrived in the log's latest ``batch``.

    Pairs and profiles that both come from earlier batches are not joined again.
    """
    log = log.withColumn("fresh", col("batch") == batch)
    landing_date = to_date("landed_at")
    date_range = (
        log.filter("fresh").agg(F.min(landing_date), F.max(landing_date)).first()
    )
    min_date, max_date = (lit(bound).cast("date") for bound in date_range)

    pairs = _read_date_range(
        log,
        "pairs",
        date_sub(min_date, WINDOW_AFTER.days),
        date_add(max_date, WINDOW_BEFORE.days),
    )
    pairs = pairs.filter(is_tracked("new_ifa")).select(*PAIR_KEY, "landed_at", "fresh")
    telco = _read_date_range(
        log,
        "telco",
        date_sub(min_date, WINDOW_BEFORE.days),
        date_add(max_date, WINDOW_AFTER.days),
    )
    profiles = telco.select(
        *NEW_ID_KEY,
        col("data_month").alias("telco_month"),
        "connection_type",
        col("landed_at").alias("seen_at"),
        "fresh",
    )
    is_new = col("fresh")
    landed_at = col("landed_at")
    join_inputs = [
        (pairs.filter(is_new), profiles),
        (pairs.filter(~is_new), profiles.filter(is_new)),
    ]
    joined = (
        balanced_join(left.drop("fresh"), right, NEW_ID_KEY)
        for left, right in join_inputs
    )
    return (
        union_by_name(joined)
        .filter(
            col("seen_at").between(landed_at - WINDOW_BEFORE, landed_at + WINDOW_AFTER)
        )
        .withColumn("wait_days", datediff("seen_at", "landed_at"))
        .select(*PAIR_KEY, "landed_at", *PROFILE_COLUMNS)
    )


def _read_date_range(
    log: DataFrame, feed: str, start_date: Column, end_date: Column
) -> DataFrame:
    """Filter the log to one feed and an inclusive date range, pruning other months' partitions."""
    return log.filter(
        (col("feed") == feed)
        & col("landing_month").between(
            to_year_month(start_date), to_year_month(end_date)
        )
        & to_date("landed_at").between(start_date, end_date)
    )


def confirmations(spark: SparkSession, folder: str) -> DataFrame:
    """Return all matches stored at ``folder``, plus unmatched pairs with null profile columns."""
    log, matches = _open_tables(spark, folder)
    pairs = log.read(StructType.fromDDL(LOG_SCHEMA)).filter(col("feed") == "pairs")
    matched = matches.read(StructType.fromDDL(MATCHES_SCHEMA))
    unmatched = anti_join(
        pairs.select(*PAIR_KEY, "landed_at"), matched, [*NEW_ID_KEY, "landed_at"]
    )
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        *PAIR_KEY, *PROFILE_COLUMNS
    )


def _open_tables(
    spark: SparkSession, folder: str
) -> tuple[VersionedTable, VersionedTable]:
    log = VersionedTable(spark, join_path(folder, "log"), ["feed", "landing_month"])
    return log, VersionedTable(spark, join_path(folder, "matches"))


def stream_pair_telco_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process the files that landed since the last run and report which new ids are confirmed."""
    folder = resolve_output_folder(spark, output, "confirmations")
    pairs, telco = (
        stream_table(spark, data_dir, feed) for feed in (PAIR_FEED, TELCO_FEED)
    )
    start_confirmation(pairs, telco, folder).awaitTermination()
    return confirmations(spark, folder)
