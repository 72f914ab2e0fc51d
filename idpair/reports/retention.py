"""Handset survival analysis and cohort retention of new ids."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    product,
    sort_array,
    struct,
)

from idpair.functions.columns import sum_where
from idpair.functions.ids import is_tracked
from idpair.functions.months import month_index
from idpair.operators.bags import COPIES_COL, tally
from idpair.operators.joins import semi_join
from idpair.operators.switches import NEW_VENDOR
from idpair.sources.keys import ID_KEY
from idpair.sources.schemas import PAIRS, TELCO
from idpair.sources.tables import read_table, read_tables


def compute_holding_periods(pairs: DataFrame) -> DataFrame:
    """Return ``vendor``, ``months_held`` and the ``given_up`` flag for each acquired handset.

    A handset that was never replaced is right-censored at the last month in the table.
    """
    id_changes = pairs.filter(~col("old_ifa").eqNullSafe(col("new_ifa"))).withColumns(
        {"month": month_index("data_month"), "vendor": col(NEW_VENDOR)}
    )
    acquisitions = (
        id_changes.filter(is_tracked("new_ifa"))
        .groupBy(col("new_ifa").alias("ifa"), "market")
        .agg(F.min(struct("month", col("vendor").isNull(), "vendor")).alias("start"))
    )
    replacements = id_changes.groupBy(col("old_ifa").alias("ifa"), "market").agg(
        collect_set("month").alias("months_left")
    )
    start = col("start.month")
    end = array_min(F.filter("months_left", lambda month: month >= start))
    last_month = pairs.agg(F.max(month_index("data_month"))).scalar()
    return acquisitions.join(replacements, ID_KEY, "left").select(
        "market",
        "start.vendor",
        (coalesce(end, last_month) - start).alias("months_held"),
        end.isNotNull().alias("given_up"),
    )


def estimate_survival_curves(holding_periods: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier curves per market and vendor from ``compute_holding_periods`` output."""
    vendor_window = Window.partitionBy("market", "vendor")
    at_risk_window = vendor_window.orderBy(desc("months_held"))
    conditional_survival = 1 - col("replaced") / col("at_risk")
    return (
        holding_periods.groupBy("market", "vendor", "months_held")
        .agg(
            F.sum(count("*")).over(at_risk_window).alias("at_risk"),
            count_if("given_up").alias("replaced"),
            count_if(~col("given_up")).alias("censored"),
        )
        .withColumn(
            "survival",
            product(conditional_survival).over(vendor_window.orderBy("months_held")),
        )
    )


def replacement_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to replacement per vendor, treating handsets still in use as censored."""
    return estimate_survival_curves(
        compute_holding_periods(read_table(spark, data_dir, PAIRS))
    )


def compute_cohort_activity(pairs: DataFrame, telco: DataFrame) -> DataFrame:
    """Count each cohort's ids that have a telco row, per month from the cohort month onwards.

    An id's cohort is the first month it appears as a new id. Ids with the same cohort and active
    months are pre-aggregated before the months are exploded.
    """
    months = sort_array(collect_set("data_month"))
    new_ids = pairs.withColumnRenamed("new_ifa", "ifa").dropna(subset="ifa")
    cohorts = new_ids.groupBy(*ID_KEY).agg(F.min("data_month").alias("cohort_month"))
    activity = (
        semi_join(telco, new_ids, ID_KEY).groupBy(*ID_KEY).agg(months.alias("active"))
    )
    pattern_counts = tally(cohorts.join(activity, ID_KEY, "left").drop("ifa"))
    calendar = telco.select("market", "data_month").distinct()
    is_active = array_contains("active", col("data_month"))
    return (
        pattern_counts.join(
            calendar.groupBy("market").agg(months.alias("months")), "market"
        )
        .withColumn("data_month", explode("months"))
        .filter(col("data_month") >= col("cohort_month"))
        .groupBy("market", "cohort_month", "data_month")
        .agg(
            F.sum(COPIES_COL).alias("cohort_ids"),
            sum_where(is_active, COPIES_COL).alias("active_ids"),
        )
        .withColumn("active_share", col("active_ids") / col("cohort_ids"))
    )


def new_id_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cohort retention of new ids from their telco activity."""
    return compute_cohort_activity(*read_tables(spark, data_dir, PAIRS, TELCO))
