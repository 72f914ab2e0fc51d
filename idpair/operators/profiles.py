"""Per-source attributes of the former owners in a set of pairs, with one row per id and month.

All profiles exclude null and all-zero ids and rename the id to ``old_ifa`` for joining to pairs.
Array columns hold distinct labels, so their length is bounded by the label cardinality, regardless
of how many rows an id has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode, explode_outer, sort_array

from idpair.functions.columns import max_struct
from idpair.functions.geo import geohash_prefix
from idpair.functions.ids import is_tracked
from idpair.operators.joins import semi_join
from idpair.sources.keys import HOUSEHOLD_KEY, OWNER_KEY, OWNER_MONTH_KEY
from idpair.sources.schemas import TELCO_ATTRIBUTES


def select_owners(source: DataFrame) -> DataFrame:
    """Filter the source to tracked ids and rename ``ifa`` to ``old_ifa``."""
    return source.filter(is_tracked("ifa")).withColumnRenamed("ifa", "old_ifa")


def select_matching_owners(
    source: DataFrame, pairs: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of ``select_owners`` that have a match in ``pairs``."""
    return semi_join(select_owners(source), pairs, on)


def explode_carriers(telco: DataFrame) -> DataFrame:
    """Explode to one row per ``carrier``; rows without carriers are kept with a null."""
    return telco.withColumn("carrier", explode_outer("cellular_carriers"))


def telco_by_month(telco: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each month's last-landed attributes and its distinct ``carriers`` and ``ages``."""
    return (
        explode_carriers(select_matching_owners(telco, pairs, OWNER_MONTH_KEY))
        .groupBy(*OWNER_MONTH_KEY)
        .agg(
            max_struct("landed_at", *TELCO_ATTRIBUTES).alias("last"),
            collect_set("carrier").alias("carriers"),
            collect_set("age_cat").alias("ages"),
        )
        .select(
            *OWNER_MONTH_KEY,
            *(f"last.{name}" for name in TELCO_ATTRIBUTES),
            "carriers",
            "ages",
        )
    )


def affluence_by_month(affluence: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each month's last-landed ``affluence`` and all of its distinct ``bands``."""
    latest_band = max_struct("landed_at", "final_affluence")["final_affluence"]
    return (
        select_matching_owners(affluence, pairs, OWNER_MONTH_KEY)
        .groupBy(*OWNER_MONTH_KEY)
        .agg(
            latest_band.alias("affluence"),
            collect_set("final_affluence").alias("bands"),
        )
    )


def lifestages_by_month(audiences: DataFrame, pairs: DataFrame) -> DataFrame:
    """Collect the sorted names of the audience lists per id and month into ``lifestages``."""
    lifestages = sort_array(collect_set("lifestage")).alias("lifestages")
    return (
        select_matching_owners(audiences, pairs, OWNER_MONTH_KEY)
        .groupBy(*OWNER_MONTH_KEY)
        .agg(lifestages)
    )


def home_by_month(homes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the ``home_geohash6`` of the home where each id spent the most days.

    The value is repeated for every month in which the id has a pair, so it can be joined in the
    same shuffle as the monthly sources.
    """
    geohash = max_struct("home_total_days", "home_geohash")["home_geohash"]
    geohash6 = geohash_prefix(geohash).alias("home_geohash6")
    main_homes = (
        select_matching_owners(homes, pairs, OWNER_KEY)
        .groupBy(*OWNER_KEY)
        .agg(geohash6)
    )
    return pairs.select(*OWNER_MONTH_KEY).distinct().join(main_homes, OWNER_KEY)


def explode_household_members(households: DataFrame) -> DataFrame:
    """Explode households with a non-null id to one row per member, without deduplicating."""
    members = households.select(
        *HOUSEHOLD_KEY, explode("household_members").alias("ifa")
    )
    return select_owners(members).dropna(subset="household_id")
