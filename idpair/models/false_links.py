"""Estimation of the probability that a link connects two different people.

Links are unlabelled, so this uses Fellegi-Sunter (1969) record linkage: the two ids are compared
on several attributes, and the agreement patterns are modelled as a mixture of true links, which
mostly agree, and false links, which agree only by chance.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    count,
    exp,
    explode,
    lit,
    struct,
    when,
)

from idpair.functions.ids import ZERO_ID
from idpair.identity.home_distance import compute_home_distances, select_tracked_links
from idpair.models.features import get_latest_carrier_sets, build_id_features
from idpair.operators.flatten import SIDES
from idpair.operators.joins import lookup_join, semi_join
from idpair.operators.profiles import explode_household_members
from idpair.sources.keys import HOUSEHOLD_KEY, ID_KEY, LINK_KEY
from idpair.sources.schemas import HOUSEHOLDS, PAIRS, TELCO
from idpair.sources.tables import read_homes, read_tables, union_allow_missing
from idpair.storage.workspace import materialize

SAME_HOME_KM = 1.0

# Prior agreement rates of each comparison for true and false links (m- and u-probabilities).
EXPECTED_AGREEMENT = {
    "same_home": (0.9, 0.02),
    "same_household": (0.9, 0.02),
    "same_gender": (0.95, 0.5),
    "same_age": (0.9, 0.3),
    "same_carrier": (0.85, 0.35),
}
EXPECTED_FALSE_SHARE = 0.05

# Weight of the priors as a pseudo-count of links; avoids probabilities of 0 or 1 on small inputs.
PRIOR_STRENGTH = 10


@dataclass(frozen=True)
class MixtureModel:
    """The proportion of false links and the per-comparison agreement rates of each class."""

    false_share: float
    if_true: np.ndarray
    if_false: np.ndarray

    def score(self) -> Column:
        """Return the posterior probability of a false link, ignoring null comparisons."""
        log_odds = lit(math.log(self.false_share / (1 - self.false_share)))
        for name, m_prob, u_prob in zip(
            EXPECTED_AGREEMENT, self.if_true, self.if_false
        ):
            weight = when(col(name), math.log(u_prob / m_prob))
            log_odds += weight.when(
                ~col(name), math.log((1 - u_prob) / (1 - m_prob))
            ).otherwise(0)
        return 1 / (1 + exp(-log_odds))


def compare_ids(
    links: DataFrame, telco: DataFrame, homes: DataFrame, households: DataFrame
) -> DataFrame:
    """Compute each link's ``EXPECTED_AGREEMENT`` comparisons; null where either side is unknown."""
    linked_ids = links.withColumn("ifa", explode(array("old_ifa", "new_ifa")))
    members = explode_household_members(households).withColumnRenamed("old_ifa", "ifa")
    members = materialize(semi_join(members, linked_ids, ID_KEY).distinct())
    telco = semi_join(telco, linked_ids, ID_KEY)
    profiles = materialize(
        build_id_features(telco)
        .join(get_latest_carrier_sets(telco), ID_KEY, "left")
        .join(
            members.groupBy(*ID_KEY).agg(count("*").alias("households")), ID_KEY, "full"
        )
        .select(
            *ID_KEY,
            struct("gender", "age", "carrier_set", "households").alias("person"),
        )
    )

    enriched_links = compute_home_distances(links, homes)
    for side in SIDES:
        join_key = [f"{side}_ifa", "market"]
        enriched_links = lookup_join(
            enriched_links, [profiles.toDF(*join_key, side)], join_key, keys_from=links
        )
    old, new = col("old"), col("new")
    return _with_same_household(materialize(enriched_links), members).select(
        "market",
        "old_ifa",
        "new_ifa",
        "distance_km",
        (col("distance_km") <= SAME_HOME_KM).alias("same_home"),
        "same_household",
        *((old[name] == new[name]).alias(f"same_{name}") for name in ("gender", "age")),
        arrays_overlap(old["carrier_set"], new["carrier_set"]).alias("same_carrier"),
    )


def _with_same_household(links: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``same_household``, joining from the id with fewer households to limit fan-out."""
    old_has_fewer = col("old.households") <= col("new.households")
    old_ifa = col("old_ifa")
    new_ifa = col("new_ifa")
    probes = links.filter(old_has_fewer.isNotNull()).select(
        *LINK_KEY,
        when(old_has_fewer, old_ifa).otherwise(new_ifa).alias("ifa"),
        when(old_has_fewer, new_ifa).otherwise(old_ifa).alias("other"),
    )
    other_members = members.select(
        *HOUSEHOLD_KEY, col("ifa").alias("other"), lit(True).alias("found")
    )
    candidate_households = lookup_join(probes, [members], ID_KEY)
    household_matches = (
        lookup_join(candidate_households, [other_members], ["other", *HOUSEHOLD_KEY])
        .groupBy(*LINK_KEY)
        .agg((count("found") > 0).alias("same_household"))
    )
    return links.join(household_matches, LINK_KEY, "left")


def fit_mixture(comparisons: DataFrame, iterations: int = 200) -> MixtureModel:
    """Fit the mixture by expectation-maximisation on the counts of the 3**5 possible patterns."""
    patterns = comparisons.groupBy(*EXPECTED_AGREEMENT).count().collect()
    matrix = np.array(patterns, dtype=float).reshape(-1, len(EXPECTED_AGREEMENT) + 1)
    agrees = matrix[:, :-1] == 1
    differs = matrix[:, :-1] == 0
    counts = matrix[:, -1:]

    prior_rates = np.array(list(EXPECTED_AGREEMENT.values()))
    prior_weights = np.array([1 - EXPECTED_FALSE_SHARE, EXPECTED_FALSE_SHARE])
    rates, weights = prior_rates, prior_weights
    for _ in range(iterations):
        joint = weights * np.exp(agrees @ np.log(rates) + differs @ np.log(1 - rates))
        class_counts = counts * joint / joint.sum(axis=1, keepdims=True)
        weights = (class_counts.sum(axis=0) + PRIOR_STRENGTH * prior_weights) / (
            counts.sum() + PRIOR_STRENGTH
        )
        non_null_counts = (agrees | differs).T @ class_counts
        rates = (agrees.T @ class_counts + PRIOR_STRENGTH * prior_rates) / (
            non_null_counts + PRIOR_STRENGTH
        )
    return MixtureModel(weights[1], rates[:, 0], rates[:, 1])


def score_links(
    pairs: DataFrame, telco: DataFrame, homes: DataFrame, households: DataFrame
) -> DataFrame:
    """Return each distinct link with its comparisons and ``score``, or a ``reason`` if unscored."""
    old_ifa = col("old_ifa")
    new_ifa = col("new_ifa")
    links = select_tracked_links(pairs).filter(old_ifa != new_ifa)
    comparisons = materialize(compare_ids(links, telco, homes, households))
    reason = (
        when(old_ifa.isNull() | new_ifa.isNull(), "missing_id")
        .when((old_ifa == ZERO_ID) | (new_ifa == ZERO_ID), "zero_id")
        .when(old_ifa == new_ifa, "same_id")
    )
    unscored = (
        pairs.select(*LINK_KEY, reason.alias("reason"))
        .dropna(subset="reason")
        .distinct()
    )
    return union_allow_missing(
        [comparisons.withColumn("score", fit_mixture(comparisons).score()), unscored]
    )


def false_link_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each link's probability of being false, using homes, households and profiles."""
    pairs, telco, households = read_tables(spark, data_dir, PAIRS, TELCO, HOUSEHOLDS)
    return score_links(pairs, telco, read_homes(spark, data_dir), households)
