"""Compare old ids with their neighbours without shuffling or storing a row per candidate.

The number of candidates per owner grows with population density. Co-located owners are therefore
assigned to the same bucket, which receives the representative ids of each of their locations once,
as arrays. Candidate pairs are generated in batches and exist only within the task that processes
the bucket, which returns either aggregate counts or the best candidates.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from idpair.functions.columns import coalesce_zero
from idpair.models.features import log_bucket
from idpair.operators.joins import lookup_join
from idpair.session import get_parallelism
from idpair.sources.keys import ID_KEY, OWNER_KEY
from idpair.storage.shipping import ship_library
from idpair.storage.workspace import materialize

PROFILE_ATTRIBUTES = ["first_month", "gender", "age", "carrier"]
MATCH_FEATURES = [
    "shared_places",
    "months_later",
    "same_gender",
    "same_age",
    "same_carrier",
]

# Approximate number of owners per bucket, and of owner-representative comparisons per batch.
OWNERS_PER_BUCKET = 8_000
COMPARISONS_PER_SLICE = 200_000

# Residents per salt value when spreading the owners at a dense location across buckets.
CROWD = 2_000

_NULL_SENTINEL = -(2**31)
_OPEN, _NO, _YES = range(3)
_MATCH_FEATURES_SCHEMA = (
    "signs long, shared_places array<string>, months_later int,"
    " same_gender boolean, same_age boolean, same_carrier boolean"
)


@dataclass(frozen=True)
class Neighbourhoods:
    """Each id's surrogate key, the bucketed owners, and each location's representative ids."""

    ids: DataFrame
    seekers: DataFrame
    stand_ins: DataFrame

    @classmethod
    def of(
        cls, owners_df: DataFrame, locations_df: DataFrame, profiles_df: DataFrame
    ) -> "Neighbourhoods":
        """Materialize a row per id, owner and location. Ids get order-preserving surrogate keys."""
        location = struct(xxhash64("market", "place").alias("place"), "kind")
        old_ids_df = owners_df.withColumnRenamed("old_ifa", "ifa").withColumn(
            "seeks", lit(True)
        )
        residents_df = materialize(
            locations_df.groupBy(*ID_KEY)
            .agg(collect_set(location).alias("places"))
            .join(profiles_df, ID_KEY, "left")
            .join(old_ids_df, ID_KEY, "left")
            .orderBy("ifa")
            .withColumn("number", monotonically_increasing_id())
            .withColumn(
                "carrier_set", transform("carrier_set", lambda name: xxhash64(name))
            )
        )
        representatives_df = materialize(_select_representatives(residents_df))
        bucketed_df = materialize(
            _assign_buckets(residents_df.where("seeks"), representatives_df)
        )
        ids_df = residents_df.select(col("ifa").alias("new_ifa"), "market", "number")
        return cls(ids_df, bucketed_df, representatives_df)

    def count_signs(self, links_df: DataFrame) -> DataFrame:
        """Return each ``MATCH_FEATURES`` pattern among the candidates, with its hash as ``signs``.

        ``linked`` and ``unlinked`` count the candidates with that pattern, considering only the
        owners in ``links_df``, which must be deduplicated.
        """
        successors_df = lookup_join(links_df, [self.ids], ["new_ifa", "market"])
        successors_df = successors_df.groupBy(*OWNER_KEY).agg(
            collect_list("number").alias("successors")
        )
        owners_df = self.seekers.join(successors_df, OWNER_KEY, "left")
        counts_df = self._meet(
            owners_df, _count_match_patterns, "linked long, unlinked long"
        )
        totals = (F.sum(name).alias(name) for name in ("linked", "unlinked"))
        return counts_df.groupBy("signs", *MATCH_FEATURES).agg(*totals)

    def candidates(self, probabilities_df: DataFrame | None = None) -> DataFrame:
        """Return each owner's candidates, or only the most likely one given ``probabilities_df``.

        ``probabilities_df`` must have a ``chance`` for every ``signs`` hash. It is broadcast, since
        its size is bounded by the number of match patterns.
        """
        broadcast = None
        if probabilities_df is not None:
            table = probabilities_df.select("signs", "chance").toArrow()
            probabilities = pd.Series(
                table["chance"].to_numpy(), table["signs"].to_numpy()
            )
            broadcast = probabilities_df.sparkSession.sparkContext.broadcast(
                probabilities
            )

        def select_candidates(bucket: _Bucket) -> pa.Table:
            return _select_best_candidates(
                bucket, broadcast.value if broadcast else None
            )

        selected_df = self._meet(
            self.seekers, select_candidates, "old_ifa string, number long"
        )
        resolved_df = lookup_join(
            materialize(selected_df), [self.ids], ["number"], "inner"
        )
        return resolved_df.select(*OWNER_KEY, "new_ifa", *MATCH_FEATURES)

    def _meet(
        self,
        owners_df: DataFrame,
        bucket_func: Callable[["_Bucket"], pa.Table],
        columns: str,
    ) -> DataFrame:
        def process_bucket(owners: pa.Table, locations: pa.Table) -> pa.Table:
            return bucket_func(_Bucket(owners, locations))

        ship_library(owners_df.sparkSession)
        bucket_locations_df = self.seekers.select(
            col("bucket").alias("wanted_in"), explode("places").alias("place")
        )
        grouped_representatives = self.stand_ins.join(
            bucket_locations_df.distinct(), "place"
        ).groupBy("wanted_in")
        cogrouped = owners_df.groupBy("bucket").cogroup(grouped_representatives)
        return cogrouped.applyInArrow(
            process_bucket, f"{_MATCH_FEATURES_SCHEMA}, {columns}"
        )


def _select_representatives(residents_df: DataFrame) -> DataFrame:
    """Select two ids per location and profile, so that one remains after excluding a self-match.

    Returns one row of arrays per location. ``setting`` encodes its kind and population band.
    """
    array_cols = [*PROFILE_ATTRIBUTES, "least", "greatest"]
    return (
        residents_df.select("*", inline("places"))
        .select("*", posexplode_outer("carrier_set").alias("position", "carrier"))
        .groupBy("place", "kind", *PROFILE_ATTRIBUTES)
        .agg(
            F.min("number").alias("least"),
            F.max("number").alias("greatest"),
            count_if(coalesce_zero("position") == 0).alias("residents"),
        )
        .groupBy("place", "kind")
        .agg(
            sort_array(collect_list(struct(*array_cols))).alias("alike"),
            F.sum("residents").alias("residents"),
        )
        .select(
            "place",
            "residents",
            concat_ws(":", "kind", log_bucket("residents")).alias("setting"),
            *(f"alike.{name}" for name in array_cols),
        )
    )


def _assign_buckets(owners_df: DataFrame, representatives_df: DataFrame) -> DataFrame:
    """Bucket owners by their most populated location. This affects performance, never results."""
    num_buckets = max(
        get_parallelism(owners_df.sparkSession),
        math.ceil(owners_df.count() / OWNERS_PER_BUCKET),
    )
    owners_df = owners_df.withColumn("places", col("places.place"))
    owner_locations_df = owners_df.select("number", explode("places").alias("place"))
    top_location_df = (
        lookup_join(
            owner_locations_df,
            [representatives_df.select("place", "residents")],
            ["place"],
            "inner",
        )
        .groupBy("number")
        .agg(
            max_by("place", "residents").alias("place"),
            F.max("residents").alias("residents"),
        )
    )
    salt = _hash_bucket(ceil(col("residents") / CROWD), col("number"))
    return owners_df.join(top_location_df, "number").select(
        _hash_bucket(lit(num_buckets), col("place"), salt).alias("bucket"),
        col("ifa").alias("old_ifa"),
        *("market", "number", "places", "switch_month", "gender", "age", "carrier_set"),
    )


def _hash_bucket(num_buckets: Column, *keys: Column) -> Column:
    return pmod(xxhash64(*keys), num_buckets)


@dataclass(frozen=True)
class _CandidatePairs:
    """Candidate pairs as indices into their bucket, sorted by ``owner`` and then ``other``.

    Consecutive ``offsets`` delimit each pair's shared location categories in ``shared``, which
    holds indices into ``settings``.
    """

    owner: np.ndarray
    other: np.ndarray
    settings: pa.Array
    shared: np.ndarray
    offsets: np.ndarray
    months_later: np.ndarray
    same: dict[str, np.ndarray]

    def signs(self) -> np.ndarray:
        """Return a hash of each pair's match features that is stable across buckets."""
        hashes = hash_array(self.settings.to_numpy(zero_copy_only=False)).view(np.int64)
        code = self.months_later
        for comparison in self.same.values():
            code = 3 * code + comparison
        return code + np.diff(
            np.cumsum(hashes[self.shared])[self.offsets[1:] - 1], prepend=0
        )

    def spelt(self, indices: np.ndarray) -> dict[str, pa.Array]:
        """Decode the ``MATCH_FEATURES`` of the pairs at ``indices`` into Arrow arrays."""
        shared = pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.shared
        ).take(indices)
        categories = self.settings.take(shared.values)
        month_gap = self.months_later[indices]
        comparisons = {
            f"same_{name}": codes[indices] for name, codes in self.same.items()
        }
        return {
            "shared_places": pa.ListArray.from_arrays(shared.offsets, categories),
            "months_later": pa.array(
                month_gap, pa.int32(), mask=month_gap == _NULL_SENTINEL
            ),
            **{
                name: pa.array(codes == _YES, mask=codes == _OPEN)
                for name, codes in comparisons.items()
            },
        }


class _Bucket:
    """A bucket's owners and their locations' representatives, whose sorted keys are in ``ids``."""

    def __init__(self, owners: pa.Table, locations: pa.Table) -> None:
        self.owners = owners
        self._sizes = _list_lengths(locations["least"])
        self._ends = np.cumsum(self._sizes)
        self._setting, categories = pd.factorize(
            locations["setting"].to_numpy(), sort=True
        )
        self._settings = pa.array(categories, pa.string())
        self._seats = pd.Index(_to_int64_array(locations["place"])).get_indexer(
            _flatten_lists(owners["places"])
        )

        surrogate_keys = [
            _flatten_lists(locations["least"]),
            _flatten_lists(locations["greatest"]),
        ]
        indices, self.ids = pd.factorize(np.concatenate(surrogate_keys), sort=True)
        self._least, self._greatest = np.split(indices, 2)
        self._self = pd.Index(self.ids).get_indexer(_to_int64_array(owners["number"]))

        self._own = {
            name: _to_int64_array(owners[name])
            for name in ("switch_month", "gender", "age")
        }
        self._traits = {
            name: np.empty_like(self.ids) for name in ("first_month", "gender", "age")
        }
        for name, values in self._traits.items():
            values[self._least] = values[self._greatest] = _flatten_lists(
                locations[name]
            )

        # One matrix column per owner carrier, plus one for a null carrier and one for any other.
        carrier_codes, owner_carriers = pd.factorize(
            _flatten_lists(owners["carrier_set"])
        )
        carriers = pd.Index(np.append(owner_carriers, _NULL_SENTINEL))
        self._carrier = carriers.get_indexer(_flatten_lists(locations["carrier"]))
        self._carries = np.full((len(owners), len(carriers) + 1), _NO, np.int8)
        self._carries[_list_parent_indices(owners["carrier_set"]), carrier_codes] = _YES
        self._carries[owners["carrier_set"].is_null().to_numpy()] = _OPEN
        self._carries[:, len(owner_carriers)] = _OPEN

    def candidates(self) -> Iterator[_CandidatePairs]:
        """Iterate over all candidate pairs in batches, never splitting an owner across batches."""
        owner_rows = _list_parent_indices(self.owners["places"])
        comparison_counts = np.bincount(owner_rows, self._sizes[self._seats])
        batch_ids = (
            np.cumsum(comparison_counts) - comparison_counts
        ) // COMPARISONS_PER_SLICE
        boundaries = np.flatnonzero(np.diff(batch_ids[owner_rows])) + 1
        return map(
            self._compare,
            np.split(owner_rows, boundaries),
            np.split(self._seats, boundaries),
        )

    def _compare(
        self, owner_rows: np.ndarray, location_rows: np.ndarray
    ) -> _CandidatePairs:
        sizes = self._sizes[location_rows]
        categories = self._settings
        owner = np.repeat(owner_rows, sizes)
        representative = np.arange(len(owner)) + np.repeat(
            self._ends[location_rows] - np.cumsum(sizes), sizes
        )
        candidate, own_id_index = self._greatest[representative], self._self[owner]
        self_matches = np.flatnonzero(candidate == own_id_index)
        candidate[self_matches] = self._least[representative[self_matches]]

        # Bit-pack each comparison into one integer, so that a plain sort groups them by pair.
        id_bits = len(self.ids).bit_length()
        category_bits = len(categories).bit_length()
        category = np.repeat(self._setting[location_rows], sizes)
        carrier_match = self._carries[owner, self._carrier[representative]]
        packed = (
            (owner << id_bits | candidate) << category_bits | category
        ) << 2 | carrier_match
        packed = np.sort(packed[candidate != own_id_index])

        is_pair_end = _is_run_end(packed >> (category_bits + 2))
        pairs = packed[is_pair_end] >> (category_bits + 2)
        owner, candidate = pairs >> id_bits, pairs & (2**id_bits - 1)
        same_carrier = np.full(len(pairs), _OPEN)
        np.maximum.at(same_carrier, np.cumsum(is_pair_end) - is_pair_end, packed & 3)
        distinct_indices = np.flatnonzero(_is_run_end(packed >> 2))
        shared = (packed[distinct_indices] >> 2) & (2**category_bits - 1)
        offsets = np.append(0, np.flatnonzero(is_pair_end[distinct_indices]) + 1)

        first_month = self._traits["first_month"][candidate]
        switch_month = self._own["switch_month"][owner]
        month_gap = np.where(
            np.minimum(first_month, switch_month) == _NULL_SENTINEL,
            _NULL_SENTINEL,
            first_month - switch_month,
        )
        comparisons = {
            name: _compare_nullable(
                self._traits[name][candidate], self._own[name][owner]
            )
            for name in ("gender", "age")
        }
        comparisons["carrier"] = same_carrier
        return _CandidatePairs(
            owner, candidate, categories, shared, offsets, month_gap, comparisons
        )


def _count_match_patterns(bucket: _Bucket) -> pa.Table:
    successors = bucket.owners["successors"]
    num_ids = len(bucket.ids)
    successor_indices = pd.Index(bucket.ids).get_indexer(_flatten_lists(successors))
    link_keys = pd.Index(
        (_list_parent_indices(successors) * num_ids + successor_indices)[
            successor_indices >= 0
        ]
    )
    is_labelled = successors.is_valid().to_numpy()
    batch_counts = []
    for batch in bucket.candidates():
        linked = link_keys.get_indexer(batch.owner * num_ids + batch.other) >= 0
        indices, sums = _sum_by_match_pattern(
            batch.signs(), linked, is_labelled[batch.owner] & ~linked
        )
        batch_counts.append(pa.table(batch.spelt(indices) | sums))
    table = pa.concat_tables(batch_counts)
    indices, sums = _sum_by_match_pattern(*(table[name].to_numpy() for name in sums))
    return pa.table({name: table[name].take(indices) for name in MATCH_FEATURES} | sums)


def _sum_by_match_pattern(
    signs: np.ndarray, linked: np.ndarray, unlinked: np.ndarray
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return one row index and the ``linked`` and ``unlinked`` sums per distinct ``signs`` hash."""
    group_ids, distinct_patterns = pd.factorize(signs)
    indices = np.empty_like(distinct_patterns)
    indices[group_ids] = np.arange(len(group_ids))
    return indices, {
        "signs": distinct_patterns,
        "linked": np.bincount(group_ids, linked).astype(np.int64),
        "unlinked": np.bincount(group_ids, unlinked).astype(np.int64),
    }


def _select_best_candidates(
    bucket: _Bucket, probabilities: pd.Series | None
) -> pa.Table:
    tables = []
    for batch in bucket.candidates():
        patterns = batch.signs()
        selected = np.arange(len(batch.owner))
        if probabilities is not None:
            scores = probabilities.to_numpy()[probabilities.index.get_indexer(patterns)]
            best_scores = np.zeros(len(bucket.owners))
            np.maximum.at(best_scores, batch.owner, scores)
            tied = np.flatnonzero(scores == best_scores[batch.owner])
            selected = tied[_is_run_end(batch.owner[tied])]
        id_columns = {
            "old_ifa": bucket.owners["old_ifa"].take(batch.owner[selected]),
            "number": bucket.ids[batch.other[selected]],
        }
        tables.append(
            pa.table(
                {"signs": patterns[selected], **batch.spelt(selected), **id_columns}
            )
        )
    return pa.concat_tables(tables)


def _compare_nullable(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.where(
        np.minimum(left, right) == _NULL_SENTINEL, _OPEN, _NO + (left == right)
    )


def _is_run_end(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the last element of each run of equal values."""
    is_last = np.ones(len(values), bool)
    is_last[:-1] = values[:-1] != values[1:]
    return is_last


def _to_int64_array(column: pa.ChunkedArray) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(_NULL_SENTINEL).to_numpy()


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return _to_int64_array(pc.list_flatten(lists))


def _list_lengths(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _list_parent_indices(lists: pa.ChunkedArray) -> np.ndarray:
    """Return the parent row index of each flattened list element."""
    return np.repeat(np.arange(len(lists)), _list_lengths(lists))
