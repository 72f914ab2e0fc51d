"""Incremental loading of deliveries into a merge-on-read table.

A delivery is the set of rows that landed in one calendar month. Its summary is appended to the
table, so write cost is proportional to the delivery's size, and summaries are merged by key on
read. The table is compacted once uncompacted deliveries account for over half of its source rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from idpair.functions.months import to_year_month
from idpair.storage.versioned import VersionedTable
from idpair.storage.workspace import materialize

DELIVERY_COLUMN = "delivery"


@dataclass(frozen=True)
class IncrementalTable:
    """A versioned table and the functions used to merge deliveries into it.

    ``summarise`` aggregates source rows to one row per ``delivery`` and key. ``resolve`` compacts
    those summaries, preserving their schema, and must be unaffected by duplicate summaries.
    """

    table: VersionedTable
    summarise: Callable[[DataFrame], DataFrame]
    resolve: Callable[[DataFrame], DataFrame]

    def merged_deliveries(self) -> dict[str, list]:
        """Return each yyyyMM delivery's row count and latest landing time as of its last merge."""
        return self.table.notes().get("merged", {})

    def merge(self, df: DataFrame) -> DataFrame:
        """Merge the new or changed deliveries in ``df`` and return the table.

        Deliveries are summarised in one pass and committed in landing order. Call again to resume
        an interrupted merge.
        """
        df = df.withColumn(DELIVERY_COLUMN, to_year_month("landed_at"))
        merged_stats = self.merged_deliveries()
        uncompacted_count = self.table.notes().get("unresolved", 0)
        delivery_stats = df.groupBy(DELIVERY_COLUMN).agg(
            F.count("*"), F.max("landed_at").cast("string")
        )
        pending = {
            month: stats
            for month, *stats in delivery_stats.collect()
            if merged_stats.get(str(month)) != stats
        }

        summaries = self.summarise(df.filter(col(DELIVERY_COLUMN).isin(list(pending))))
        staged_df = materialize(summaries, partition_by=[DELIVERY_COLUMN])
        for month, stats in sorted(pending.items()):
            merged_stats[str(month)], uncompacted_count = (
                stats,
                uncompacted_count + stats[0],
            )
            summary = staged_df.filter(col(DELIVERY_COLUMN) == month)
            self.table.append(
                summary, str(month), merged=merged_stats, unresolved=uncompacted_count
            )

        stored_df = self.table.read(staged_df.schema)
        if 2 * uncompacted_count <= sum(count for count, _ in merged_stats.values()):
            return self.resolve(stored_df) if uncompacted_count else stored_df
        self.table.replace(self.resolve(stored_df), "resolved", merged=merged_stats)
        return self.table.read(staged_df.schema)
