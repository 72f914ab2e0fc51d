"""A common read interface for the two storage layouts of monthly sources."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from idpair.sources.schemas import Table
from idpair.sources.tables import select_declared_columns, union_by_name, table_path
from idpair.storage.files import glob
from idpair.storage.parquet import create_empty_df

# Maps normalized column names to supplier column names. A job may request either.
SUPPLIER_COLUMN_NAMES = {
    "home_sub_district": "home_sub-district",
    "home_average_days_per_month": "home_average_days/month",
}

# The regex for each path template placeholder.
PLACEHOLDERS = {"market": "[^/]+?", "month": r"\d{6}", "lifestage": "[^/]*?"}


class Layout(Protocol):
    """Reader for a wide table's sources. Its ``repr`` includes every setting that selects rows."""

    spark: SparkSession

    def read(self, table: Table, market: str, months: Sequence[int]) -> DataFrame:
        """Read and validate the columns of ``table`` for one market and the given months."""


@dataclass(frozen=True)
class TableLayout:
    """Layout with one table per source, where market, month and list name are columns.

    Each table's files are listed once, so all reads through one layout see the same files. If
    ``landed_before`` (a UTC timestamp) is set, tables with ``landed_at`` are read as of that time.
    """

    spark: SparkSession = field(repr=False)
    data_dir: str
    landed_before: str | None = None
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def read(self, table: Table, market: str, months: Sequence[int]) -> DataFrame:
        """Filter by market and month. A table without a ``market`` column is single-market."""
        if table.name not in self._opened:
            self._opened[table.name] = self.spark.read.parquet(
                table_path(self.data_dir, table)
            )
        df = self._opened[table.name]
        if self.landed_before and "landed_at" in df.columns:
            df = df.filter(
                col("landed_at") < lit(self.landed_before).cast("timestamp_ntz")
            )
        df = select_declared_columns(df, table, table.name)
        if "market" in table.schema.names:
            df = df.filter(col("market") == market)
        return df.filter(col("data_month").isin(*months))


class Delivery(NamedTuple):
    """A supplier folder and the values parsed from its path (``None`` if not in the template)."""

    path: str
    market: str | None
    data_month: int | None
    lifestage: str | None


@dataclass(frozen=True)
class FolderLayout:
    """Layout with one folder per supplier delivery, where market, month and list are in the path.

    ``templates`` maps a table name to a path with the placeholders ``{market}``, ``{month}`` and,
    for audience lists, ``{lifestage}``. A path may end in a glob such as ``/*``. Folders are read
    in place, and the values parsed from their paths become columns. Every list found is included.
    A month with no folder raises ``FileNotFoundError`` unless ``allow_missing`` is set.
    """

    spark: SparkSession = field(repr=False)
    templates: Mapping[str, str]
    allow_missing: bool = False

    def read(self, table: Table, market: str, months: Sequence[int]) -> DataFrame:
        """Read and union the delivery folders for one market and the given months."""
        dfs = []
        for month in months:
            deliveries = self.deliveries(table, market=market, month=month)
            if not deliveries and not self.allow_missing:
                template = self.templates[table.name]
                raise FileNotFoundError(
                    f"{table.name}: nothing for {market} {month} at {template}"
                )
            for path, *_, lifestage in deliveries:
                lifestage_values = {} if lifestage is None else {"lifestage": lifestage}
                path_values = {
                    "market": market,
                    "data_month": month,
                    **lifestage_values,
                }
                dfs.append(self._read_folder(table, path, path_values))
        return union_by_name(dfs) if dfs else create_empty_df(self.spark, table.schema)

    def deliveries(self, table: Table, **filters: object) -> list[Delivery]:
        """List the table's delivery folders, optionally filtered by ``market`` or ``month``."""
        template = self.templates[table.name].rstrip("/")
        pattern = _compile_path_pattern(template)
        values_by_path = {}
        for path in glob(
            self.spark, template.format(**dict.fromkeys(PLACEHOLDERS, "*") | filters)
        ):
            if match := pattern.search(path):
                groups = match.groupdict()
                escaped = {
                    name: re.sub(r"[][{}*?\\]", r"\\\g<0>", groups[name])
                    for name in groups
                }
                values_by_path[template.format(**escaped)] = (
                    groups.get("market"),
                    int(groups["month"]) if "month" in groups else None,
                    (
                        _decode_list_name(groups["lifestage"])
                        if "lifestage" in groups
                        else None
                    ),
                )
        return [
            Delivery(path, *path_values) for path, path_values in values_by_path.items()
        ]

    def _read_folder(
        self, table: Table, path: str, path_values: Mapping[str, object]
    ) -> DataFrame:
        rename_map = {
            SUPPLIER_COLUMN_NAMES.get(name, name): name for name in table.schema.names
        }
        df = (
            self.spark.read.parquet(path)
            .withColumnsRenamed(rename_map)
            .withColumns({name: lit(value) for name, value in path_values.items()})
        )
        return select_declared_columns(df, table, path)


def _compile_path_pattern(template: str) -> re.Pattern:
    """Build a regex that captures placeholder values from a path suffix, skipping hidden names."""
    if "{" not in template:
        return re.compile("")
    suffix = template[template.rfind("/", 0, template.index("{")) + 1 :]
    pattern, seen = "/", set()
    for token in re.split(r"(\{\w+\}|[*?])", suffix):
        name = token[1:-1]
        if token in seen:
            pattern += f"(?P={name})"
        elif token.startswith("{"):
            pattern += f"(?!(?<=/)[_.])(?P<{name}>{PLACEHOLDERS[name]})"
            seen.add(token)
        else:
            pattern += {"*": "[^/]*", "?": "[^/]"}.get(token, re.escape(token))
    return re.compile(f"{pattern}$")


def _decode_list_name(segment: str) -> str:
    """URL-decode a path segment, mapping Spark's default partition name to an empty string."""
    return "" if segment == "__HIVE_DEFAULT_PARTITION__" else unquote(segment)
