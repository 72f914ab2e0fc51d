"""Wide table specs. Adding a market or period requires only a new spec, not a new job."""

from collections.abc import Sequence
from dataclasses import dataclass

from idpair.sources.schemas import HOME_MONTH, REGION_COLUMNS


@dataclass(frozen=True)
class WideTableSpec:
    """Configuration for the rows and columns of a wide table.

    Attributes:
        name: The table name used in reports and logs.
        market: The market code, such as ``MY``.
        months: The yyyyMM months of pairs, telco profiles and affluence bands. With more than one,
            the table has a ``month`` column holding each month's 1-based index in this sequence.
        list_months: The audience list months. Defaults to ``months``.
        region_columns: The region columns to select from the homes table. Defaults to the
            market's three standard columns.
        with_affluence: Whether the market has an affluence source.
        home_month: The snapshot month of the homes table.
        list_columns: Audience list columns to keep, such as ``lifestage``. If empty, joining
            the lists only duplicates an id's rows once per entry.
        own_devices: Use only each pair's own two devices instead of every device reported for
            either of its ids.
        own_carriers: Explode each row by its own carriers instead of the carriers of all rows
            with the same old id.
    """

    name: str
    market: str
    months: Sequence[int]
    list_months: Sequence[int] | None = None
    region_columns: Sequence[str] | None = None
    with_affluence: bool = True
    home_month: int = HOME_MONTH
    list_columns: Sequence[str] = ()
    own_devices: bool = False
    own_carriers: bool = False

    def __post_init__(self) -> None:
        for months in (self.months, self.audience_months, [self.home_month]):
            all_valid = all(1 <= month % 100 <= 12 for month in months)
            if not months or not all_valid or len(set(months)) < len(months):
                raise ValueError(
                    f"{self.name}: {months} is not a list of different yyyyMM months"
                )
        if self.region_columns is None and self.market not in REGION_COLUMNS:
            raise ValueError(f"{self.name}: market {self.market} needs region_columns")

    @property
    def audience_months(self) -> Sequence[int]:
        """The audience list months."""
        return self.months if self.list_months is None else self.list_months

    @property
    def regions(self) -> Sequence[str]:
        """The region columns to select from the homes table."""
        return (
            REGION_COLUMNS[self.market]
            if self.region_columns is None
            else self.region_columns
        )

    @property
    def month_columns(self) -> list[str]:
        """The month index column, or an empty list for a single-month table."""
        return ["month"] if len(self.months) > 1 else []


FIRST_QUARTER = (202101, 202102, 202103)

MY_MONTH = WideTableSpec("wide_table_my_month", "MY", (202101,))
MY_QUARTER = WideTableSpec("wide_table_my_quarter", "MY", FIRST_QUARTER)
TH_QUARTER = WideTableSpec(
    "wide_table_th_quarter",
    "TH",
    FIRST_QUARTER,
    list_months=(202011, 202012, 202101),
    with_affluence=False,
)

DASHBOARD_TABLES = (MY_MONTH, MY_QUARTER, TH_QUARTER)
