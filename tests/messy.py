"""Generate small random tables with frequent edge cases and ties. All data is synthetic."""

import math
import random

from idpair.functions.ids import ZERO_ID
from idpair.sources.schemas import LIFESTAGES
from tests.tables import (
    band,
    make_cell_row,
    device,
    entry,
    home,
    household,
    pair,
    profile,
    uuid,
)

IDS = [
    *map(uuid, range(60)),
    uuid(1).upper(),
    f" {uuid(2)} ",
    f"{uuid(3)}\n",
    "abc",
    "",
]
MONTHS = [202011, 202012, 202101, 202102, 202103, *[202104, 202105, 202106] * 4, 202201]
LANDING_TIMES = [
    "2021-04-30T23:59:59",
    "2021-05-10T00:00:00",
    "2021-05-17T00:00:00",
    "2021-06-30T23:59:59.999999",
    "2021-07-01T00:00:00",
    "2021-07-01T00:00:01",
]

# The last two values sort differently by code point than by UTF-16 code unit.
VENDORS = [
    *["Acme", "Bolt"] * 6,
    "ACME",
    " Acme",
    "Élan/2",
    "007",
    "",
    None,
    "￮",
    "\U0001f4f1",
]
DEVICE_NAMES = [
    "One",
    "One",
    "Two",
    "Two",
    "Three",
    "Four",
    "Five",
    "Six",
    "Seven",
    "x" * 2100,
    "",
    None,
]
YEARS = [
    "2019_may",
    "2017",
    "2019_q4",
    "2019 Q4",
    "2018_été",
    "unknown",
    "2030",
    "2018\n",
    None,
]
PRICES = [99.5, 129.0, 129.0, 640.25, 1150.0, 0.0, -1.0, math.nan, math.inf, None]
OS_VERSIONS = [
    "Droid 9.0",
    "Droid 10",
    "Droid 009",
    "Pear 14.3",
    "Pear 0",
    "9" * 25,
    "Pear",
    None,
]
CARRIERS = [*["Redtel", "Bluetel"] * 3, " Redtel", "ฟ้าเทล", "", None]
GEOHASHES = [
    "w283bcdef",
    "w283bcxyz",
    "w283bd000",
    "w283c1111",
    "W283BCDEF",
    "w283",
    "w",
    "",
    None,
]
POINTS = [
    *((3.1 + step / 90, 101.6 + step / 70) for step in range(6)),
    (0.0, 0.0),
    (101.6, 3.1),
    (math.nan, 101.6),
    (3.1, None),
    (90.0, 10.0),
    (89.995, -170.0),
    (-16.0, 179.995),
    (-16.0, -180.0),
]


class RandomValueGenerator(random.Random):
    """Generate random column values and rows for the source tables."""

    def ifa(self) -> str | None:
        return (
            self.choice([None, ZERO_ID]) if self.random() < 0.06 else self.choice(IDS)
        )

    def market(self) -> str:
        return self.choice(["MY", "MY", "TH"])

    def delivery(self) -> dict:
        month = self.choice(MONTHS)
        landed = self.choice(LANDING_TIMES)
        return {"month": month, "market": self.market(), "landed": landed}

    def some(self, value_factory) -> list | None:
        length = self.choice([None, 0, 1, 1, 2, 2, 5])
        return None if length is None else [value_factory() for _ in range(length)]

    def device(self) -> dict | None:
        if self.random() < 0.08:
            return self.choice([None, device(None)])
        return device(
            self.choice(VENDORS),
            device_name=self.choice(DEVICE_NAMES),
            device_manufacturer=self.choice(VENDORS),
            device_model=self.choice(["m1", "M1 ", "É2", "é2", " ", None]),
            device_year_of_release=self.choice(YEARS),
            platform=self.choice(["Droid", "Droid", "Pear", "", None]),
            major_os=self.choice(OS_VERSIONS),
            device_category=self.choice(["Phone", None]),
            price=self.choice(PRICES),
            pricegrade=self.choice([*"11223344", "unknown", "12", None]),
        )

    def pair(self) -> dict:
        devices = {"device_old": self.device(), "device_new": self.device()}
        return pair(self.ifa(), self.ifa(), **self.delivery()) | devices

    def profile(self) -> dict:
        return profile(
            self.ifa(),
            self.some(lambda: self.choice(CARRIERS)),
            gender=self.choice(["F", "M", "f", "U", None]),
            age=self.choice(["18-24", "50+", "unknown", None]),
            connection=self.choice(["3g", "4G", "wifi", None]),
            requests=self.choice([-5, 0, 7, 10**12, None]),
            **self.delivery(),
        )

    def band(self) -> dict:
        affluence = self.choice(["low", "low", "mid", "high", "Low", "", None])
        return band(self.ifa(), affluence, **self.delivery())

    def entry(self) -> dict:
        lifestage = self.choice([*LIFESTAGES[:3], "007", ""])
        return entry(self.ifa(), lifestage, self.choice(MONTHS), self.market())

    def home(self) -> dict:
        return home(
            self.ifa(),
            self.choice(GEOHASHES),
            self.choice(POINTS),
            areas=[self.choice(["North", "เหนือ", None]) for _ in range(3)],
            days=self.choice([3, 3, 20, None]),
            month=self.choice([202012, 202106, 202106, 202106]),
        )

    def household(self) -> dict:
        household_id = self.choice([*range(12), None])
        size = self.choice([1, 4, None])
        return household(
            household_id,
            self.some(self.ifa),
            self.choice(GEOHASHES),
            size,
            self.market(),
        )

    def with_repeats(self, row_factory, count: int) -> list[dict]:
        """Generate ``count`` rows plus 10% duplicates, some with a different ``landed_at``."""
        rows = [row_factory() for _ in range(count)]
        duplicates = self.sample(rows, count // 10)
        return rows + [
            row | {"landed_at": self.choice(rows).get("landed_at")}
            for row in duplicates
        ]


def generate_messy_rows(seed: int = 2) -> dict[str, list[dict]]:
    """Generate rows for ``write_tables``, keyed by table name."""
    rng = RandomValueGenerator(seed)
    pairs = rng.with_repeats(rng.pair, 220)
    corrections = [row | {"device_new": rng.device()} for row in rng.sample(pairs, 10)]
    self_links = [
        pair(uuid(1), ifa, month=202105) for ifa in (uuid(1), uuid(1).upper())
    ]
    geohashes = [
        "w283bc",
        "w283bd",
        "w283c1",
        *(f"zz{i:04d}" for i in range(len(POINTS))),
    ]
    return {
        "pairs": pairs + corrections + self_links,
        "telco": rng.with_repeats(rng.profile, 500),
        "affluence": rng.with_repeats(rng.band, 300),
        "lists": rng.with_repeats(rng.entry, 350),
        "homes_my": rng.with_repeats(rng.home, 110),
        "homes_th": rng.with_repeats(rng.home, 110),
        "households": rng.with_repeats(rng.household, 80),
        "cells": [
            make_cell_row(
                geohash,
                point,
                area_type=rng.choice(["core", None]),
                market=rng.market(),
            )
            for geohash, point in zip(geohashes, POINTS)
        ],
    }
