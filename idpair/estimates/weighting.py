"""Raking weights that calibrate the ids on lifestage lists to the full telco population."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from idpair.sources.keys import ID_MONTH_KEY, MARKET_MONTH_KEY
from idpair.sources.schemas import LISTS, TELCO, TELCO_ATTRIBUTES
from idpair.sources.tables import read_tables


def build_panel_cells(telco: DataFrame, lists: DataFrame) -> DataFrame:
    """Count population ``units`` and ``panel_units`` per market, month and attribute combination.

    A unit is a distinct combination of id and attributes. The panel is the ids on lifestage lists.
    """
    panel_ids = lists.select(*ID_MONTH_KEY).distinct().withColumn("listed", lit(True))
    return (
        telco.dropna(subset="ifa")
        .select(*ID_MONTH_KEY, *TELCO_ATTRIBUTES)
        .distinct()
        .join(panel_ids, ID_MONTH_KEY, "left")
        .groupBy(*MARKET_MONTH_KEY, *TELCO_ATTRIBUTES)
        .agg(count("*").alias("units"), count("listed").alias("panel_units"))
    )


def rake(cells: DataFrame, num_iterations: int = 20) -> DataFrame:
    """Compute a ``weight`` for each panel cell by iterative proportional fitting (raking).

    All units in a cell share its weight, so each market and month is fitted in one task from a
    table with one row per combination of the three attributes, regardless of the number of ids.
    """

    def fit_weights(month_cells: pd.DataFrame) -> pd.DataFrame:
        in_panel = month_cells.panel_units.to_numpy() > 0
        panel = month_cells[in_panel].drop(columns="units")
        margins = []
        for attribute in TELCO_ATTRIBUTES:
            codes, _ = pd.factorize(month_cells[attribute], use_na_sentinel=False)
            margins.append((codes[in_panel], np.bincount(codes, month_cells.units)))
        weights = np.ones(len(panel))
        for codes, target_totals in margins * num_iterations:
            weights *= (
                target_totals[codes]
                / np.bincount(codes, weights * panel.panel_units)[codes]
            )
        return panel.assign(weight=weights)

    schema = cells.drop("units").withColumn("weight", lit(1.0)).schema
    return cells.groupBy(*MARKET_MONTH_KEY).applyInPandas(fit_weights, schema)


def panel_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the panel ids so that lifestage metrics represent the full telco population."""
    return rake(build_panel_cells(*read_tables(spark, data_dir, TELCO, LISTS)))
