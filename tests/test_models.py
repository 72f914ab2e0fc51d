"""Test that models beat simple baselines on held-out data without data leakage."""

import math
import random

import numpy as np
import pytest

from idpair.definitions import load_sql_definition
from idpair.functions.ids import ZERO_ID
from idpair.models.affluence import BANDS, affluence_imputation
from idpair.models.false_links import false_link_scores
from idpair.models.lookalikes import lifestage_lookalikes
from idpair.models.next_price import new_price_model
from idpair.models.next_vendor import next_vendor_model
from idpair.models.propensity import switch_propensity
from idpair.models.segments import SHARE_COLUMNS, area_segments
from tests.comparison import assert_matches_sql, count_row_occurrences, fetch_rows
from tests.messy import generate_messy_rows
from tests.tables import device, home, household, pair, profile

SWITCHES = load_sql_definition("operators/switches")
PREDICTION_COLUMNS = ["guess_1", "guess_2", "guess_3"]
TELCO_IDS_SQL = f"""
    SELECT DISTINCT market, ifa, right(ifa, 1) IN ('0', '1', '2') AS held_out
    FROM telco_profiles WHERE ifa <> '{ZERO_ID}'
"""


def compute_roc_auc(scores, labels):
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (num_positives + 1) / 2) / num_negatives


def is_held_out(row):
    return (row["ifa"] or "").endswith(("0", "1", "2"))


def override_messy_rows(table_name, predicate, **overrides):
    """Return the messy dataset with ``overrides`` applied to matching rows of one table."""
    dataset = generate_messy_rows()
    return dataset | {
        table_name: [
            row | overrides if predicate(row) else row for row in dataset[table_name]
        ]
    }


def collect_sorted_values(df, key_cols, value_col):
    return [row[value_col] for row in df.orderBy(*key_cols, value_col).collect()]


def test_propensity_ranks_switchers_above_non_switchers(spark, large_dir):
    scored_pdf = switch_propensity(spark, large_dir).toPandas()
    assert compute_roc_auc(scored_pdf.score, scored_pdf.switched) >= 0.62


def test_propensity_scores_every_active_id_without_temporal_leakage(
    spark, messy_dir, tables
):
    scored_df = switch_propensity(spark, messy_dir)
    sql = f"""
        SELECT DISTINCT t.market, ifa, old_ifa IS NOT NULL AS switched FROM telco_profiles t
        LEFT JOIN device_pairs p ON p.market = t.market AND old_ifa = ifa AND p.data_month = 202106
        WHERE t.data_month = 202105 AND ifa <> '{ZERO_ID}'
    """
    assert_matches_sql(scored_df.drop("score"), sql, messy_dir)

    dataset = generate_messy_rows()
    for table_name in ("pairs", "telco"):
        dataset[table_name] = [
            row for row in dataset[table_name] if row["data_month"] <= 202105
        ]
    history_only_df = switch_propensity(spark, tables(**dataset))
    scores = collect_sorted_values(scored_df, ["market", "ifa"], "score")
    assert all(0 < score < 1 for score in scores)
    assert collect_sorted_values(
        history_only_df, ["market", "ifa"], "score"
    ) == pytest.approx(scores)


def test_vendor_model_beats_top_three_popularity_baseline(spark, large_dir):
    sql = f"""
        SELECT new_vendor FROM ({SWITCHES}) WHERE data_month < 202106 AND new_vendor IS NOT NULL
        GROUP BY ALL ORDER BY count(*) DESC LIMIT 3
    """
    top_vendors = [vendor for (vendor,) in fetch_rows(sql, large_dir)]
    predictions_pdf = next_vendor_model(spark, large_dir).toPandas()
    hits = (
        predictions_pdf[PREDICTION_COLUMNS]
        .eq(predictions_pdf.new_vendor, axis=0)
        .any(axis=1)
    )
    assert hits.mean() >= predictions_pdf.new_vendor.isin(top_vendors).mean() + 0.04


def test_every_switch_gets_three_vendor_predictions_without_label_leakage(
    spark, messy_dir, tables
):
    predictions_df = next_vendor_model(spark, messy_dir)
    sql = f"""
        SELECT market, old_ifa, new_ifa, old_vendor, new_vendor FROM ({SWITCHES})
        WHERE data_month = 202106 AND new_vendor IS NOT NULL
    """
    assert_matches_sql(predictions_df.drop(*PREDICTION_COLUMNS), sql, messy_dir)
    assert all(
        len(set(vendors) - {None}) == 3
        for vendors in count_row_occurrences(predictions_df, *PREDICTION_COLUMNS)
    )

    relabeled_dataset = override_messy_rows(
        "pairs", lambda row: row["data_month"] >= 202106, device_new=device("Unseen")
    )
    relabeled_df = next_vendor_model(spark, tables(**relabeled_dataset))
    assert (
        count_row_occurrences(predictions_df.drop("new_vendor")).keys()
        <= count_row_occurrences(relabeled_df.drop("new_vendor")).keys()
    )


def test_predictions_are_null_padded_when_training_has_too_few_vendors(spark, tables):
    pairs = [
        pair("a", "x"),
        pair("b", "y", old=device("Unseen"), month=202106, market="TH"),
    ]
    assert count_row_occurrences(
        next_vendor_model(spark, tables(pairs=pairs)), *PREDICTION_COLUMNS
    ) == {("Acme", None, None): 1}


def test_price_model_beats_median_baseline(spark, large_dir):
    sql = f"""
        SELECT median(device_new.price) FROM ({SWITCHES})
        WHERE data_month < 202106 AND isfinite(device_new.price) AND device_new.price > 0
    """
    [(median,)] = fetch_rows(sql, large_dir)
    predictions_pdf = new_price_model(spark, large_dir).toPandas()
    log_mae = (
        np.log(predictions_pdf.predicted_price / predictions_pdf.new_price).abs().mean()
    )
    assert log_mae <= 0.85 * np.log(median / predictions_pdf.new_price).abs().mean()


def test_every_priced_switch_gets_a_prediction_without_label_leakage(
    spark, messy_dir, tables
):
    predictions_df = new_price_model(spark, messy_dir)
    sql = f"""
        SELECT market, old_ifa, new_ifa, device_new.price AS new_price FROM ({SWITCHES})
        WHERE data_month = 202106 AND isfinite(new_price) AND new_price > 0
    """
    assert_matches_sql(predictions_df.drop("predicted_price"), sql, messy_dir)

    dataset = generate_messy_rows()
    for row in dataset["pairs"]:
        if row["data_month"] >= 202106 and (row["device_new"] or {}).get("price"):
            row["device_new"] = row["device_new"] | {
                "price": row["device_new"]["price"] * 8
            }
    relabeled_df = new_price_model(spark, tables(**dataset))
    prices = collect_sorted_values(
        predictions_df, ["old_ifa", "new_ifa"], "predicted_price"
    )
    assert all(0 < price < math.inf for price in prices)
    assert collect_sorted_values(
        relabeled_df, ["old_ifa", "new_ifa"], "predicted_price"
    ) == pytest.approx(prices)


def test_price_model_handles_single_training_example(spark, tables):
    pairs = [
        pair("a", "x", new=device(price=200.0), month=month)
        for month in (202101, 202106)
    ]
    (row,) = new_price_model(spark, tables(pairs=pairs)).collect()
    assert row.predicted_price == pytest.approx(200)


def test_affluence_imputation_beats_majority_class_baseline(spark, large_dir):
    labeled_pdf = affluence_imputation(spark, large_dir).dropna().toPandas()
    majority_band = labeled_pdf[~labeled_pdf.held_out].known_band.mode()[0]
    held_out_pdf = labeled_pdf[labeled_pdf.held_out]
    accuracy = (held_out_pdf.predicted_band == held_out_pdf.known_band).mean()
    assert accuracy >= (held_out_pdf.known_band == majority_band).mean() + 0.04


def test_every_id_gets_an_affluence_band_without_label_leakage(
    spark, messy_dir, tables
):
    imputed_df = affluence_imputation(spark, messy_dir)
    sql = f"""
        SELECT ifa, held_out, first(
            final_affluence ORDER BY data_month DESC, landed_at DESC, final_affluence DESC
        ) AS known_band
        FROM ({TELCO_IDS_SQL})
        LEFT JOIN (FROM affluence_bands WHERE final_affluence IN {tuple(BANDS)}) USING (market, ifa)
        WHERE market = 'MY' GROUP BY ALL
    """
    assert_matches_sql(imputed_df.drop("predicted_band"), sql, messy_dir)

    relabeled_dataset = override_messy_rows(
        "affluence", is_held_out, final_affluence="ultra_high"
    )
    predictions = count_row_occurrences(imputed_df, "ifa", "predicted_band")
    assert all(band in BANDS for _, band in predictions)
    assert (
        count_row_occurrences(
            affluence_imputation(spark, tables(**relabeled_dataset)),
            "ifa",
            "predicted_band",
        )
        == predictions
    )


def test_lookalikes_rank_held_out_members_above_non_members(spark, large_dir):
    held_out_pdf = lifestage_lookalikes(spark, large_dir).where("held_out").toPandas()
    held_out_pdf = held_out_pdf[
        held_out_pdf.groupby(["market", "ifa"]).listed.transform("any")
    ]
    aucs = [
        compute_roc_auc(group.score, group.listed)
        for _, group in held_out_pdf.groupby("lifestage")
    ]
    assert np.mean(aucs) >= 0.62


def test_lookalikes_score_every_id_for_every_list_without_label_leakage(
    spark, messy_dir, tables
):
    scored_df = lifestage_lookalikes(spark, messy_dir)
    sql = f"""
        SELECT market, t.ifa, lifestage, held_out, count(*) FILTER (l.ifa = t.ifa) > 0 AS listed
        FROM ({TELCO_IDS_SQL}) t JOIN lifestage_lists l USING (market) GROUP BY ALL
    """
    assert_matches_sql(scored_df.drop("score"), sql, messy_dir)

    relabeled_df = lifestage_lookalikes(
        spark, tables(**override_messy_rows("lists", is_held_out, lifestage="single"))
    )
    key_cols = ["market", "ifa", "lifestage"]
    scores = collect_sorted_values(scored_df, key_cols, "score")
    assert all(0 < score < 1 for score in scores)
    assert collect_sorted_values(relabeled_df, key_cols, "score") == scores


def test_segments_explain_most_of_the_variance(spark, large_dir):
    areas_pdf = area_segments(spark, large_dir).toPandas()
    within_deviations = areas_pdf[SHARE_COLUMNS] - areas_pdf.groupby("segment")[
        SHARE_COLUMNS
    ].transform("mean")
    total_deviations = areas_pdf[SHARE_COLUMNS] - areas_pdf[SHARE_COLUMNS].mean()
    assert set(areas_pdf.segment) == set(range(5))
    assert (within_deviations**2).to_numpy().sum() <= 0.4 * (
        total_deviations**2
    ).to_numpy().sum()
    assert areas_pdf.groupby(SHARE_COLUMNS).segment.nunique().max() == 1


def test_area_price_grade_shares_match_sql(spark, messy_dir):
    share_exprs = ", ".join(f"avg((grade = '{n}')::INT) AS share_{n}" for n in "1234")
    sql = f"""
        SELECT market, home_geohash6, count(*) AS switches, {share_exprs}
        FROM (SELECT *, device_new.pricegrade AS grade FROM ({SWITCHES}))
        JOIN (
            SELECT DISTINCT market, ifa AS owner, left(home_geohash, 6) AS home_geohash6
            FROM ({load_sql_definition("sources/homes")})
            WHERE data_month = 202106 AND length(home_geohash) >= 6) USING (market, owner)
        WHERE grade IN ('1', '2', '3', '4') GROUP BY ALL
    """
    assert_matches_sql(area_segments(spark, messy_dir).drop("segment"), sql, messy_dir)


def test_single_area_forms_one_segment(spark, tables):
    pairs = [pair("a", "x", new=device(pricegrade="2"))]
    areas_df = area_segments(spark, tables(pairs=pairs, homes_my=[home("a", "w283bc")]))
    assert count_row_occurrences(areas_df, "share_2", "segment") == {(1.0, 0): 1}


def test_links_between_different_people_get_the_highest_scores(spark, tables):
    # Each synthetic person has an old and a new ID; every tenth link points to the next person.
    rng = random.Random(7)
    dataset = {"telco": [], "homes_my": [], "households": []}
    for person in range(201):
        ids = [f"old {person}", f"new {person}"]
        attributes = (
            [rng.choice("ABC")],
            rng.choice("FM"),
            rng.choice(["18-24", "25-34", "50+"]),
        )
        dataset["telco"] += [
            profile(ifa, *attributes) for ifa in ids if rng.random() < 0.8
        ]
        point = (3 + person / 20, 101.0)
        dataset["homes_my"] += [
            home(ifa, point=point) for ifa in ids if rng.random() < 0.8
        ]
        dataset["households"].append(
            household(person, [ifa for ifa in ids if rng.random() < 0.8])
        )
    pairs = [
        pair(f"old {person}", f"new {person + (person % 10 == 0)}")
        for person in range(200)
    ]

    scored_pdf = false_link_scores(spark, tables(pairs=pairs, **dataset)).toPandas()
    is_false_link = scored_pdf.old_ifa.str[4:] != scored_pdf.new_ifa.str[4:]
    assert compute_roc_auc(scored_pdf.score, is_false_link) >= 0.97
    assert scored_pdf.score.mean() == pytest.approx(0.1, abs=0.03)


def test_carrier_match_ignores_array_position(spark, tables):
    carriers_by_id = {
        "a": ["A", "B"],
        "reordered": ["B", "A"],
        "last": ["C", None, " b"],
        "other": ["C"],
    }
    pairs = [pair("a", ifa) for ifa in list(carriers_by_id)[1:]]
    data_dir = tables(
        pairs=pairs, telco=[profile(*entry) for entry in carriers_by_id.items()]
    )
    links_by_id = {
        row.new_ifa: row for row in false_link_scores(spark, data_dir).collect()
    }
    assert [links_by_id[ifa].same_carrier for ifa in list(carriers_by_id)[1:]] == [
        True,
        True,
        False,
    ]
    assert (
        links_by_id["reordered"].score
        == links_by_id["last"].score
        < links_by_id["other"].score
    )


def test_every_link_has_a_score_or_an_exclusion_reason(spark, messy_dir):
    links_df = false_link_scores(spark, messy_dir)
    all_links_sql = "SELECT DISTINCT market, old_ifa, new_ifa FROM device_pairs"
    assert_matches_sql(
        links_df.select("market", "old_ifa", "new_ifa"), all_links_sql, messy_dir
    )

    scored_df = links_df.where("reason IS NULL")
    sql = f"""
        WITH members AS (
            FROM ({load_sql_definition("dimensions/household_member_rows")})
            WHERE household_id IS NOT NULL)
        SELECT l.*, bool_or(a.household_id = b.household_id) AS same_household
        FROM ({load_sql_definition("identity/link_home_distance")}) l
        LEFT JOIN members a ON a.market = l.market AND a.ifa = old_ifa
        LEFT JOIN members b ON b.market = l.market AND b.ifa = new_ifa
        WHERE old_ifa <> new_ifa GROUP BY ALL
    """
    features_df = scored_df.select(
        "market", "old_ifa", "new_ifa", "distance_km", "same_household"
    )
    assert_matches_sql(features_df, sql, messy_dir)
    assert all(0 < row.score < 1 for row in scored_df.collect())
