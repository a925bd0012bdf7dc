import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, lit, when

from closecall.columns import (
    FEATURES,
    MACRO_SERIES,
    PRICE_FEATURES,
    MacroSources,
    get_available_features,
)
from closecall.frames import create_local_df
from closecall.operators.alignment import with_macro_levels
from closecall.operators.dataset import (
    add_features,
    labelled_days,
    get_latest_complete_rows,
    conform_dataset,
    with_features,
)
from closecall.operators.smoothing import with_emas, with_macd
from tests.brute_force import sort_by_symbol_and_date, ema
from tests.builders import make_bars_df, day, random_walk

RANDOM_WALK_CLOSES = random_walk(60, level=1.0)
# Synthetic closes that alternate between +25% and -20% returns, then double.
ALTERNATING_CLOSES = [4.0, 5.0] * 11 + [10.0]


@pytest.fixture(scope="module")
def rows_by_symbol(spark):
    closes = {
        "walk": RANDOM_WALK_CLOSES,
        "example": ALTERNATING_CLOSES,
        "other_future": RANDOM_WALK_CLOSES[:40] + [2.0] * 20,
        "constant": [1.25] * 30,
        "twenty": RANDOM_WALK_CLOSES[:20],
        "twenty_one": RANDOM_WALK_CLOSES[:21],
    }
    day_number = datediff("date", lit(day(-1))).cast("double")
    macro_levels = {
        name: day_number * factor for factor, name in enumerate(MACRO_SERIES, start=1)
    }
    bars_df = make_bars_df(spark, closes).withColumns(macro_levels)
    features_pdf = sort_by_symbol_and_date(add_features(bars_df.repartition(3)))
    return {
        symbol: group.reset_index(drop=True)
        for symbol, group in features_pdf.groupby("symbol")
    }


def test_features_and_label_have_no_nulls(rows_by_symbol):
    assert rows_by_symbol["walk"][[*FEATURES, "y_up"]].notna().all(axis=None)


def test_features_and_labels_match_worked_example(rows_by_symbol):
    example_pdf = rows_by_symbol["example"]
    expected_first_and_last = {
        "ret_lag1": [0.25, 0.25],
        "ret_lag2": [-0.2, -0.2],
        "ret_rollmean_5": [-0.1 / 5, 1.1 / 5],
        "mom_10": [0, 10 / 4 - 1],
        "ma20_ratio": [4 / 4.5 - 1, 10 / 4.8 - 1],
        "rsi_14": [100 * 7 / 14, 100 * 12 / 18],
    }
    for name, expected in expected_first_and_last.items():
        np.testing.assert_allclose(
            example_pdf[name].iloc[[0, -1]], expected, atol=1e-8, err_msg=name
        )
    assert example_pdf.ret_rollstd_20[0] == pytest.approx(0.225 * (20 / 19) ** 0.5)
    assert example_pdf.y_up.tolist() == [1, 1, 0]


def test_macd_matches_worked_example(spark):
    second_row = sort_by_symbol_and_date(
        with_macd(make_bars_df(spark, {"a": [0, 351]}))
    ).iloc[1]
    actual = second_row[["ema12", "ema26", "macd", "macd_signal", "macd_hist"]]
    assert actual.tolist() == pytest.approx([54, 26, 28, 5.6, 22.4])


def test_single_day_features_match_definitions(rows_by_symbol):
    closes = np.array(RANDOM_WALK_CLOSES[:31])
    returns = closes[1:] / closes[:-1] - 1
    price_changes = np.diff(closes)[-14:]
    expected = {
        "ret_lag1": returns[-2],
        "ret_lag5": returns[-6],
        "ret_rollmean_5": returns[-5:].mean(),
        "ret_rollstd_20": returns[-20:].std(ddof=1),
        "range_pct": 0.02 / closes[-1],
        "mom_10": closes[-1] / closes[-11] - 1,
        "ma20_ratio": closes[-1] / closes[-20:].mean() - 1,
        "rsi_14": 100
        * price_changes[price_changes > 0].sum()
        / np.abs(price_changes).sum(),
        "dow_sin": np.sin(2 * np.pi * day(30).weekday() / 7),
        "vix_lag1": 30,
        "dgs2_lag1": 60,
        "dgs10_lag1": 90,
        "term_spread_lag1": 30,
        "dtwexbgs_ret_lag1": 1 / 29,
        "sp500_ret_lag1": 1 / 29,
    }
    actual = rows_by_symbol["walk"].set_index("date").loc[day(30), list(expected)]
    assert actual.to_dict() == pytest.approx(expected)


def test_label_is_next_bar_direction_and_zero_on_last_bar(rows_by_symbol):
    expected_labels = (np.diff(RANDOM_WALK_CLOSES)[20:] > 0).astype(int).tolist()
    assert rows_by_symbol["walk"].y_up.tolist() == [*expected_labels, 0]


def test_drops_first_twenty_bars_as_warmup(rows_by_symbol):
    assert "twenty" not in rows_by_symbol
    assert rows_by_symbol["twenty_one"].date.tolist() == [day(20)]


def test_features_have_no_lookahead(rows_by_symbol):
    original_pdf, altered_pdf = (
        rows_by_symbol[symbol][list(FEATURES)] for symbol in ("walk", "other_future")
    )
    pd.testing.assert_frame_equal(original_pdf[:20], altered_pdf[:20], check_exact=True)


def test_constant_close_yields_zero_rsi_macd_and_volatility(rows_by_symbol):
    constant_pdf = rows_by_symbol["constant"][
        ["rsi_14", "macd_hist", "ret_rollstd_20", "y_up"]
    ]
    assert (constant_pdf == 0).all(axis=None)


def test_available_features_depend_on_input_columns(spark):
    features_df = add_features(
        make_bars_df(spark, {"a": RANDOM_WALK_CLOSES})
        .drop("high")
        .withColumn("dgs2", lit(1.0))
    )
    with pytest.warns(
        RuntimeWarning, match="range_pct, vix_lag1, dgs10_lag1, term_spread_lag1"
    ):
        assert set(get_available_features(features_df)) == {
            *PRICE_FEATURES,
            "dgs2_lag1",
        } - {"range_pct"}
    with pytest.raises(ValueError, match="none of the model features"):
        get_available_features(features_df.select("close"))
    with pytest.raises(ValueError, match="vix_lag1"):
        conform_dataset(features_df)


def test_macro_source_flags_select_series_and_features():
    sources = MacroSources(vix=False, stock_index=False)
    assert sources.series == ("dgs2", "dgs10", "dtwexbgs")
    assert set(FEATURES) - set(sources.features) == {"vix_lag1", "sp500_ret_lag1"}


def test_conform_dataset_rejects_null_features(spark):
    incomplete_df = with_features(make_bars_df(spark, {"a": RANDOM_WALK_CLOSES}))
    with pytest.raises(Exception, match="ret_lag1 is null"):
        conform_dataset(incomplete_df, PRICE_FEATURES).collect()


def test_macd_matches_recursive_definition_across_blocks(spark):
    closes = random_walk(4000, level=5000.0)
    closes[1800:] = [close / 1000 for close in closes[1800:]]
    actual = sort_by_symbol_and_date(with_macd(make_bars_df(spark, {"a": closes})))
    macd = ema(closes, 12) - ema(closes, 26)
    np.testing.assert_allclose(actual.ema26, ema(closes, 26), rtol=1e-13)
    np.testing.assert_allclose(
        actual.macd_hist, macd - ema(macd, 9), rtol=0, atol=1e-10
    )
    assert actual.loc[0, ["macd", "macd_signal", "macd_hist"]].tolist() == [0, 0, 0]


@pytest.mark.parametrize(("at", "close"), [(745, 1e30), (24, 1e30), (700, 1e250)])
def test_emas_propagate_outlier_through_later_blocks(spark, at, close):
    closes = random_walk(4000)
    closes[at] = close
    actual = sort_by_symbol_and_date(with_macd(make_bars_df(spark, {"a": closes})))
    macd = ema(closes, 12) - ema(closes, 26)
    np.testing.assert_allclose(actual.ema26, ema(closes, 26), rtol=1e-11)
    np.testing.assert_allclose(
        actual.macd_hist, macd - ema(macd, 9), rtol=1e-10, atol=1e-10
    )


def test_labelled_days_match_rows_with_complete_features(spark):
    rng = np.random.default_rng(0)
    closes = {
        f"s{n}": rng.choice([1, -1, 0], 150, p=[0.49, 0.49, 0.02]) for n in range(20)
    }
    bars_df = make_bars_df(spark, closes).withColumn(
        "low", when(F.day("date") != 9, col("low"))
    )
    actual_df = labelled_days(bars_df)
    expected_df = (
        with_features(bars_df)
        .dropna(subset=list(PRICE_FEATURES))
        .select(actual_df.columns)
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect()) != []


def test_latest_complete_row_skips_trailing_incomplete_bars(spark):
    bars_df = make_bars_df(spark, {"a": random_walk(2000)})
    bars_df = bars_df.withColumn("high", when(col("date") < day(1997), col("high")))
    (latest,) = get_latest_complete_rows(with_features(bars_df)).collect()
    expected = add_features(bars_df).orderBy(desc("date")).first()
    assert (latest.date, latest.n_later_bars) == (day(1996), 3)
    for name in PRICE_FEATURES:
        assert latest[name] == pytest.approx(expected[name], abs=1e-12), name


@pytest.mark.parametrize("span", [2, 200])
def test_ema_matches_reference_for_short_and_long_spans(spark, span):
    closes = random_walk(500)
    ema_df = with_emas(
        make_bars_df(spark, {"a": closes}), {"ema": (col("close"), span)}
    )
    np.testing.assert_allclose(
        sort_by_symbol_and_date(ema_df).ema, ema(closes, span), rtol=1e-12
    )


@pytest.mark.parametrize("spans", [[1], [2, 200]])
def test_rejects_ema_spans_that_would_overflow(spark, spans):
    with pytest.raises(ValueError, match="span"):
        with_emas(
            make_bars_df(spark, {}),
            {f"ema{span}": (col("close"), span) for span in spans},
        )


def test_macro_alignment_ignores_observations_between_bars(spark):
    base_date = dt.date(2023, 12, 31)
    bar_rows = [("a", day(n, base_date)) for n in (5, 8, 9)]
    bars_df = create_local_df(spark, bar_rows, "symbol string, date date")
    observation_rows = [
        ("vix", day(n, base_date), value)
        for n, value in {4: 9.0, 6: 11.0, 8: 12.0}.items()
    ]
    observations_df = create_local_df(
        spark, observation_rows, "series string, date date, value double"
    )
    aligned_rows = (
        with_macro_levels(bars_df, observations_df, ["vix"]).orderBy("date").collect()
    )
    assert [row.vix for row in aligned_rows] == [None, 12.0, 12.0]
