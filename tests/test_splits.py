from collections import Counter

import pytest

from closecall.functions.indicators import next_day_label
from closecall.operators import splits
from closecall.plans import preparation
from tests.brute_force import sort_by_symbol_and_date
from tests.builders import make_bars_df, day


def test_expanding_fold_boundaries_for_200_days(spark):
    df = make_bars_df(spark, {"a": [1.0] * 200}).withColumns(next_day_label())
    report = sorted(splits.fold_report(df, splits.expanding_folds(df)).collect())
    assert report == [
        (fold, day(0), day(start - 2), day(start), day(start + 32), start - 1, 33)
        for fold, start in enumerate([35, 68, 101, 134, 167], start=1)
    ]


def test_five_folds_require_at_least_six_days(spark):
    df = make_bars_df(spark, {"a": [1.0] * 6}).withColumns(next_day_label())
    first_fold = min(splits.fold_report(df, splits.expanding_folds(df)).collect())
    assert first_fold == (1, None, None, day(1), day(1), 0, 1)
    assert splits.fold_blocks(5) == []


def test_train_length_rounds_down():
    assert [splits.train_length(n) for n in range(2000)] == [
        n * 4 // 5 for n in range(2000)
    ]
    with pytest.raises(ValueError):
        splits.train_length(10, test_size=0)


def test_sampling_is_uniform_and_depends_only_on_seed(spark):
    df = make_bars_df(spark, {f"s{n}": [1.0] * 4 for n in range(1000)})
    samples = set(splits.sample_per_symbol(df, seed=1).collect())
    assert samples == set(splits.sample_per_symbol(df.repartition(5), seed=1).collect())
    assert (
        190 < len(samples & set(splits.sample_per_symbol(df, seed=2).collect())) < 310
    )
    counts = Counter(row.date for row in samples)
    assert all(190 < counts[day(n)] < 310 for n in range(4))


def test_samples_one_test_row_per_symbol(spark, market, dataset):
    samples = sort_by_symbol_and_date(preparation.sample_test_row(spark, market))
    test_pdf = dataset[dataset.split == "test"]
    assert (
        dict(zip(samples.symbol, samples.n_test))
        == test_pdf.groupby("symbol").size().to_dict()
    )
    assert len(samples.merge(test_pdf, on=["symbol", "date", "close", "y_up"])) == len(
        samples
    )


def test_dummy_baselines_use_training_up_rate(spark, market, dataset):
    baselines_pdf = sort_by_symbol_and_date(preparation.dummy_baselines(spark, market))
    is_train = dataset.date < splits.TEST_START
    up_rate = dataset.y_up[is_train].mean()
    assert baselines_pdf.y_up.tolist() == dataset.y_up[~is_train].tolist()
    assert set(zip(baselines_pdf.up_rate, baselines_pdf.majority_pred)) == {
        (up_rate, int(up_rate > 0.5))
    }
    for _, random_preds in baselines_pdf.groupby("y_up").random_pred:
        assert random_preds.mean() == pytest.approx(
            up_rate, abs=2.5 / len(random_preds) ** 0.5
        )
