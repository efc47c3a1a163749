"""Test model fitting and persistence on small datasets with known results."""

import pytest

from ledgerfold.operators.learning import Scorecard, Segmentation
from tests.support import to_dicts, make_df


def test_scorecard_predicts_outcome_rates_after_save_and_load(spark, tmp_path):
    rows = [(0.0, 1.0, n < 20) for n in range(200)] + [
        (1.0, 1.0, n < 150) for n in range(200)
    ]
    training_df = make_df(
        spark, rows, "risky double, constant double, happened boolean"
    )

    Scorecard.fit(training_df, ["risky", "constant"], "happened").save(
        spark, str(tmp_path)
    )
    scored_df = training_df.select(
        "risky", Scorecard.load(spark, str(tmp_path)).probability()
    ).distinct()

    assert dict(scored_df.collect()) == {
        0.0: pytest.approx(0.10, abs=0.01),
        1.0: pytest.approx(0.75, abs=0.01),
    }


@pytest.mark.parametrize(
    "rows", [[], [(1.0, False)] * 5], ids=["no examples", "one outcome"]
)
def test_scorecard_returns_valid_probabilities_for_empty_or_single_class_training_data(
    spark, rows
):
    model = Scorecard.fit(
        make_df(spark, rows, "size double, happened boolean"), ["size"], "happened"
    )

    scores = (
        make_df(spark, [(1.0,), (-1e9,), (1e9,)], "size double")
        .select(model.probability())
        .collect()
    )

    assert all(0 <= score <= 1 for (score,) in scores)


def test_segmentation_separates_clusters_regardless_of_feature_scale(spark, tmp_path):
    rows = [
        (cluster, 1e6 * (cluster == 1) + n, 0.001 * (cluster == 2), 0.1)
        for cluster in range(3)
        for n in range(30)
    ]
    points_df = make_df(
        spark, rows, "truth int, large double, small double, constant double"
    )

    Segmentation.fit(points_df, points_df.columns[1:], segments=3).save(
        spark, str(tmp_path)
    )
    segment_col = Segmentation.load(spark, str(tmp_path)).segment().alias("segment")

    assert sorted(
        row["segment"]
        for row in to_dicts(points_df.select("truth", segment_col).distinct())
    ) == [0, 1, 2]


@pytest.mark.parametrize("rows", [[], [(2.0,)] * 4], ids=["no rows", "equal rows"])
def test_segmentation_fits_one_segment_for_empty_or_identical_rows(spark, rows):
    assert (
        len(
            Segmentation.fit(
                make_df(spark, rows, "size double"), ["size"], segments=5
            ).centres
        )
        == 1
    )
