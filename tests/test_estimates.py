"""Validate sketches against exact counts and evaluate models on held-out launches."""

import json
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from missionlake.functions.instants import utc_month
from missionlake.plans.estimates import outcomes, sketches
from missionlake.plans.estimates.masses import estimated_masses
from missionlake.plans.estimates.outliers import unusual_launches
from missionlake.plans.estimates.traffic import forecast_launchpad_traffic
from missionlake.sources import inputs
from missionlake.sources.launches import select_dated_launches, select_launch_columns
from tests.builders import (
    make_core,
    make_df,
    make_launch,
    payload,
    make_raw_launch_rows,
)


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def launches(spark, large_dir):
    return inputs.raw_launches(spark, large_dir)


def select_past_launches(launches_df, *columns):
    return select_dated_launches(launches_df, "launch_year", *columns).where(
        "launch_year < 2023"
    )


def log_loss(y_true, y_prob):
    return -np.mean(np.log(np.where(y_true, y_prob, 1 - y_prob)))


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    records_df = inputs.launch_records(spark, data_dir)
    row_counts = Counter()
    distinct_ids = defaultdict(lambda: (set(), set(), set()))
    for pad, *id_lists in records_df.selectExpr(
        "launchpad", "array(launch_id)", "payload_ids", "cores.core"
    ).collect():
        for group_key in [(False, pad), (True, None)]:
            row_counts[group_key] += 1
            for seen_ids, row_ids in zip(distinct_ids[group_key], id_lists):
                seen_ids.update(set(row_ids or []) - {None})
    estimates = sketches.estimate_distinct_by_launchpad(records_df).collect()
    assert {row[:2]: row.row_count for row in estimates} == row_counts
    for row in estimates:
        assert list(row[3:]) == pytest.approx(
            [len(seen_ids) for seen_ids in distinct_ids[row[:2]]], rel=0.05
        )


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    launches_df = inputs.raw_launches(spark, data_dir)
    groups = defaultdict(list)
    for year, *values in select_launch_columns(
        launches_df, "launch_year", "total_mass_kg", "launch_delay_seconds"
    ).collect():
        for metric, value in zip(["mass_kg", "delay_seconds"], values):
            if value is not None:
                groups[year, metric].append(value)
    estimates = sketches.estimate_mass_and_delay_quantiles(launches_df).collect()
    assert len(estimates) == 3 * len(groups)
    for year, metric, percentile, group_size, estimate in estimates:
        values = np.array(groups[year, metric])
        assert group_size == len(values) and estimate in values
        assert (
            100 * np.mean(values < estimate) - 1
            <= percentile
            <= 100 * np.mean(values <= estimate) + 1
        )


def test_finds_all_frequent_customers(spark, data_dir):
    payloads_df = inputs.payload_records(spark, data_dir)
    booking_counts = Counter(
        name
        for row in payloads_df.collect()
        for name in set(row.customers or []) - {None}
    )
    total = booking_counts.total()
    estimates = sketches.find_frequent_customers(payloads_df.repartition(100)).collect()
    assert {name for name, count in booking_counts.items() if count >= total / 100} <= {
        row.customer for row in estimates
    }
    for name, estimate, reported_total in estimates:
        assert reported_total == total
        assert (
            abs(estimate - booking_counts[name]) <= total / 200 <= booking_counts[name]
        )


def test_success_model_beats_historical_rate_baseline(launches):
    base_rate = (
        select_past_launches(launches, "success")
        .selectExpr("avg(int(success))")
        .first()[0]
    )
    scored_pdf = outcomes.success_probabilities(launches).dropna().toPandas()
    assert log_loss(
        scored_pdf.success, scored_pdf.success_probability
    ) <= 0.92 * log_loss(scored_pdf.success, base_rate)


def test_landing_model_beats_historical_rate_baseline(launches):
    attempts_df = (
        select_past_launches(launches, "cores")
        .select(F.inline("cores"))
        .where("landing_attempt")
    )
    base_rate = attempts_df.selectExpr("avg(int(landing_success))").first()[0]
    scored_pdf = outcomes.landing_probabilities(launches).dropna().toPandas()
    assert log_loss(
        scored_pdf.landing_success, scored_pdf.landing_probability
    ) <= 0.92 * log_loss(scored_pdf.landing_success, base_rate)


def test_delay_model_beats_historical_median_baseline(launches):
    delays_df = select_past_launches(launches, "launch_delay_seconds").where(
        "launch_delay_seconds > 0"
    )
    median = delays_df.agg(F.median("launch_delay_seconds")).first()[0]
    scored_pdf = outcomes.delay_predictions(launches).toPandas()
    y_true = scored_pdf.launch_delay_seconds
    assert (scored_pdf.predicted_seconds - y_true).abs().median() <= 0.7 * (
        median - y_true
    ).abs().median()


def test_mass_estimates_beat_median_baseline(spark, large_dir):
    estimates_pdf = estimated_masses(
        inputs.payload_records(spark, large_dir)
    ).toPandas()
    labeled_pdf = estimates_pdf[estimates_pdf.mass_kg > 0]
    assert (estimates_pdf.estimated_mass_kg > 0).all()
    y_true = labeled_pdf.mass_kg
    assert (labeled_pdf.estimated_mass_kg - y_true).abs().mean() <= 0.6 * (
        y_true.median() - y_true
    ).abs().mean()


def test_forecast_beats_seasonal_naive_baseline(launches):
    counts = Counter(
        select_dated_launches(launches, "launchpad")
        .select("launchpad", utc_month("launch_time"))
        .collect()
    )
    forecasts = forecast_launchpad_traffic(launches).collect()
    assert all(actual == counts[pad, month] for pad, month, actual, _ in forecasts)
    baseline_sse = sum(
        (actual - counts[pad, month.replace(year=month.year - 1)]) ** 2
        for pad, month, actual, _ in forecasts
    )
    assert (
        sum((actual - forecast) ** 2 for _, _, actual, forecast in forecasts)
        <= 0.8 * baseline_sse
    )


def test_forecast_has_no_leakage_from_forecast_year(spark, awkward_dir):
    launches_df = select_launch_columns(
        inputs.raw_launches(spark, awkward_dir),
        "launchpad",
        "launch_time",
        "launch_year",
    )
    filtered_df = launches_df.where("launch_year < 2023 OR launchpad = 'south'")
    full_forecast, filtered_forecast = (
        {row[:2]: row[3] for row in forecast_launchpad_traffic(df).collect()}
        for df in (launches_df, filtered_df)
    )
    assert filtered_forecast == pytest.approx(full_forecast)


@pytest.mark.parametrize(
    "model", [outcomes.success_probabilities, outcomes.landing_probabilities]
)
def test_outcome_models_have_no_target_leakage(spark, awkward_dir, model):
    launches_df = inputs.raw_launches(spark, awkward_dir)
    documents = []
    for launch_json, year in select_launch_columns(
        launches_df, "launch_data", "launch_year"
    ).collect():
        document = json.loads(launch_json)
        if year and year >= 2023:
            cores = [core | {"landing_success": False} for core in document["cores"]]
            document |= {"success": False, "failures": ["made up"], "cores": cores}
        documents.append(document)
    relabeled_df = make_df(spark, "raw_launches", make_raw_launch_rows(*documents))
    before, after = (
        {row[:-2]: row[-1] for row in model(df).collect()}
        for df in (launches_df, relabeled_df)
    )
    assert before and after == pytest.approx(before)


@pytest.mark.parametrize("trained_on", [0, 1, 3])
def test_models_score_unseen_values_with_little_or_no_training_data(spark, trained_on):
    train_launches = [
        make_launch(f"past {n}", "2020-01-02", static_fire_date_utc="2020-01-01")
        for n in range(trained_on)
    ]
    unseen_features = {
        "rocket": "New",
        "launchpad": "new",
        "cores": [make_core(landing_type=None, flight=None)],
    }
    future_launch = make_launch(
        "new", "9000-01-03", static_fire_date_utc="9000-01-01", **unseen_features
    )
    launches_df = make_df(
        spark, "raw_launches", make_raw_launch_rows(*train_launches, future_launch)
    )
    for model in (outcomes.success_probabilities, outcomes.landing_probabilities):
        probability = model(launches_df).first()[-1]
        assert 0 < probability < 1 and (trained_on or probability == 0.5)
    assert outcomes.delay_predictions(launches_df).first().predicted_seconds == (
        pytest.approx(86_400) if trained_on else None
    )


def test_mass_estimate_has_no_target_leakage(spark, sample_dir):
    payloads_df = inputs.payload_records(spark, sample_dir)
    is_test_payload = (
        F.col("payload_id") == payloads_df.where("mass_kg > 0").first().payload_id
    )
    mass_exprs = (
        F.when(is_test_payload, mass).otherwise(F.col("mass_kg"))
        for mass in (F.col("mass_kg"), None, 1e12)
    )
    estimates = {
        estimated_masses(payloads_df.withColumn("mass_kg", mass))
        .where(is_test_payload)
        .first()[-1]
        for mass in mass_exprs
    }
    assert len(estimates) == 1


def test_flags_exactly_the_injected_outliers(spark):
    def make_test_launch(
        id, mass=1000, static_fire_date="2024-04-26T12:00:00Z", **overrides
    ):
        return make_launch(
            id,
            payloads=[payload(mass_kg=mass)],
            static_fire_date_utc=static_fire_date,
            **overrides,
        )

    inliers = [
        make_test_launch(f"usual {n}", 900 + 5 * n, f"2024-04-{24 + n % 4}T12:00:00Z")
        for n in range(60)
    ]
    outliers = [
        make_test_launch("too_heavy", mass=50_000),
        make_test_launch("weightless", mass=0),
        make_test_launch("delay_too_short", static_fire_date="2024-05-01T11:59:00Z"),
        make_test_launch("delay_too_long", static_fire_date="2021-01-01T00:00:00Z"),
        make_test_launch("fired_after_launch", static_fire_date="2024-05-02T00:00:00Z"),
        make_test_launch("odd_core_count", cores=[make_core()] * 3),
    ]
    heavy_lift_launches = [
        make_test_launch(f"heavy lifter {n}", mass=50_000, rocket="Condor")
        for n in range(6)
    ]
    flagged_df = unusual_launches(
        make_df(
            spark,
            "raw_launches",
            make_raw_launch_rows(*inliers, *outliers, *heavy_lift_launches),
        )
    )
    assert sorted(flagged_df.select("id", "finding").collect()) == sorted(
        (launch["id"], launch["id"]) for launch in outliers
    )


@pytest.mark.parametrize(
    ("own", "of_other_rockets"), [(1, 30), (3, 0), (19, 0), (20, 0), (19, 30)]
)
def test_flags_extreme_outlier_regardless_of_rocket_sample_size(
    spark, own, of_other_rockets
):
    rockets = ["Heron"] * (own - 1) + ["Condor"] * of_other_rockets
    inliers = [
        make_launch(f"usual {n}", rocket=rocket, payloads=[payload(mass_kg=1000)])
        for n, rocket in enumerate(rockets)
    ]
    outlier = make_launch(
        "absurd", payloads=[payload(mass_kg=1e9)], cores=[make_core()] * 9
    )
    flagged_df = unusual_launches(
        make_df(spark, "raw_launches", make_raw_launch_rows(*inliers, outlier))
    )
    expected = [("absurd", "odd_core_count", own), ("absurd", "too_heavy", own)]
    assert (
        sorted(flagged_df.select("id", "finding", "rocket_values").collect())
        == expected
    )


def test_delay_model_retains_most_frequent_launchpad_effect_at_high_cardinality(spark):
    launches_df = spark.range(6002).selectExpr(
        "string(id) AS id",
        "IF(id < 1000 OR id = 6000, 'busy', string(id % 5000 + 1000)) AS launchpad",
        "IF(launchpad = 'busy', 20, 4) * 86400L AS launch_delay_seconds",
        "IF(id < 6000, timestamp '2020-01-01', timestamp '2024-01-01') AS launch_time",
        "'Heron' AS rocket",
        "array('pilot') AS crew",
    )
    predicted_days = {
        row.id: row.predicted_seconds / 86_400
        for row in outcomes.delay_predictions(launches_df).collect()
    }
    assert predicted_days == {
        "6000": pytest.approx(20, rel=0.05),
        "6001": pytest.approx(4, rel=0.1),
    }


def test_delay_model_has_no_leakage_from_holdout_dates_or_outcomes(spark):
    def predict_delays(date_utc, **outcome):
        def make_test_launch(id, n, date_utc, static_fire_date, **overrides):
            return make_launch(
                id,
                date_utc,
                static_fire_date_utc=static_fire_date,
                rocket=f"rocket {n % 3}",
                **overrides,
            )

        train_launches = [
            make_test_launch(
                f"past {n}", n, f"2020-01-0{2 + 3 * (n % 3)}", "2020-01-01"
            )
            for n in range(30)
        ]
        holdout_launches = [
            make_test_launch(f"scored {n}", n, date_utc, "2023-02-01", **outcome)
            for n in range(3)
        ]
        scored_df = outcomes.delay_predictions(
            make_df(
                spark,
                "raw_launches",
                make_raw_launch_rows(*train_launches, *holdout_launches),
            )
        )
        return [row.predicted_seconds for row in sorted(scored_df.collect())]

    baseline = predict_delays("2023-02-02")
    assert baseline[0] < baseline[1] < baseline[2]
    assert predict_delays("2025-09-09", success=False, date_unix=0) == pytest.approx(
        baseline
    )


def test_earliest_years_affect_forecast_trend(spark):
    def forecast_total(extra_early_launches):
        dates = [f"{year}-06-15" for year in range(2005, 2025)] + [
            "2005-06-15"
        ] * extra_early_launches
        launches_df = make_df(
            spark,
            "raw_launches",
            make_raw_launch_rows(
                *(make_launch(str(n), date) for n, date in enumerate(dates))
            ),
        )
        return sum(
            row.forecast_launches
            for row in forecast_launchpad_traffic(launches_df).collect()
        )

    assert forecast_total(extra_early_launches=30) < 0.95 * forecast_total(
        extra_early_launches=0
    )
