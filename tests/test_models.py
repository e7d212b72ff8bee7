"""Tests for models and iterative jobs, using brute-force results and holdout data."""

import math
from collections import defaultdict
from datetime import date, datetime, timedelta
from random import Random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from cardrecon.models import early_settlement, payment_mix, seasonal_sales
from cardrecon.operators import early_settlement as early_costs
from cardrecon.operators import store_groups
from cardrecon.queries import fees, insights
from cardrecon.schemas import REPORTS
from cardrecon.sources.tables import read_table
from tests.comparing import collect_dicts, run_sql, collect_sorted_tuples
from tests.made_up import SETTLED_EARLY, create_df, report, make_store_row

NEW_YEAR = date(2025, 1, 1)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_effective_rate_discounts_face_values_to_amount_received(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    loans = run_sql(
        data_dir,
        """SELECT identificacao_loja, date_trunc('month', data_lancamento)::DATE AS mes,
            list(data_vencimento_original - data_lancamento) AS days,
            list(valor_liquido_antecipado + valor_tx_antecipacao) AS faces,
            sum(valor_liquido_antecipado) AS received
        FROM (FROM transacoes QUALIFY 1 = row_number() OVER (
            PARTITION BY nsu_host_transacao, numero_parcela
            ORDER BY created_at DESC, data_geracao DESC, file_name DESC, line_no DESC, id DESC))
        WHERE tipo_lancamento = 'Liquidação Antecipada' AND valor_liquido_antecipado > 0
            AND data_vencimento_original > data_lancamento AND valor_tx_antecipacao >= 0
        GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            fees.anticipation_effective_rate(spark, data_dir)
        )
    }
    assert len(actual) == len(loans) > 0
    for loan in loans:
        *totals, rate = actual[loan["identificacao_loja"], loan["mes"]]
        assert totals == [len(loan["faces"]), sum(loan["faces"]), loan["received"]]
        cash_flows = zip(loan["faces"], loan["days"])
        present_value = sum(
            float(face_value) / (1 + rate) ** (days / 30)
            for face_value, days in cash_flows
        )
        assert rate >= 0 and present_value == pytest.approx(
            float(loan["received"]), rel=1e-12
        )


def test_effective_rate_handles_extreme_values(spark):
    def make_early_settlement(
        nsu: str, store_id: str, days_early: int, net_amount: str, fee: str
    ) -> dict:
        return report(
            nsu,
            status=SETTLED_EARLY,
            identificacao_loja=store_id,
            data_vencimento_original=date(2025, 4, 9) + timedelta(days_early),
            valor_liquido_antecipado=net_amount,
            valor_tx_antecipacao=fee,
        )

    rows = [
        make_early_settlement("1", "free", 45, "100", "0"),
        make_early_settlement("2", "plain", 60, "100", "21"),
        make_early_settlement("3", "usury", 1, "1", "1"),
    ]
    rates = collect_sorted_tuples(
        early_costs.effective_rate(create_df(spark, REPORTS, rows)), "monthly_rate"
    )
    assert rates == [(0.0,), (pytest.approx(0.1),), (pytest.approx(2**30 - 1),)]


def test_early_settlement_model_beats_base_rate_without_label_leakage(
    spark, sample_dir
):
    reports = read_table(spark, sample_dir, REPORTS)
    train_df = early_settlement.credit_instalments(reports).where(
        F.col("sale_date") < NEW_YEAR
    )
    base_rate = fmean(
        label for (label,) in collect_sorted_tuples(train_df, "settled_early")
    )
    holdout_rows = collect_sorted_tuples(
        insights.early_settlement_model(spark, sample_dir)
    )

    def log_loss(probabilities) -> float:
        pairs = zip(probabilities, (label for _, _, label, _ in holdout_rows))
        return fmean(-math.log(p if label else 1 - p) for p, label in pairs)

    assert len(holdout_rows) > 1000
    assert log_loss(row[3] for row in holdout_rows) < 0.95 * log_loss(
        base_rate for _ in holdout_rows
    )

    # Check for label leakage: overwriting the holdout labels must not change any probability.
    is_holdout = F.concat_ws("/", "nsu_host_transacao", "numero_parcela").isin(
        [f"{nsu}/{parcela}" for nsu, parcela, *_ in holdout_rows]
    )
    status = F.when(is_holdout, SETTLED_EARLY).otherwise(F.col("tipo_lancamento"))
    perturbed_predictions = early_settlement.predict(
        reports.withColumn("tipo_lancamento", status), NEW_YEAR
    )
    assert [row[3] for row in collect_sorted_tuples(perturbed_predictions)] == [
        row[3] for row in holdout_rows
    ]


def test_predict_returns_probability_for_single_class_training_data(spark):
    rows = [
        report("1", data_transacao=datetime(2024, 5, 1)),
        report("2", status=SETTLED_EARLY),
    ]
    rows += [report("3", tipo_produto="D")]
    predictions = early_settlement.predict(create_df(spark, REPORTS, rows), NEW_YEAR)
    assert collect_sorted_tuples(predictions) == [("2", "0", True, 0.333333)]


def test_forecast_beats_mean_baseline_without_target_leakage(spark, sample_dir):
    train_until = date(2025, 2, 28)
    reports = read_table(spark, sample_dir, REPORTS)
    daily_sales = seasonal_sales.daily_sales(
        reports, date(2024, 1, 1), date(2025, 6, 29)
    )
    train_df = daily_sales.where(F.col("sale_date") <= train_until)
    mean_by_brand = dict(
        collect_sorted_tuples(train_df.groupBy("codigo_bandeira").avg("actual_sales"))
    )
    predictions = collect_sorted_tuples(insights.sales_forecast(spark, sample_dir))

    assert len(predictions) == 3 * 121
    squared_error = sum(
        (actual - forecast) ** 2 for _, _, actual, forecast in predictions
    )
    assert squared_error < 0.8 * sum(
        (actual - mean_by_brand[brand]) ** 2 for brand, _, actual, _ in predictions
    )

    perturbed_sales = F.when(F.col("sale_date") > train_until, 999).otherwise(
        F.col("actual_sales")
    )
    perturbed_predictions = seasonal_sales.forecast(
        daily_sales.withColumn("actual_sales", perturbed_sales), train_until
    )
    assert [row[3] for row in collect_sorted_tuples(perturbed_predictions)] == [
        row[3] for row in predictions
    ]


def test_forecast_zero_fills_missing_days_and_excludes_brands_without_history(spark):
    rows = [
        report("1", "1", data_transacao=datetime(2025, 1, 1)),
        report("2", "1", data_transacao=datetime(2025, 1, 4)),
        report("2", "2", data_transacao=datetime(2025, 1, 4)),
        report("3", data_transacao=datetime(2025, 1, 4), codigo_bandeira="Elo"),
    ]
    daily_sales = seasonal_sales.daily_sales(
        create_df(spark, REPORTS, rows), NEW_YEAR, date(2025, 1, 4)
    )
    predictions = collect_sorted_tuples(
        seasonal_sales.forecast(daily_sales, date(2025, 1, 2))
    )
    assert [(brand, day.day, sales) for brand, day, sales, _ in predictions] == [
        ("Visa", 3, 0),
        ("Visa", 4, 1),
    ]
    assert all(0 < row[3] < 1 for row in predictions)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_stores_are_assigned_to_nearest_centroid(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    stores = collect_sorted_tuples(insights.store_segments(spark, data_dir))
    points_by_segment = defaultdict(list)
    for _, _, *point, segment_no in stores:
        points_by_segment[segment_no].append(point)
    assert list(points_by_segment) == [1, 2, 3, 4]

    centroids = {
        segment: list(map(fmean, zip(*points)))
        for segment, points in points_by_segment.items()
    }
    for _, _, *point, segment_no in stores:
        min_distance = min(
            math.dist(point, centroid) for centroid in centroids.values()
        )
        assert math.dist(point, centroids[segment_no]) <= min_distance + 1e-6
    assert collect_sorted_tuples(insights.store_segments(spark, data_dir)) == stores


def test_near_identical_payment_mixes_produce_no_empty_segments(spark):
    shares = [0.0] * 50 + [1e-7, 1e-5, 1e-3, 1.0]
    rows = [
        (f"{number:02d}", 1, share, 0.0, 0.0) for number, share in enumerate(shares)
    ]
    mix_df = spark.createDataFrame(
        rows, ["identificacao_loja", "sale_count", *payment_mix.SHARE_COLUMNS]
    )
    assert set(
        collect_sorted_tuples(payment_mix.segment_stores(mix_df), "segment_no")
    ) == {(1,), (2,), (3,), (4,)}


def test_few_distinct_payment_mixes_produce_one_segment_each(spark):
    sales = [
        ("b", "D", "0"),
        ("a", "C", "3"),
        ("a", "V", "1"),
        ("c", "D", ""),
        ("c", "D", "0"),
    ]
    rows = [
        report(
            str(nsu),
            identificacao_loja=store_id,
            tipo_produto=product_type,
            numero_total_parcelas=count,
        )
        for nsu, (store_id, product_type, count) in enumerate(sales)
    ]
    assert collect_sorted_tuples(
        payment_mix.segment_stores(
            payment_mix.compute_store_mix(create_df(spark, REPORTS, rows))
        )
    ) == [
        ("a", 2, 0.0, 0.5, 0.5, 1),
        ("b", 1, 1.0, 0.0, 0.0, 2),
        ("c", 2, 1.0, 0.0, 0.0, 2),
    ]


def test_long_chain_of_companies_and_accounts_forms_one_connected_component(spark):
    store_ids = [f"{number:03d}" for number in Random(1).sample(range(100, 400), 300)]
    stores = [
        make_store_row(store_id, f"company {i // 2}")
        for i, store_id in enumerate(store_ids)
    ]
    reports = [
        report(
            identificacao_loja=store_id,
            banco="901",
            agencia="1",
            conta=str((i + 1) // 2),
        )
        for i, store_id in enumerate(store_ids)
    ]
    stores.append(make_store_row("001", ""))
    reports.append(report(identificacao_loja="002", banco="901", agencia="", conta="1"))
    groups = store_groups.assign_payment_groups(
        create_df(spark, REPORTS, reports), create_df(spark, "loja", stores)
    )
    assert len(collect_dicts(groups)) == 302
    assert set(collect_sorted_tuples(groups.drop("identificacao_loja"))) == {
        ("001", 1, 0),
        ("002", 1, 1),
        ("100", 300, 300),
    }
