"""Compare sketch-based estimates with exact results."""

import math

import pytest
from pyspark.sql import functions as F

from cardrecon.operators import sketches
from cardrecon.queries import insights
from tests.comparing import collect_dicts, run_sql, collect_sorted_tuples


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT codigo_bandeira, coalesce(strftime(data_transacao, '%Y-%m'), 'all') AS mes,
            count(*) AS reports, count(DISTINCT nsu_host_transacao) AS sales,
            count(DISTINCT numero_cartao) FILTER (trim(numero_cartao, '0') <> '') AS cards
        FROM transacoes GROUP BY codigo_bandeira, ROLLUP (strftime(data_transacao, '%Y-%m'))""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            insights.approx_distinct_sales(spark, data_dir)
        )
    }
    assert len(estimates) == len(exact)
    for row in exact:
        report_count, sale_count, card_count = estimates[
            row["codigo_bandeira"], row["mes"]
        ]
        assert report_count == row["reports"]
        assert (sale_count, card_count) == pytest.approx(
            (row["sales"], row["cards"]), rel=0.05, abs=3
        )


def test_high_cardinality_estimates_are_invariant_to_duplicates_and_row_order(spark):
    reports = spark.range(200_000).selectExpr(
        "'Visa' AS codigo_bandeira",
        "make_timestamp_ntz(2025, 1 + id % 2, 1, 0, 0, 0) AS data_transacao",
        "string(id) AS nsu_host_transacao",
        "string(1 + id % 50001) AS numero_cartao",
    )
    reordered_df = reports.union(reports.limit(70_000)).orderBy(
        F.reverse("nsu_host_transacao")
    )
    estimates = collect_sorted_tuples(
        sketches.estimate_distinct_sales(reports).drop("report_count")
    )
    assert (
        collect_sorted_tuples(
            sketches.estimate_distinct_sales(reordered_df).drop("report_count")
        )
        == estimates
    )
    assert estimates[-1][2:] == pytest.approx((200_000, 50_001), rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT codigo_produto, date_trunc('month', data_transacao)::DATE AS mes,
            list_sort(list(100 * (valor_bruto_venda - valor_liquido_venda) / valor_bruto_venda))
                AS rates
        FROM (FROM transacoes QUALIFY 1 = row_number() OVER (
            PARTITION BY nsu_host_transacao
            ORDER BY created_at DESC, data_geracao DESC, file_name DESC, line_no DESC, id DESC))
        WHERE valor_bruto_venda > 0 GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(insights.approx_fee_quantiles(spark, data_dir))
    }
    assert len(estimates) == len(exact)
    for row in exact:
        rates = row["rates"]
        count, *quantiles = estimates[row["codigo_produto"], row["mes"]]
        assert count == len(rates) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            lower_bound = rates[max(math.floor((probability - 0.005) * count), 1) - 1]
            upper_bound = rates[
                min(math.ceil((probability + 0.005) * count), count) - 1
            ]
            assert estimate == pytest.approx(
                min(max(estimate, lower_bound), upper_bound)
            )


def test_frequent_cards_include_all_heavy_hitters_and_exclude_rare_cards(
    spark, data_dir
):
    exact = run_sql(
        data_dir,
        """SELECT numero_cartao, count(*) FROM transacoes
        WHERE trim(numero_cartao, '0') <> '' GROUP BY ALL""",
    )
    counts = dict(row.values() for row in exact)
    total = sum(counts.values())
    estimates = collect_dicts(insights.approx_frequent_cards(spark, data_dir))
    frequent_cards = {card for card, count in counts.items() if count >= 0.002 * total}
    assert frequent_cards and frequent_cards <= {
        row["numero_cartao"] for row in estimates
    }
    for row in estimates:
        count = counts[row["numero_cartao"]]
        assert row["total_reports"] == total and count >= 0.001 * total
        assert abs(row["report_estimate"] - count) <= 0.001 * total


def test_card_at_frequency_threshold_is_retained_when_sketch_exceeds_capacity(spark):
    card_expr = "CASE WHEN id % 500 = 0 THEN 'edge' WHEN id % 1001 = 1 THEN 'rare' ELSE 'c' || id END"
    reports = spark.range(500_000, numPartitions=5).selectExpr(
        f"{card_expr} AS numero_cartao"
    )
    [(card_number, estimate, total)] = collect_sorted_tuples(
        sketches.find_frequent_cards(reports)
    )
    assert (card_number, total) == ("edge", 500_000) and abs(estimate - 1000) <= 500
