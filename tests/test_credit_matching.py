"""Tests for explaining daily discrepancies between instalments and bank credits."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations
from random import Random

import numpy as np
import pytest

from cardrecon.operators.credit_matching import explain_divergence
from cardrecon.operators.set_search import iter_subsets_in_range
from cardrecon.queries import reconciliation
from cardrecon.queries.catalog import get_sql
from cardrecon.schemas import REPORTS
from tests.comparing import collect_dicts, run_sql
from tests.made_up import (
    FORECAST,
    SETTLED,
    bank_entry,
    create_df,
    make_override_row,
    report,
)


def day(day_offset: int) -> date:
    return date(2025, 1, 1) + timedelta(day_offset)


def run_credit_matching(
    spark, instalments: dict, credits: dict, overridden=(), forecast=(), **options
) -> list[dict]:
    """Match instalments to credits, both keyed by day offset. NSUs are "<day offset>/<index>"."""
    reports, bank_entries = [], []
    for day_offset, net_amounts in instalments.items():
        for i, net in enumerate(net_amounts):
            nsu = f"{day_offset}/{i}"
            status = FORECAST if nsu in forecast else SETTLED
            row = report(
                nsu,
                "0",
                status,
                data_lancamento=day(day_offset),
                valor_liquido_venda=net,
            )
            reports.append(row)
        bank_entries += [
            bank_entry(day(day_offset), amount)
            for amount in credits.get(day_offset, [])
        ]
    overrides = [make_override_row(nsu, "0", None, None) for nsu in overridden]
    result_df = explain_divergence(
        create_df(spark, REPORTS, reports),
        create_df(spark, "extrato_juridica", bank_entries),
        create_df(spark, "antecipacao_override", overrides),
        heavy_rows=100,
        **options,
    )
    return collect_dicts(result_df)


def test_classifies_each_divergence_type(spark):
    instalments = {
        0: ["10", "20"],
        10: ["11", "23", "47", "100", "500"],
        20: ["31"],
        21: ["32"],
        30: ["41.50", "8"],
        40: ["50", "77"],
        50: ["1", "2", "4", "16", "64"],
        60: ["600", "700", "800"],
        70: ["900"],
    }
    credits = {
        0: ["30"],
        10: ["11", "70"],
        21: ["31", "32"],
        30: ["49.48", "-3"],
        40: ["50", "50", "60"],
        50: ["87", "-5"],
        60: ["1300"],
        70: [None],
    }
    rows = run_credit_matching(
        spark, instalments, credits, overridden=["10/4"], forecast=["60/1", "60/2"]
    )
    findings = sorted(
        (row["item"], float(row["amount"]), row["finding"]) for row in rows
    )
    assert findings == [
        ("credit", -5, "reversal"),
        ("credit", -3, "reversal"),
        ("credit", 0, "no_amount"),
        ("credit", 11, "matched"),
        ("credit", 31, "matched"),
        ("credit", 32, "matched"),
        ("credit", 49.48, "off_by_cents"),
        ("credit", 50, "matched"),
        ("credit", 50, "repeated"),
        ("credit", 60, "unexplained"),
        ("credit", 70, "matched"),
        ("credit", 87, "in_pool"),
        ("credit", 1300, "matched"),
        ("forecast", 700, "paid_unreported"),
        ("instalment", 1, "paid_in_pool"),
        ("instalment", 2, "paid_in_pool"),
        ("instalment", 4, "paid_in_pool"),
        ("instalment", 8, "paid"),
        ("instalment", 11, "paid"),
        ("instalment", 16, "paid_in_pool"),
        ("instalment", 23, "paid"),
        ("instalment", 31, "paid_late"),
        ("instalment", 32, "paid"),
        ("instalment", 41.5, "paid"),
        ("instalment", 47, "paid"),
        ("instalment", 50, "paid"),
        ("instalment", 64, "paid_in_pool"),
        ("instalment", 77, "unresolved"),
        ("instalment", 100, "unpaid"),
        ("instalment", 500, "paid_early"),
        ("instalment", 600, "paid"),
        ("instalment", 900, "unresolved"),
    ]


def test_recovers_known_payments_and_handles_skewed_day(spark):
    rng = Random(5)
    instalments = {}
    credits = {}
    expected_payments = set()
    expected_unpaid = set()
    for day_offset in range(0, 300, 10):
        net_amounts = [Decimal(rng.randint(500, 50_000)) / 100 for _ in range(25)]
        instalments[day_offset], credits[day_offset] = net_amounts, []
        expected_unpaid.add(f"{day_offset}/0")
        indices = list(range(1, 25))
        while indices:
            paid_indices = [
                indices.pop() for _ in range(min(rng.randint(1, 3), len(indices)))
            ]
            credits[day_offset].append(str(sum(net_amounts[i] for i in paid_indices)))
            expected_payments.add(frozenset(f"{day_offset}/{i}" for i in paid_indices))
    instalments[400], credits[400] = ["7"] * 300 + ["3"] * 900, ["7"] * 299 + [
        "2707",
        "-1",
    ]
    rows = run_credit_matching(spark, instalments, credits)

    nsus_by_credit = {}
    for row in rows:
        if row["nsu"] and row["extrato_id"] and row["item_date"] != day(400):
            nsus_by_credit.setdefault(row["extrato_id"], set()).add(row["nsu"])
    num_correct = len(expected_payments & set(map(frozenset, nsus_by_credit.values())))
    assert num_correct > 0.95 * len(expected_payments) and num_correct > 0.98 * len(
        nsus_by_credit
    )
    actual_unpaid = {row["nsu"] for row in rows if row["finding"] == "unpaid"}
    assert actual_unpaid <= expected_unpaid and len(actual_unpaid) >= 27

    assert Counter(row["finding"] for row in rows if row["item_date"] == day(400)) == {
        "paid": 299,
        "matched": 299,
        "paid_in_pool": 901,
        "in_pool": 1,
        "reversal": 1,
    }


def test_subset_search_matches_brute_force():
    rng = Random(1)
    for _ in range(2000):
        step = rng.choice([1, 5])
        amounts = sorted(step * rng.randint(1, 12) for _ in range(rng.randint(0, 9)))
        size, low = rng.randint(1, 5), rng.randint(-1, 40 * step)
        high = low + rng.choice([0, 4])
        expected = [
            list(subset)
            for subset in combinations(amounts, size)
            if low <= sum(subset) <= high
        ]
        assert sorted(
            iter_subsets_in_range(np.array(amounts, int), size, low, high)
        ) == sorted(expected)


def test_finds_matching_subsets_regardless_of_instalment_count(spark):
    paid_amounts = [
        "11.11",
        "22.22",
        "101",
        "103",
        "107",
        "201.01",
        "202.03",
        "204.07",
        "208.15",
    ]
    sizes = {0: 30, 10: 400, 20: 5000}
    instalments = {
        n: paid_amounts + [str(1000 + k) for k in range(size)]
        for n, size in sizes.items()
    }
    rows = run_credit_matching(
        spark, instalments, dict.fromkeys(sizes, ["33.33", "311", "815.26"])
    )
    for day_offset, size in sizes.items():
        day_rows = [row for row in rows if row["bank_date"] == day(day_offset)]
        assert Counter(row["finding"] for row in day_rows) == {
            "matched": 3,
            "paid": 9,
            "unpaid": size,
        }
        assert sum(row["gap_share"] for row in day_rows) == sum(
            range(1000, 1000 + size)
        )


def test_credit_is_ambiguous_only_when_multiple_matches_remain(spark):
    instalments = {
        0: ["1", "9", "3", "7", "500"],
        10: ["1", "9", "3", "7", "100", "500"],
        20: ["1", "20", "300", "5000"],
        30: ["1", "2", "4", "8", "16", "500"],
    }
    credits = {0: ["10"], 10: ["10", "103"], 20: ["21", "301"], 30: ["31"]}
    rows = run_credit_matching(spark, instalments, credits, largest_set=5)
    findings = sorted(
        (r["bank_date"], r["amount"], r["finding"])
        for r in rows
        if r["item"] == "credit"
    )
    assert [finding for _, _, finding in findings] == [
        "ambiguous",
        *["matched"] * 2,
        *["ambiguous"] * 2,
        "matched",
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_items_sum_to_divergent_day_totals(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = collect_dicts(reconciliation.explain_divergence(spark, data_dir))
    counts = Counter()
    totals = Counter()
    gaps = Counter()
    gap_shares = Counter()
    for row in rows:
        counts[row["item"], row["item_date"]] += 1
        totals[row["item"], row["item_date"]] += row["amount"]
        gaps[row["bank_date"]] += row["amount"] * {"instalment": 1, "credit": -1}.get(
            row["item"], 0
        )
        gap_shares[row["bank_date"]] += row["gap_share"]
    assert gaps == gap_shares

    for deposit in run_sql(data_dir, get_sql("match_deposits")):
        settlement_date = deposit["data_liquidacao"]
        if deposit["match_status"] == "ok":
            assert (
                counts["instalment", settlement_date]
                == counts["credit", settlement_date]
                == 0
            )
        else:
            assert counts["instalment", settlement_date] == deposit["qtd_parcelas"]
            assert (
                totals["instalment", settlement_date]
                == deposit["total_liquido_esperado"]
            )
            assert totals["credit", settlement_date] == (deposit["valor_extrato"] or 0)
