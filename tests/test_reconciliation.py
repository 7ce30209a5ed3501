"""Scenario tests for the reconciliation rules, including the exact explanation text."""

from datetime import datetime

import pytest

from remitweave import KeywordRule, MissingColumnsError, Rules, build_cases
from tests.support import make_feed_df, invoice, make_ledger, money, note, payment

DUE = datetime(2024, 1, 31)
JUST_LATE = datetime(2024, 1, 31, 0, 0, 1)
UNPAID = ("Unmatched", 0.2, None, "No payment could be matched to this invoice.")
EXACT = ("Matched", 1.0, "0", "Matched: amount 100.0 USD matches.")

# Each scenario overrides a baseline 100 USD invoice with one exact, on-time payment. '#' is a
# placeholder for the invoice and PO number. Expected: (status, confidence, balance, explanation).
SCENARIOS = {
    "exact payment": ({}, EXACT),
    "paid at the due instant": ({"payments": [{"payment_date": DUE}]}, EXACT),
    "id without a dash": ({"payments": [{"reference": "inv#"}]}, EXACT),
    "id spelled out": ({"payments": [{"reference": "for invoice #"}]}, EXACT),
    "unknown id falls back to the PO": (
        {"payments": [{"reference": "INV-9999 PO-#"}]},
        EXACT,
    ),
    "PO inside a longer number": ({"payments": [{"reference": "PO-#1"}]}, EXACT),
    "two full payments without a keyword": ({"payments": [{}, {}]}, EXACT),
    "first payment hides a suspicious one": (
        {"payments": [{}, {"reference": "INV-# twice"}]},
        EXACT,
    ),
    "note on an unknown invoice is lost": ({"notes": ["verify INV-9999 PO-#"]}, EXACT),
    "no payment": ({"payments": []}, UNPAID),
    "id with a digit too many": ({"payments": [{"reference": "INV-#1"}]}, UNPAID),
    "PO in lower case": ({"payments": [{"reference": "po-#"}]}, UNPAID),
    "payer with a typo": (
        {"payments": [{"payer_name": "Quil Paper"}]},
        (
            "Matched",
            0.98,
            "0",
            "Matched: amount 100.0 USD matches; payer ~95% similar to vendor (likely typo).",
        ),
    ),
    "discount in a note": (
        {"payments": [{"amount": "90"}], "notes": ["Discount on PO-#"]},
        (
            "Matched",
            0.97,
            "0",
            "Matched: 10.00 difference explained by a discount/adjustment; "
            "note: 'Discount on PO-#'.",
        ),
    ),
    "last note wins and negation is ignored": (
        {"notes": ["verify INV-#", "INV-# not confirmed", "verify PO-#"]},
        (
            "Matched",
            1.0,
            "0",
            "Matched: amount 100.0 USD matches; note: 'INV-# not confirmed'.",
        ),
    ),
    "reference runs straight into the note": (
        {"payments": [{"reference": "INV-# in EUR"}], "notes": ["Thanks for INV-#"]},
        (
            "Matched",
            1.0,
            "0",
            "Matched: amount 100.0 USD matches; note: 'Thanks for INV-#'.",
        ),
    ),
    "both amounts zero": (
        {"invoice": {"amount": "0"}, "payments": [{"amount": "0"}]},
        ("Matched", 1.0, "0", "Matched: amount 0.0 USD matches."),
    ),
    "instalments are not summed": (
        {"payments": [{"amount": "50"}, {"amount": "50"}]},
        (
            "Partial Match",
            0.83,
            "50",
            "Partial payment: 50.0 of 100.0 USD; outstanding balance 50.00.",
        ),
    ),
    "negative amount": (
        {"payments": [{"amount": "-500"}]},
        (
            "Partial Match",
            -1.0,
            "600",
            "Partial payment: -500.0 of 100.0 USD; outstanding balance 600.00.",
        ),
    ),
    "late and short": (
        {"payments": [{"payment_date": JUST_LATE, "amount": "40"}]},
        ("Needs Review", 0.8, "60", "Payment is past the invoice due date; review."),
    ),
    "overpaid": (
        {"payments": [{"amount": "125"}]},
        ("Needs Review", 0.93, "-25", "Overpayment: 125.0 USD against 100.0 invoiced."),
    ),
    "both currencies missing": (
        {"invoice": {"currency": None}, "payments": [{"currency": None}]},
        ("Needs Review", 0.67, "0", "Currency nan does not match invoiced nan."),
    ),
    "amount missing": (
        {"payments": [{"amount": None}]},
        ("Needs Review", 1.0, None, "Ambiguous signal; needs human review."),
    ),
    "unknown payer": (
        {"invoice": {"vendor": None}, "payments": [{"payer_name": "Unknown Vendor"}]},
        (
            "Needs Review",
            1.0,
            "0",
            "Unknown payer ('Unknown Vendor'); origin cannot be confirmed.",
        ),
    ),
    "first vendor policy is cited before the currency": (
        {
            "invoice": {"vendor": "Port Marine"},
            "payments": [{"payer_name": "Port Marine", "currency": "EUR"}],
            "notes": ["Verify the REPORT", "Port pays twice"],
        },
        (
            "Needs Review",
            0.67,
            "0",
            "Flagged for review by the note policy: 'Verify the REPORT' "
            "— paid in EUR vs USD invoiced.",
        ),
    ),
    "duplicate warning": (
        {"payments": [{}, {}], "notes": ["INV-# went out twice"]},
        (
            "Suspicious",
            1.0,
            "0",
            "Possible duplicate payment; do not close until verified. "
            "Note: 'INV-# went out twice'.",
        ),
    ),
}
SCENARIO_NUMBERS = {name: str(2000 + index) for index, name in enumerate(SCENARIOS)}


@pytest.fixture(scope="module")
def story_records(spark):
    invoices, payments, notes = [], [], []
    for name, (scenario, _) in SCENARIOS.items():
        number = SCENARIO_NUMBERS[name]
        invoices.append(
            invoice(
                f"INV-{number}", po_number=f"PO-{number}", **scenario.get("invoice", {})
            )
        )
        for overrides in scenario.get("payments", [{}]):
            reference = overrides.get("reference", "INV-#").replace("#", number)
            payments.append(
                payment(f"PAY-{len(payments)}", **{**overrides, "reference": reference})
            )
        notes += [note(text.replace("#", number)) for text in scenario.get("notes", [])]
    records = make_ledger(spark, invoices, payments, notes).records.collect()
    return {record.invoice_id: record for record in records}


@pytest.mark.parametrize("name", SCENARIOS)
def test_scenario_produces_expected_record(name, story_records):
    status, confidence, balance, explanation = SCENARIOS[name][1]
    record = story_records[f"INV-{SCENARIO_NUMBERS[name]}"]
    assert record.explanation == explanation.replace("#", SCENARIO_NUMBERS[name])
    assert (record.status, record.confidence) == (status, confidence)
    assert record.remaining_balance == money(balance)


def test_payments_are_assigned_to_expected_records(spark):
    invoices = [
        invoice("INV-0001", po_number="PO-0007"),
        invoice("INV-0002", po_number="PO-0007"),
        invoice("INV-0003"),
        invoice("INV-0003", amount="101"),
    ]
    payments = [
        payment("Z", "PO-0007"),
        payment("A", "INV-0002"),
        payment("Z", "PO-0007"),
        payment("B", "INV-0003"),
        payment("C", None, "Café Ñandú"),
        payment("D", "INV-0001"),
        payment("D", "INV-0001", amount="1"),
        payment(None, "INV-0001"),
    ]
    records = make_ledger(spark, invoices, payments).records.collect()
    by_key = {
        record.invoice_id or record.orphan_payment_id: record for record in records
    }
    assert {key: record.matched_payment_ids for key, record in by_key.items()} == {
        "INV-0001": [],
        "INV-0002": ["Z", "A"],
        "B": ["B"],
        "C": ["C"],
    }
    orphan = by_key["C"]
    assert (orphan.invoice_id, orphan.confidence, orphan.remaining_balance) == (
        None,
        0.2,
        None,
    )
    assert orphan.suggested_action == "Investigate unmatched payment"
    assert orphan.explanation == (
        "Payment C from 'Café Ñandú' (100.0 USD) has no matching invoice (ref: '')."
    )


def test_custom_rules_override_defaults(spark):
    rules = Rules(
        id_digits=2,
        vocabulary=(KeywordRule("Suspicious", "doppelt"),),
        unknown_payers=("N.N.",),
        unmatched_confidence=0.0,
    )
    payments = [
        payment("A", "INV-01 DOPPELT"),
        payment("B", "INV-01 twice"),
        payment("C", "INV-01", "N.N."),
        payment("D", "INV-0001"),
    ]
    cases_df = make_ledger(
        spark, [invoice("INV-01")], payments, rules=rules
    ).cases.sort("payment_id")
    *linked, orphan = cases_df.collect()
    assert [case.status for case in linked] == ["Suspicious", "Matched", "Needs Review"]
    assert (orphan.status, orphan.confidence) == ("Unmatched", 0.0)


def test_missing_columns_error_lists_column_names(spark):
    invoices_df, payments_df, notes_df = (
        make_feed_df(spark, name, []) for name in ("invoices", "payments", "notes")
    )
    with pytest.raises(
        MissingColumnsError, match="payments lacks the columns seq, amount"
    ):
        build_cases(invoices_df, payments_df.drop("amount", "seq"), notes_df)
