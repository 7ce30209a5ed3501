"""End-to-end tests for one month of sample data, from three input files to the final report.

The companies and notes are fictional. IDs have four digits.
"""

import pytest

from remitweave import Rules
from remitweave.plans.reconciliation import reconcile_uploads
from remitweave.rules import ACTIONS
from remitweave.sources.folder import parse_folder
from tests import awkward
from tests.support import invoice, money, note, payment

INVOICES = [
    invoice("INV-1001", "ACME Logistics", "1250"),
    invoice("INV-1002", "Grupo Norte SA", "980.50"),
    invoice("INV-1003", "Harbor Steel", "4300"),
    invoice("INV-1004", "Delta Office", "760", po_number="PO-8894"),
    invoice("INV-1005", "Summit Tools", "1500"),
    invoice("INV-1006", "Northwind Foods", "22000", currency="MXN"),
    invoice("INV-1007", "Orion Freight", "640"),
    invoice("INV-1008", "Nova Packaging", "2100"),
]
PAYMENTS = [
    payment("PAY-9001", "Payment for INV-1001", "ACME Logistcs", "1250"),
    payment("PAY-9002", "INV1002", "Grupo Norte", "980.50"),
    payment("PAY-9003", "invoice 1003", "Harbor Steel", "3000"),
    payment("PAY-9004", "PO-8894", "Unknown Vendor", "760"),
    payment("PAY-9005", "INV-1005", "Summit Tools", "1490"),
    payment("PAY-9006", "INV-1006", "Northwind Food", "22000", currency="MXN"),
    payment("PAY-9007", "INV-1007", "Orion Freight", "640"),
    payment("PAY-9008", "INV-1007", "Orion Freight", "640"),
    payment("PAY-9009", "INV-1008", "Nova Packaging", "2100", currency="EUR"),
    payment("PAY-9010", "No invoice reference", "Random Supplier", "300"),
]
NOTES = [
    note("ACME confirmed payment of INV-1001."),
    note("Partial payment received for INV-1003."),
    note("A 10 USD discount was agreed on INV-1005."),
    note("INV-1007 was accidentally sent twice."),
    note("Any EUR payment from Nova must be manually reviewed."),
]
EXPECTED_RECORDS = [
    ("INV-1001", [9001], "Matched", 0.99, "0", "payer ~96% similar to vendor"),
    ("INV-1002", [9002], "Matched", 0.96, "0", "amount 980.5 USD matches"),
    ("INV-1003", [9003], "Partial Match", 0.9, "1300", "outstanding balance 1300.00"),
    ("INV-1004", [9004], "Needs Review", 0.72, "0", "Unknown payer"),
    (
        "INV-1005",
        [9005],
        "Matched",
        1.0,
        "0",
        "10.00 difference explained by a discount",
    ),
    ("INV-1006", [9006], "Matched", 0.99, "0", "amount 22000.0 MXN matches"),
    ("INV-1007", [9007, 9008], "Suspicious", 1.0, "0", "Possible duplicate payment"),
    (
        "INV-1008",
        [9009],
        "Needs Review",
        0.67,
        "0",
        "Flagged for review by the note policy",
    ),
    (None, [9010], "Unmatched", 0.2, None, "has no matching invoice"),
]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("month")
    awkward.write_files(
        data_dir, {"invoices": INVOICES, "payments": PAYMENTS, "notes": NOTES}
    )
    parsed_feeds = parse_folder(spark, str(data_dir))
    return reconcile_uploads(
        parsed_feeds, f"{data_dir}/outputs", Rules(id_digits=4)
    ).collect()


def test_report_has_one_record_per_invoice_and_orphan_payment(report):
    assert len(report) == len(EXPECTED_RECORDS)


@pytest.mark.parametrize("expected", EXPECTED_RECORDS, ids=lambda record: record[0])
def test_record_matches_expected_values(report, expected):
    invoice_id, payment_numbers, status, confidence, balance, explanation_substring = (
        expected
    )
    (record,) = (record for record in report if record.invoice_id == invoice_id)
    assert record.matched_payment_ids == [f"PAY-{number}" for number in payment_numbers]
    assert (record.status, record.suggested_action) == (status, ACTIONS[status])
    assert (record.confidence, record.remaining_balance) == (confidence, money(balance))
    assert explanation_substring in record.explanation
