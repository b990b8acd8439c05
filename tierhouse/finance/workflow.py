"""Daily workflow that builds the monthly payables table from ledger, invoice and vendor files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tierhouse.environment import Environment
from tierhouse.finance.ledger import AMOUNT_LIMIT, LINE_KEY
from tierhouse.finance.payables import monthly_payables
from tierhouse.layers.silver import SilverTable
from tierhouse.layers.workflow import Workflow
from tierhouse.quality.rules import InRange, NotNull

SILVER_LEDGER_LINES = SilverTable(
    "gl_transactions",
    LINE_KEY,
    [NotNull("account_code"), InRange("amount", -AMOUNT_LIMIT, AMOUNT_LIMIT)],
)
SILVER_INVOICES = SilverTable(
    "ap_invoices", ["invoice_id"], [NotNull("vendor_id"), NotNull("amount")]
)
SILVER_VENDORS = SilverTable("vendor_master", ["vendor_id"], [NotNull("vendor_name")])

PAYMENT_PRACTICE_SQL = """
    WITH paid AS (
        SELECT vendor_id, trunc(paid_date, 'month') AS month_start, count(*) AS invoices, sum(amount) AS amount,
               count_if(paid_date > due_date) AS late, max(datediff(paid_date, invoice_date)) AS days
        FROM {silver.ap_invoices}
        WHERE status = 'paid'
        GROUP BY ALL)
    SELECT category, month_start, sum(invoices) AS paid_invoices, sum(late) AS paid_late,
           CAST(sum(amount) AS decimal(38,2)) AS paid_amount, max(days) AS max_days_to_pay
    FROM paid LEFT JOIN {silver.vendor_master} USING (vendor_id)
    GROUP BY ALL
"""


def _build_monthly_payables(env: Environment) -> DataFrame:
    return monthly_payables(
        *(
            env.table(spec.name).read()
            for spec in (SILVER_INVOICES, SILVER_VENDORS, SILVER_LEDGER_LINES)
        )
    )


PAYABLES_WORKFLOW = Workflow(
    [SILVER_LEDGER_LINES, SILVER_INVOICES, SILVER_VENDORS],
    {"monthly_payables": _build_monthly_payables},
)
