"""Labels, ids and defaults that the marts use.

Every value here is a parameter default of some job; callers may pass their
own.  Values are the literal texts found in the source tables.
"""

from __future__ import annotations

import datetime as dt

# --- Retail catalog -------------------------------------------------------
# Root folder names of the drinks-retail catalog.
DRAFT_ROOT = "Разливные напитки"       # draft drinks, sold by the litre
SNACK_ROOT = "Снеки к напиткам"        # snacks
PACKAGED_ROOT = "Фасованные напитки"   # packaged drinks

# The carrier-bag item, present on a large share of receipt lines.
CARRIER_BAG_ITEM = 210001

# Order volume grading of the sales source (distinct orders).
VOLUME_WARNING = 500_000
VOLUME_CRITICAL = 1_000_000

# Trailing window of the rolling sales load, in days.
SALES_WINDOW_DAYS = 30
# Relative tolerance of the daily sales reconciliation.
RECONCILE_TOLERANCE = 0.005

# First month the employee plan mart loads, and of the store trend mart.
EMPLOYEE_MART_FLOOR = dt.date(2025, 10, 1)
STORE_MART_FLOOR = dt.date(2024, 1, 1)
# Months a monthly refresh loads at most per run.
REFRESH_MONTH_CAP = 12

# --- Software catalog and cross-sell --------------------------------------
SOFTWARE_ROOT = 400000
WALK_MAX_DEPTH = 4
CATEGORY_LEVEL = 2
# Tariff item codes and their labels, in order.
ANCHOR_LABELS = {
    "TARIFF_START": "start",
    "TARIFF_BUSINESS": "business",
    "TARIFF_EXPERT": "expert",
}

# --- Documents, payments, chats --------------------------------------------
INVOICE = "invoice"
DELIVERY = "delivery"
# Posted payment types; the last one is money paid back and is negated.
PAYMENT_INCOMING = "incoming"
PAYMENT_CARD = "card"
PAYMENT_OUTGOING = "outgoing"
UNKNOWN_EMPLOYEE = "unknown"
CLIENT_MESSAGE = "client"
OPERATOR_MESSAGE = "operator"
AUDIO_MESSAGE = "audio_message"
# Aging buckets of receivables: (label, lowest day, highest day or None).
AGING_BUCKETS = [("0-30", 0, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("90+", 91, None)]

# --- Profit and loss --------------------------------------------------------
PNL_CHART = "pnl"
PNL_DEPTH = 4
INCOME = "Income"
EXPENSES = "Expenses"
TOTAL_PROFIT = "Total profit"
FINANCING = "Financing"
INVESTING = "Investing"
INCOME_TAX = "Income tax"
DEPOSIT_INTEREST_LINE = "deposit interest"
LEASING_LINE = "leasing expenses"
# Fragments of main-ledger lines already reported as other income.
OTHER_INCOME_FRAGMENTS = ("surplus", "reimbursement", "penalty")
# Fixed statement placement of the ledgers without their own line:
# ledger -> (level1, level2); the line repeats level2.
FIXED_LEDGER_LEVELS = {
    "sales": ("Income", "Sales"),
    "cogs": ("Cost of sales", "Finished goods"),
    "other_cost": ("Selling expenses", "Cost of other sales"),
    "other_income": ("Income", "Other itemised"),
}
RESIDUAL_LEVELS = ("Income", "Other")

# --- Cash -------------------------------------------------------------------
CASH_CHART = "cash"
CASH_START = dt.date(2024, 12, 31)
INTERNAL_TRANSFER = "Internal transfer of funds"
UNKNOWN_CATEGORY = "unknown"
OPERATING = "operating"
# Category fragments relabelled as operating after aggregation.
OPERATING_FRAGMENTS = ("State duty", "Deposit", "Single tax")
FLOW_INFLOW = "inflow"
FLOW_OUTFLOW = "outflow"
FLOW_NET = "net"
BALANCE_OPENING = "opening"
BALANCE_CLOSING = "closing"
BALANCE_FLOW_TYPE = " "
DEPOSITS_ACCOUNT = "deposits"

# --- Receivables --------------------------------------------------------------
# Default reporting date of unpaid invoices and their aging.
RECEIVABLES_AS_OF = dt.date(2025, 12, 31)
