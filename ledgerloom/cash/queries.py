"""Cash and receivables reports, each computed directly from a directory of feed tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.books import Books
from ledgerloom.cash import allowance, budget, flow, orphans, receivables
from ledgerloom.functions.period import REPORTING_PERIOD, Period
from ledgerloom.sources.feeds import BUDGET_LINES, TRANSACTIONS
from ledgerloom.sources.scratch import materialize


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each sale against its payments.

    One row per transaction id in either feed, with the USD amounts billed and paid and a status: paid, short,
    overpaid, unpaid, or orphan for payments without a sale.
    """
    sales, payments = Books(spark, data_dir).sales_and_their_payments()
    return receivables.reconcile(sales, payments)


def receivables_aging(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_PERIOD.last_day
) -> DataFrame:
    """Report outstanding balances by customer and age at the end of a given day.

    One row per customer with an open sale, with the balances in four age brackets. Serves as the worklist for
    collections.
    """
    sales, payments = Books(spark, data_dir).sales_and_their_payments(as_of)
    return receivables.compute_aging(sales, payments, as_of)


def receivables_rollforward(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Report changes in the receivables balance from billings and collections.

    One row per month of the period, with the opening and closing balances, unapplied cash, and days sales
    outstanding.
    """
    feeds = Books(spark, data_dir)
    return receivables.compute_rollforward(feeds.sales(), feeds.payments(), period)


def credit_loss_allowance(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_PERIOD.last_day
) -> DataFrame:
    """Estimate the credit loss allowance for open receivables.

    One row per age bracket, with its open USD balance, the historical loss rate for sales of that age,
    and the product of the two. Balances open for 180 days are fully provisioned.
    """
    sales, payments = Books(spark, data_dir).sales_and_their_payments(as_of)
    return allowance.compute_loss_allowance(sales, payments, as_of)


def collections_by_method(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Summarize cash collected and time to payment by payment method.

    One row per month and method, with the exact median and 90th percentile of the days from sale to payment.
    """
    feeds = Books(spark, data_dir)
    return receivables.summarize_collections(
        feeds.payments(period), feeds.sales(keep_copies=True)
    )


def match_orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a matching sale for each payment whose transaction id is missing or unknown.

    One row per orphan payment, with an open sale found by an exact, advance, instalment or near match, or nulls.
    `rule` gives the match type and `candidates` the number of qualifying sales. Nothing is posted to the ledger.
    """
    feeds = Books(spark, data_dir, ids_first=True)
    payments = materialize(
        feeds.payments().drop("payment_method"), "payments", compact=True
    )
    orphan_payments = orphans.find_orphan_payments(
        payments, feeds.delivered(TRANSACTIONS)
    )
    return orphans.propose_sale_matches(orphan_payments, feeds.sales(), payments)


def country_cash_flow(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute monthly net cash flow by country.

    One row per country and month with a sale or expense: revenue, spend, net cash flow, and year-to-date net cash
    flow, all rounded to cents.
    """
    return flow.compute_cash_flow_by_country(_load_ledger(spark, data_dir, period))


def late_restatement(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Report how late-arriving records changed each month's figures after its close.

    One row per month for revenue and one for spend, split into amounts that arrived before the 6th of the next
    month and amounts that arrived later.
    """
    return flow.compute_restatements(_load_ledger(spark, data_dir, period))


def budget_variance(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compare actual revenue and spend against the budget.

    One row per kind, month, country and spend category that has an actual or budgeted amount, with both amounts,
    the variance, and the variance as a percentage of the budget.
    """
    feeds = Books(spark, data_dir)
    budget_lines = budget.get_valid_budget_lines(feeds.delivered(BUDGET_LINES), period)
    return budget.compute_budget_variance(
        feeds.sales(period), feeds.expenses(period), budget_lines
    )


def _load_ledger(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    feeds = Books(spark, data_dir)
    return flow.build_ledger(feeds.sales(period), feeds.expenses(period))
