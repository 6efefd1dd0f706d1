"""Match payments with a missing or unknown transaction id to open sales.

Rules run in priority order, each on the payments and sales that earlier rules left unmatched. A rule derives a match
key from the amounts and pairs records chronologically within each key, so candidate pairs are never enumerated. Counts
per key and day identify the days on which a sale is matched, and only the sales from those days are sorted.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    floor,
    lag,
    lit,
    log,
    monotonically_increasing_id,
    rint,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from ledgerloom.cash.receivables import open_sales
from ledgerloom.concurrency import run_in_parallel
from ledgerloom.functions.money import round_cents
from ledgerloom.operators.joins import join_skewed, union_all
from ledgerloom.operators.ordered import prepare_ordered_scan_with_hint, is_large_group
from ledgerloom.sources.scratch import materialize

MAX_DELAY_DAYS = 120
MAX_ADVANCE_DAYS = 7

# Bucket width is the larger of one dollar and this fraction of the amount. Adjacent buckets count as a near match.
RELATIVE_AMOUNT_TOLERANCE = 0.005


def _to_cents(amount: Column) -> Column:
    return rint(round_cents(amount) * 100)


def _split_into_instalments(balance: Column) -> Column:
    smaller_half = rint(_to_cents(balance) / 2 - 0.25)
    return array(smaller_half, _to_cents(balance) - smaller_half)


def _amount_bucket(amount: Column) -> Column:
    return floor(
        when(amount * RELATIVE_AMOUNT_TOLERANCE < 1, amount).otherwise(
            (1 + log(amount * RELATIVE_AMOUNT_TOLERANCE)) / RELATIVE_AMOUNT_TOLERANCE
        )
    )


def _adjacent_buckets(
    bucket_fn: Callable[[Column], Column],
) -> Callable[[Column], Column]:
    return lambda balance: array(
        [bucket_fn(balance).cast("double") + offset for offset in (-1, 0, 1)]
    )


@dataclass(frozen=True)
class _MatchRule:
    """A rule that matches a payment when its amount's `key` is in a balance's `dues` (default: the balance's own key).

    The payment must fall within `days` after the sale, or before it if `days` is negative. A sale is proposed only if
    its number of matches equals `payments`. Low-confidence rules set `only_candidate` to reject ambiguous matches.
    """

    name: str
    days: int = MAX_DELAY_DAYS
    key: Callable[[Column], Column] = _to_cents
    dues: Callable[[Column], Column] | None = None
    payments: int = 1
    only_candidate: bool = False

    def keys_of(self, balance: Column) -> Column:
        return self.dues(balance) if self.dues else array(self.key(balance))


_MATCH_RULES = (
    _MatchRule("exact"),
    _MatchRule("advance", days=-MAX_ADVANCE_DAYS),
    _MatchRule("instalment", dues=_split_into_instalments, payments=2),
    # Matches within a dollar take priority over matches that are only within the relative tolerance.
    *(
        _MatchRule(
            "near",
            key=bucket_fn,
            dues=_adjacent_buckets(bucket_fn),
            only_candidate=True,
        )
        for bucket_fn in (rint, _amount_bucket)
    ),
)


def find_orphan_payments(payments: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """Return payments whose transaction id is null or absent from the raw sales feed.

    A payment for a sale rejected during cleaning is not an orphan: the sale is known and needs correcting.
    """
    known_ids = raw_sales.select("transaction_id").distinct()
    return join_skewed(payments, known_ids, ["transaction_id"], "anti")


def propose_sale_matches(
    orphans: DataFrame, sales: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return each orphan payment with its most likely open sale and the matching `rule`, or nulls if unmatched.

    - `exact`: the amount equals the open balance of an earlier sale, which also covers a final instalment.
    - `advance`: the amount equals the open balance of a sale in the following week.
    - `instalment`: this payment and another orphan each cover half of the balance.
    - `near`: the amount is slightly under or over the balance, and no other sale is within the tolerance.

    Most sales are paid within days, so payments match the nearest unmatched sale by date. Each sale is proposed at
    most once, except to its two instalments. `candidates` counts the sales that satisfied the rule, so a value of 1
    is the most reliable. Rows without a parseable date fall back to their arrival date.
    """
    arrival_date = col("received_at").cast("date")
    open_balances = open_sales(
        sales.withColumn(
            "transaction_date", coalesce("transaction_date", arrival_date)
        ),
        payments,
    )
    receipts = orphans.select(
        monotonically_increasing_id().alias("receipt"),
        "payment_id",
        col("transaction_id").alias("stated_transaction_id"),
        "payment_date",
        "amount_usd",
        coalesce("payment_date", arrival_date).alias("paid_on"),
    )
    open_balances, receipts = run_in_parallel(
        sales.sparkSession,
        lambda: materialize(open_balances, "open-sales"),
        lambda: materialize(receipts, "orphans"),
    )

    matches = []
    unmatched_sales = open_balances
    unmatched_receipts = receipts
    for rule in _MATCH_RULES:
        matches.append(
            materialize(
                _match_by_rule(rule, unmatched_sales, unmatched_receipts), "proposals"
            )
        )
        unmatched_sales = open_balances.join(
            union_all(matches), "transaction_id", "anti"
        )
        unmatched_receipts = receipts.join(union_all(matches), "receipt", "anti")
    return receipts.join(union_all(matches), "receipt", "left").select(
        "payment_id",
        "stated_transaction_id",
        "payment_date",
        "amount_usd",
        col("transaction_id").alias("proposed_transaction_id"),
        "customer_id",
        "sale_date",
        datediff("paid_on", "sale_date").alias("days_after_sale"),
        "rule",
        zeroifnull("candidates").alias("candidates"),
    )


def _match_by_rule(
    rule: _MatchRule, open_balances: DataFrame, receipts: DataFrame
) -> DataFrame:
    events = _build_match_events(rule, open_balances, receipts)
    pairs = _match_latest_open_sale(
        events, materialize(_find_candidate_days(rule, events), "pairing-days")
    )
    pairs_in_window = pairs.filter(f"day - sale_day <= {abs(rule.days)}")
    proposals = pairs_in_window.select(
        "payment.receipt", "sale.*", lit(rule.name).alias("rule"), "candidates"
    )
    if rule.only_candidate:
        proposals = proposals.filter("candidates = 1")
    if rule.dues:
        match_count = count("*").over(Window.partitionBy("transaction_id"))
        proposals = (
            proposals.withColumn("takers", match_count)
            .filter(col("takers") == rule.payments)
            .drop("takers")
        )
    return proposals


def _build_match_events(
    rule: _MatchRule, open_balances: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Union sales and payments as keyed events. `step` changes the key's depth: +1 for a sale, -1 for a payment."""

    def signed_day(date_col: str) -> Column:
        return (unix_date(date_col) * (1 if rule.days > 0 else -1)).alias("day")

    sale = struct("transaction_id", "customer_id", "sale_date").alias("sale")
    sale_events = open_balances.select(
        signed_day("sale_date"), sale, rule.keys_of(col("balance_usd")).alias("dues")
    )
    # Equal instalments emit a sale twice under the same key, so count only the first as a candidate.
    is_candidate_expr = "array_position(dues, due) = at + 1 AS is_candidate"
    sale_events = sale_events.selectExpr(
        "*", "posexplode(dues) AS (at, due)"
    ).selectExpr("day", is_candidate_expr, "1 AS step", "due", "sale")
    payment = struct(
        "payment_id", "stated_transaction_id", "amount_usd", "receipt"
    ).alias("payment")
    match_key = rule.key(col("amount_usd")).alias("due")
    payment_events = receipts.select(
        signed_day("paid_on"), lit(-1).alias("step"), match_key, payment
    )
    return (
        union_all([sale_events, payment_events])
        .filter("day IS NOT NULL")
        .withColumn("is_payment", col("step") < 0)
    )


def _find_candidate_days(rule: _MatchRule, events: DataFrame) -> DataFrame:
    """Return each key's days with a payment or a sale matched within the rule's window (at most two per payment).

    Each row has the day's count of `events`, its `opening` depth and the `candidates` in the lookback window. A day
    has a matched sale if, within the rule's window, the depth falls below the peak reached after that day's sales.
    Window partitions hold one row per day, regardless of how common the amount is.
    """
    daily_counts = events.groupBy("due", "day").agg(
        count_if(~col("is_payment")).alias("sales"),
        count_if("is_payment").alias("payments"),
        count_if("is_candidate").alias("new_candidates"),
    )
    key_window = Window.partitionBy("due").orderBy("day")
    max_days = abs(rule.days)
    depths = daily_counts.withColumn(
        "closing", F.sum(col("sales") - col("payments")).over(key_window)
    )
    rolling_cols = {
        "candidates": F.sum("new_candidates").over(
            key_window.rangeBetween(-max_days, 0)
        ),
        "lowest": F.min("closing").over(key_window.rangeBetween(0, max_days)),
    }
    has_matched_sale = expr("sales > 0 AND lowest < closing + payments")
    if rule.only_candidate:
        has_matched_sale &= col("new_candidates") == 1
    return (
        depths.withColumns(rolling_cols)
        .filter(has_matched_sale | (col("payments") > 0))
        .selectExpr(
            "due",
            "day",
            "sales + payments AS events",
            "closing + payments - sales AS opening",
            "candidates",
        )
    )


def _match_latest_open_sale(events: DataFrame, candidate_days: DataFrame) -> DataFrame:
    """Match each key's sales and payments on `candidate_days` in last-in, first-out (LIFO) order.

    Sales increment a running depth and payments decrement it. At a given depth they alternate, with at most one of
    each per day, so a payment matches the previous event at its depth, unless that sale's day was filtered out.
    """
    group_cols = ["due", "day"]
    has_skewed_day = not candidate_days.filter(is_large_group(col("events"))).isEmpty()
    scan = prepare_ordered_scan_with_hint(
        events.join(candidate_days, group_cols),
        ["is_payment", "sale", "payment"],
        group_cols,
        has_skewed_day,
    )
    events_with_depth = scan.with_running_totals(rise=col("step")).rows()
    depth_window = Window.partitionBy(
        "due", expr("opening + rise + int(is_payment)")
    ).orderBy("day", "is_payment")
    lag_cols = {
        "sale": lag("sale").over(depth_window),
        "sale_day": lag("day").over(depth_window),
    }
    return events_with_depth.withColumns(lag_cols).filter(
        "is_payment AND sale IS NOT NULL"
    )
