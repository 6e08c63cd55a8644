"""Billing reports on invoices, successful payments and failed payments.

Every report deduplicates events first to avoid double counting, and amounts are rounded to
cents before they are summed.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffloom.functions.events import (
    is_failed_payment,
    is_paid_payment,
    is_event_type,
)
from tariffloom.functions.instants import (
    HOUR,
    to_micros,
    micros_between,
    utc_date,
    utc_month,
)
from tariffloom.functions.labels import age_band, first_matching_label
from tariffloom.functions.numbers import round_to_cents, sum_money, safe_divide, total
from tariffloom.operators.deliveries import deduplicate_deliveries
from tariffloom.operators.joins import salted_join
from tariffloom.operators.running import (
    row_number,
    add_window_measures,
    partition_sum,
    cumulative_sum,
    next_non_null,
)
from tariffloom.schemas import MONEY, MONEY_TOTAL


def _amount() -> Column:
    return round_to_cents("payload.amount").alias("amount")


def _amount_if(condition: Column, name: str) -> Column:
    return F.when(condition, _amount()).alias(name)


def failed_payment_value(history: DataFrame) -> DataFrame:
    """Roll up the rate and value of failed payments by month, contract type and method.

    ``level`` is the number of columns a row is grouped by, which distinguishes a subtotal from
    a group with a null key.
    """
    group_cols = ("month", "contract_type", "method")
    payments = deduplicate_deliveries(
        history,
        utc_month("event_time").alias("month"),
        "customer.contract_type",
        "payload.method",
        _amount(),
        is_failed_payment().alias("failed"),
        where=is_event_type("payment"),
    )
    totals = payments.rollup(*group_cols).agg(
        (len(group_cols) - F.bit_count(F.grouping_id())).alias("level"),
        F.count("*").alias("payments"),
        F.count_if("failed").alias("failed_payments"),
        safe_divide(F.count_if("failed"), F.count("*")).alias("failure_rate"),
        sum_money("amount").alias("attempted_value"),
        sum_money(F.when(F.col("failed"), F.col("amount"))).alias("failed_value"),
    )
    return totals.select("level", *(name for name in totals.columns if name != "level"))


def failure_episodes(history: DataFrame) -> DataFrame:
    """Group each customer's consecutive failed payments into episodes, with recovery times.

    Failures belong to the same episode when they share the same next successful payment.
    """
    payments = deduplicate_deliveries(
        history,
        "customer_id",
        "event_time",
        "seq",
        is_paid_payment().alias("paid"),
        where=is_paid_payment() | is_failed_payment(),
    )
    recovery = next_non_null(F.when(F.col("paid"), F.struct("event_time", "seq")))
    episodes = (
        add_window_measures(
            payments, ["customer_id"], ["event_time", "seq"], recovery=recovery
        )
        .filter(~F.col("paid"))
        .groupBy("customer_id", "recovery")
        .agg(
            F.count("*").alias("failures"),
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("last_failed_at"),
        )
        .withColumn("ongoing", F.col("recovery").isNull())
    )
    hours = micros_between("started_at", "recovery.event_time") / to_micros(HOUR)
    return add_window_measures(
        episodes, ["customer_id"], ["ongoing", "recovery"], episode=row_number()
    ).select(
        "customer_id",
        "episode",
        "failures",
        "started_at",
        "last_failed_at",
        F.col("recovery.event_time").alias("recovered_at"),
        hours.alias("hours_to_recover"),
    )


def monthly_statements(history: DataFrame) -> DataFrame:
    """Sum invoiced, paid and failed amounts per customer and month, with a running balance.

    The balance is computed from monthly totals, so its window has at most one row per month.
    """
    entries = deduplicate_deliveries(
        history,
        "customer_id",
        utc_month("event_time").alias("month"),
        _amount_if(is_event_type("invoice"), "invoiced"),
        _amount_if(is_paid_payment(), "paid"),
        _amount_if(is_failed_payment(), "failed"),
        where=is_event_type("invoice") | is_event_type("payment"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    balance = F.sum(F.col("invoiced") - F.col("paid")).over(customer_window)
    return (
        entries.groupBy("customer_id", "month")
        .agg(*(sum_money(name).alias(name) for name in ("invoiced", "paid", "failed")))
        .withColumn("balance", balance.cast(MONEY_TOTAL))
    )


def _allocate_payments(history: DataFrame) -> DataFrame:
    """Return invoices and successful payments, with each type's running total in ``reached``.

    An invoice's ``paid_amount`` comes from the payments remaining after all earlier invoices.
    """
    entries = deduplicate_deliveries(
        history,
        "customer_id",
        "event_time",
        "seq",
        "event_id",
        _amount(),
        is_paid_payment().alias("is_payment"),
        where=(is_event_type("invoice") | is_paid_payment()) & (_amount() > 0),
    )
    is_payment = F.col("is_payment")
    amount = F.col("amount")
    totals = add_window_measures(
        entries,
        ["customer_id"],
        ["event_time", "seq"],
        invoiced=cumulative_sum(F.when(~is_payment, amount)),
        paid=cumulative_sum(F.when(is_payment, amount)),
        paid_in_all=partition_sum(F.when(is_payment, amount)),
    )
    running_total = F.when(is_payment, F.col("paid")).otherwise(F.col("invoiced"))
    available_amount = F.col("paid_in_all") - (F.col("invoiced") - amount)
    paid_amount = F.least(amount, F.greatest(available_amount, F.lit(0))).cast(MONEY)
    return totals.select(
        *entries.columns,
        running_total.alias("reached"),
        paid_amount.alias("paid_amount"),
        (amount - paid_amount).cast(MONEY).alias("open_amount"),
    )


def invoice_settlement(history: DataFrame) -> DataFrame:
    """Allocate each customer's payments to their invoices, oldest first (FIFO).

    Payments have no invoice reference, so an invoice is settled by the first payment whose
    running paid total covers the running invoiced total. Sorting both types by their own running
    total makes it the next payment after the invoice, which avoids a self-join.
    """
    is_payment = F.col("is_payment")
    matched = add_window_measures(
        _allocate_payments(history).drop("seq"),
        ["customer_id"],
        ["reached", "is_payment"],
        settled_at=next_non_null(F.when(is_payment, F.col("event_time"))),
    )
    return matched.filter(~is_payment).select(
        "event_id",
        "customer_id",
        F.col("event_time").alias("invoiced_at"),
        "amount",
        "paid_amount",
        "open_amount",
        "settled_at",
    )


def receivables_aging(history: DataFrame, report_date: date) -> DataFrame:
    """Summarize amounts outstanding after payment allocation, bucketed by invoice age in days."""
    bucket = age_band(F.datediff(F.lit(report_date), utc_date("event_time")))
    return (
        _allocate_payments(history)
        .filter(~F.col("is_payment") & (F.col("open_amount") > 0))
        .groupBy(bucket.alias("age_band"))
        .agg(
            F.count("*").alias("invoices"),
            F.count_distinct("customer_id").alias("customers"),
            sum_money("open_amount").alias("open_value"),
            F.min("event_time").alias("oldest_invoiced_at"),
        )
    )


def find_duplicate_invoice_ids(history: DataFrame) -> DataFrame:
    """Find invoice ids shared by distinct events, which deduplicating by event id cannot catch.

    ``double_billed`` counts the invoices beyond each customer's first with that invoice id.
    """
    invoices = deduplicate_deliveries(
        history,
        "payload.invoice_id",
        "customer_id",
        _amount(),
        where=is_event_type("invoice") & F.col("payload.invoice_id").isNotNull(),
    )
    return (
        invoices.groupBy("invoice_id")
        .agg(
            F.count("*").alias("invoices"),
            F.count_distinct("customer_id").alias("customers"),
            sum_money("amount").alias("invoiced_value"),
        )
        .filter(F.col("invoices") > 1)
        .withColumn("double_billed", F.col("invoices") - F.col("customers"))
    )


def invoice_charge_audit(history: DataFrame, customers: DataFrame) -> DataFrame:
    """Return invoices that do not match the customer's monthly charge, with the audit finding."""
    invoices = deduplicate_deliveries(
        history, "event_id", "customer_id", _amount(), where=is_event_type("invoice")
    )
    charges = customers.select(
        "customer_id", "sheet_row", round_to_cents("monthly_charges").alias("expected")
    )
    amount = F.col("amount")
    expected = F.col("expected")
    finding = first_matching_label(
        {
            "unknown_customer": F.col("sheet_row").isNull(),
            "no_amount": amount.isNull(),
            "no_charge": expected.isNull(),
            "over": amount > expected,
            "under": amount < expected,
        }
    )
    return (
        salted_join(invoices, charges, "customer_id", spread_by="event_id")
        .select(
            "event_id",
            "customer_id",
            finding.alias("finding"),
            amount,
            expected,
            (amount - expected).alias("difference"),
        )
        .filter(F.col("finding").isNotNull())
    )


def value_deciles(history: DataFrame) -> DataFrame:
    """Rank all customers by total paid, with decile and cumulative share of revenue."""
    customer_totals = (
        deduplicate_deliveries(
            history, "customer_id", _amount_if(is_paid_payment(), "paid")
        )
        .groupBy("customer_id")
        .agg(sum_money("paid").alias("paid_value"))
    )
    paid = F.col("paid_value")
    ranked = add_window_measures(
        customer_totals.withColumn("most_paid", -paid),
        [],
        ["most_paid", "customer_id"],
        position=row_number(),
        paid_so_far=cumulative_sum(paid),
        customers=partition_sum(F.lit(1)),
        revenue=partition_sum(paid),
    )
    decile = 1 + F.call_function(
        "div", 10 * (F.col("position") - 1), F.col("customers")
    )
    share = F.try_divide(
        F.col("paid_so_far").cast("double"), F.col("revenue").cast("double")
    )
    return ranked.select(
        "customer_id",
        "paid_value",
        "position",
        decile.cast("int").alias("decile"),
        share.alias("cumulative_share"),
    )


def revenue_bridge(history: DataFrame) -> DataFrame:
    """Split monthly billed revenue changes into new, returning, expansion, contraction and lost.

    Each invoice counts as closing revenue for its month and opening revenue for the next, putting
    both in one row without a join. Window sizes are bounded by the number of months.
    """
    invoices = deduplicate_deliveries(
        history,
        "customer_id",
        utc_month("event_time").alias("month"),
        _amount(),
        where=is_event_type("invoice") & (_amount() > 0),
    )
    periods = F.stack(
        F.lit(2), "month", F.lit(True), F.add_months("month", 1), F.lit(False)
    )
    opening = F.col("opening")
    closing = F.col("closing")
    is_first_month = F.col("month") == F.min("month").over(
        Window.partitionBy("customer_id")
    )
    movements = (
        invoices.select("customer_id", "amount", periods.alias("month", "closes"))
        .groupBy("customer_id", "month")
        .agg(
            sum_money(F.when(~F.col("closes"), F.col("amount"))).alias("opening"),
            sum_money(F.when(F.col("closes"), F.col("amount"))).alias("closing"),
        )
        .withColumn("is_first", is_first_month)
    )
    components = {
        "opening_revenue": opening,
        "new_revenue": F.when(F.col("is_first"), closing),
        "returning_revenue": F.when(~F.col("is_first") & (opening == 0), closing),
        "expansion": F.when((opening > 0) & (closing > opening), closing - opening),
        "contraction": F.when((closing > 0) & (closing < opening), opening - closing),
        "lost_revenue": F.when(closing == 0, opening),
        "closing_revenue": closing,
    }
    agg_exprs = (sum_money(value).alias(name) for name, value in components.items())
    monthly_totals = movements.groupBy("month").agg(*agg_exprs)
    precedes_last_month = F.col("month") < F.max("month").over(Window.partitionBy())
    return (
        monthly_totals.withColumn("is_over", precedes_last_month)
        .filter("is_over")
        .drop("is_over")
    )


def unbilled_usage(
    history: DataFrame, customers: DataFrame, report_date: date
) -> DataFrame:
    """Find completed months in which a customer had usage but no invoice."""
    is_usage = is_event_type("usage")
    events = deduplicate_deliveries(
        history,
        "customer_id",
        utc_month("event_time").alias("month"),
        F.when(~is_usage, F.col("event_time")).alias("invoiced_at"),
        "payload.data_gb",
        "payload.minutes",
        where=is_usage | is_event_type("invoice"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    return (
        events.filter(F.col("month") < F.lit(report_date.replace(day=1)))
        .groupBy("customer_id", "month")
        .agg(
            F.count("*").alias("usage_events"),
            total("data_gb").alias("data_gb"),
            total("minutes").alias("minutes"),
            F.max("invoiced_at").alias("invoiced_at"),
        )
        .withColumn("last_invoiced_at", F.max("invoiced_at").over(customer_window))
        .filter(F.col("invoiced_at").isNull())
        .drop("invoiced_at")
        .join(customers.select("customer_id", "monthly_charges"), "customer_id", "left")
    )
