"""Finance reports over the invoice and payment facts.

Client names come from the current client table, which is small and fixed in
size, so it is broadcast behind a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import add_months, lit_date, month_ends, to_date_value
from ..functions.numbers import pct, zero_sum
from ..operators.joins import bounded_broadcast
from ..models.facts import invoice_date_aging

MONEY = "decimal(24,2)"
OPEN_STATUSES = ["Open", "Partial", "Overdue"]


def _client_names(clients: DataFrame) -> DataFrame:
    return bounded_broadcast(clients.select("client_id", "client_name"))


def invoice_aging_summary(fact: DataFrame, clients: DataFrame) -> DataFrame:
    """Open, partial and overdue invoices by client name and invoice-date bucket."""
    c = F.col
    rows = fact.where(c("invoice_status").isin(OPEN_STATUSES)).join(_client_names(clients), "client_id")
    agg = rows.groupBy("client_name", "aging_bucket").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("invoice_amount").cast(MONEY).alias("total_invoiced"),
        F.sum("paid_amount").cast(MONEY).alias("total_paid"),
        F.sum("outstanding_amount").cast(MONEY).alias("total_outstanding"),
    )
    return agg.withColumn(
        "collection_rate_pct", pct(c("total_paid"), c("total_invoiced"), 2, "decimal(12,2)")
    ).orderBy("client_name", "aging_bucket")


def monthly_revenue_trend(fact: DataFrame, as_of) -> DataFrame:
    """Invoiced, collected and outstanding per invoice month for as_of's year and the one before."""
    c = F.col
    year = to_date_value(as_of).year
    rows = fact.where(c("invoice_date") >= lit_date(f"{year - 1}-01-01"))
    agg = rows.groupBy(F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month")).agg(
        F.sum("invoice_amount").cast(MONEY).alias("revenue_invoiced"),
        F.sum("paid_amount").cast(MONEY).alias("revenue_collected"),
        F.sum("outstanding_amount").cast(MONEY).alias("revenue_outstanding"),
    )
    return agg.select(
        "year", "month", F.date_format(F.make_date("year", "month", F.lit(1)), "MMMM").alias("month_name"),
        "revenue_invoiced", "revenue_collected", "revenue_outstanding",
    ).orderBy("year", "month")


def finance_kpi_cards(fact: DataFrame, payments: DataFrame, as_of) -> DataFrame:
    """The headline finance figures in one row (two single-pass aggregates)."""
    c = F.col
    d = to_date_value(as_of)
    year_start, month_start = lit_date(d.replace(month=1, day=1)), lit_date(d.replace(day=1))
    in_year = F.year("invoice_date") == d.year
    inv = fact.agg(
        zero_sum(F.when(c("invoice_date").between(year_start, lit_date(d)), c("invoice_amount")), MONEY).alias("revenue_ytd"),
        zero_sum(F.when(c("invoice_status") != "Paid", c("outstanding_amount")), MONEY).alias("outstanding_ar"),
        zero_sum(F.when(c("invoice_status") == "Overdue", c("outstanding_amount")), MONEY).alias("overdue_balance"),
        F.sum(F.when(in_year, c("paid_amount"))).alias("_paid"),
        F.sum(F.when(in_year, c("invoice_amount"))).alias("_invoiced"),
    ).withColumn("collection_rate_pct", pct(F.coalesce(c("_paid"), F.lit(0)), c("_invoiced"), 2, "decimal(12,2)", default=0)).drop("_paid", "_invoiced")
    pay = payments.agg(
        F.avg(F.when((F.year("payment_date") == d.year) & (c("days_to_pay") > 0), c("days_to_pay"))).cast("double").alias("avg_days_to_pay"),
        zero_sum(F.when(c("payment_date").between(month_start, lit_date(d)), c("payment_amount")), MONEY).alias("payments_mtd"),
    )
    one = F.lit(1).alias("_one")
    return inv.select("*", one).join(pay.select("*", one), "_one").select(
        "revenue_ytd", "outstanding_ar", "overdue_balance", "collection_rate_pct", "avg_days_to_pay", "payments_mtd"
    )


def client_receivables(fact: DataFrame, clients: DataFrame) -> DataFrame:
    """Per client: invoiced, paid, open balance and collection rate."""
    c = F.col
    agg = fact.groupBy("client_id").agg(
        zero_sum(c("invoice_amount"), MONEY).alias("invoice_amount"),
        zero_sum(c("paid_amount"), MONEY).alias("paid_amount"),
        zero_sum(F.when(c("invoice_status") != "Paid", c("outstanding_amount")), MONEY).alias("outstanding_ar"),
    )
    return agg.join(_client_names(clients), "client_id", "left").select(
        "client_id", "client_name", "invoice_amount", "paid_amount", "outstanding_ar",
        pct(c("paid_amount"), c("invoice_amount"), 2, "decimal(12,2)", default=0).alias("collection_rate_pct"),
    )


def dso_ratio(fact: DataFrame, start, end) -> DataFrame:
    """Outstanding over revenue times the days in [start, end], per client."""
    c = F.col
    days = (to_date_value(end) - to_date_value(start)).days + 1
    agg = fact.where(c("invoice_date").between(lit_date(start), lit_date(end))).groupBy("client_id").agg(
        zero_sum(c("invoice_amount"), MONEY).alias("revenue"),
        zero_sum(c("outstanding_amount"), MONEY).alias("outstanding"),
    )
    return agg.withColumn(
        "dso", F.when(c("revenue") != 0, c("outstanding").cast("double") / c("revenue").cast("double") * days)
    )


def invoice_status_breakdown(fact: DataFrame) -> DataFrame:
    return fact.groupBy("invoice_status").agg(F.count(F.lit(1)).alias("invoice_count"))


def aging_bucket_summary(fact: DataFrame) -> DataFrame:
    """Outstanding per invoice-date bucket for open and overdue invoices (partial excluded)."""
    return fact.where(F.col("invoice_status").isin("Open", "Overdue")).groupBy("aging_bucket").agg(
        F.sum("outstanding_amount").cast(MONEY).alias("outstanding"),
        F.count(F.lit(1)).alias("invoice_count"),
    )


def aging_trend(stg_invoices: DataFrame, stg_payments: DataFrame, ends) -> DataFrame:
    """Receivables by invoice-date bucket as they stood at each month end in ``ends``.

    Payments are first summed per invoice and month end (each payment counts
    toward the month ends on or after its date), so the join is one row per
    invoice and month end on both sides; rows grow only by len(ends).
    """
    c = F.col
    end_lits = F.array(*[lit_date(e) for e in ends])
    inv = (
        stg_invoices.where(~F.coalesce(c("invoice_status") == "CANCELLED", F.lit(False)))
        .select("invoice_id", "invoice_date", "invoice_amount",
                F.explode(F.filter(end_lits, lambda e: e >= c("invoice_date"))).alias("month_end"))
    )
    paid = (
        stg_payments.where(c("payment_date").isNotNull())
        .select("invoice_id", "payment_amount", F.explode(F.filter(end_lits, lambda e: e >= c("payment_date"))).alias("month_end"))
        .groupBy("invoice_id", "month_end").agg(F.sum("payment_amount").alias("_paid"))
    )
    bal = inv.join(paid, ["invoice_id", "month_end"], "left").withColumn(
        "balance", c("invoice_amount") - F.coalesce(c("_paid"), F.lit(0))
    ).where(c("balance") > 0)
    return bal.groupBy("month_end", invoice_date_aging(F.datediff("month_end", "invoice_date")).alias("aging_bucket")).agg(
        F.sum("balance").cast(MONEY).alias("balance"),
        F.count(F.lit(1)).alias("invoice_count"),
    )


def payment_method_breakdown(stg_payments: DataFrame) -> DataFrame:
    return stg_payments.groupBy("payment_method").agg(
        F.sum("payment_amount").cast(MONEY).alias("amount"), F.count(F.lit(1)).alias("payment_count")
    )


def days_to_pay_histogram(fact: DataFrame, width: int = 15) -> DataFrame:
    """Paid invoices per ``width``-day band of days to pay."""
    c = F.col
    rows = fact.where((c("invoice_status") == "Paid") & c("actual_days_to_pay").isNotNull())
    band = (F.floor(c("actual_days_to_pay") / width) * width).cast("int")
    return rows.groupBy(band.alias("band_start")).agg(F.count(F.lit(1)).alias("invoice_count"))


def rolling_months(as_of, n: int) -> list:
    """First days of the ``n`` calendar months ending with as_of's month."""
    first = to_date_value(as_of).replace(day=1)
    return [add_months(first, -i) for i in range(n - 1, -1, -1)]


def collections_vs_invoiced(fact: DataFrame, stg_payments: DataFrame, as_of, months: int = 12) -> DataFrame:
    """Invoiced by invoice month beside cash by payment month, rolling ``months`` months cut at as_of."""
    c = F.col
    firsts = rolling_months(as_of, months)
    spark = fact.sparkSession
    cal = spark.createDataFrame([(m,) for m in firsts], "month date")
    lo, hi = lit_date(firsts[0]), lit_date(as_of)
    inv = fact.where(c("invoice_date").between(lo, hi)).groupBy(F.trunc("invoice_date", "month").alias("month")).agg(
        F.sum("invoice_amount").alias("_inv"))
    pay = stg_payments.where(c("payment_date").between(lo, hi)).groupBy(F.trunc("payment_date", "month").alias("month")).agg(
        F.sum("payment_amount").alias("_pay"))
    return cal.join(inv, "month", "left").join(pay, "month", "left").select(
        "month",
        F.coalesce(c("_inv"), F.lit(0)).cast(MONEY).alias("invoiced"),
        F.coalesce(c("_pay"), F.lit(0)).cast(MONEY).alias("collected"),
    ).orderBy("month")


def _ranked_top(agg: DataFrame, value: str, k: int, clients: DataFrame) -> DataFrame:
    """The ``k`` largest ``value`` rows (ties by client_id), ranked 1..k, with client names."""
    top = agg.orderBy(F.col(value).desc(), F.col("client_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col(value).desc(), F.col("client_id").asc())).cast("int"))
    return ranked.join(_client_names(clients), "client_id", "left").select("rank", "client_id", "client_name", value).orderBy("rank")


def top_clients_by_revenue(fact: DataFrame, clients: DataFrame, k: int = 10) -> DataFrame:
    agg = fact.where(F.col("client_id").isNotNull()).groupBy("client_id").agg(F.sum("invoice_amount").cast(MONEY).alias("invoiced"))
    return _ranked_top(agg, "invoiced", k, clients)


def top_overdue_clients(fact: DataFrame, clients: DataFrame, k: int = 10) -> DataFrame:
    c = F.col
    rows = fact.where((c("aging_bucket") == "90+") & c("client_id").isNotNull() & (c("invoice_status") != "Paid"))
    agg = rows.groupBy("client_id").agg(F.sum("outstanding_amount").cast(MONEY).alias("outstanding")).where(c("outstanding") > 0)
    return _ranked_top(agg, "outstanding", k, clients)


def overdue_invoices(fact: DataFrame, clients: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("invoice_status") == "Overdue")
        .join(_client_names(clients), "client_id", "left")
        .select("invoice_id", "client_name", "invoice_amount", "outstanding_amount", "days_outstanding")
        .orderBy(F.col("days_outstanding").desc(), "invoice_id")
    )


def payment_reconciliation(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """What each invoice records as paid beside the payments received for it, on either side alone too."""
    c = F.col
    received = payments.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("payment_count"), F.sum("payment_amount").alias("received"))
    recorded = invoices.select("invoice_id", "invoice_amount", "paid_amount", F.lit(True).alias("_invoiced"))
    rows = recorded.join(received, "invoice_id", "full").select(
        "invoice_id", "invoice_amount", "paid_amount", "_invoiced",
        F.coalesce("payment_count", F.lit(0)).cast("bigint").alias("payment_count"),
        F.coalesce("received", F.lit(0)).cast(MONEY).alias("received_amount"),
    )
    difference = c("received_amount") - F.coalesce("paid_amount", F.lit(0))
    status = (
        F.when(c("_invoiced").isNull(), "NO_INVOICE").when(c("difference") == 0, "MATCHED")
        .when(c("difference") > 0, "EXCESS").otherwise("SHORT")
    )
    return rows.withColumn("difference", difference.cast(MONEY)).withColumn("status", status).drop("_invoiced")


def project_margin(timesheets: DataFrame, invoice_fact: DataFrame, projects: DataFrame) -> DataFrame:
    """Hours, revenue, cost and margin per project and month, beside what was invoiced and is still unbilled.

    Work and billing are stacked and summed together, so a month with only one
    of them still has a row. The running total sees one row per month.
    """
    c = F.col
    measures = {"billable_hours": "billable_hours", "revenue": "billable_revenue", "cost": "total_cost"}
    work = timesheets.select("project_id", F.trunc("week_start_date", "month").alias("month"), *[c(x).alias(n) for n, x in measures.items()])
    billed = invoice_fact.where(c("invoice_status") != "Cancelled").select(
        "project_id", F.trunc("invoice_date", "month").alias("month"), c("invoice_amount").alias("invoiced"))
    monthly = work.unionByName(billed, allowMissingColumns=True).groupBy("project_id", "month").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast(MONEY).alias(n) for n in [*measures, "invoiced"]])
    so_far = Window.partitionBy("project_id").orderBy("month")
    share = (c("revenue") - c("cost")).cast("decimal(20,2)") * 100 / F.when(c("revenue") != 0, c("revenue")).cast("decimal(20,2)")
    return monthly.join(projects.select("project_id", "client_id"), "project_id", "left").select(
        "project_id", "month", "client_id", "billable_hours", "revenue", "cost",
        (c("revenue") - c("cost")).cast(MONEY).alias("margin"),
        F.round(share, 2).cast("decimal(14,2)").alias("margin_pct"),
        "invoiced", F.sum(c("revenue") - c("invoiced")).over(so_far).cast(MONEY).alias("unbilled_to_date"),
    )
