"""Finance jobs over one folder of raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import REPORT_DATE
from ..functions.dates import month_ends
from ..models.warehouse import Warehouse
from ..reports import finance as rf


def invoice_aging_summary(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    w = Warehouse(spark, root, as_of)
    return rf.invoice_aging_summary(w.fact_invoice_collections, w.clients)


def monthly_revenue_trend(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    return rf.monthly_revenue_trend(Warehouse(spark, root, as_of).fact_invoice_collections, as_of)


def finance_kpi_cards(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    w = Warehouse(spark, root, as_of)
    return rf.finance_kpi_cards(w.fact_invoice_collections, w.fact_payment_collection, as_of)


def client_receivables(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    w = Warehouse(spark, root, as_of)
    return rf.client_receivables(w.fact_invoice_collections, w.clients)


def dso_ratio(spark: SparkSession, root: str, as_of=REPORT_DATE, start="2026-01-01", end="2026-06-30") -> DataFrame:
    return rf.dso_ratio(Warehouse(spark, root, as_of).fact_invoice_collections, start, end)


def invoice_status_breakdown(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    return rf.invoice_status_breakdown(Warehouse(spark, root, as_of).fact_invoice_collections)


def aging_bucket_summary(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    return rf.aging_bucket_summary(Warehouse(spark, root, as_of).fact_invoice_collections)


def aging_trend(spark: SparkSession, root: str, as_of=REPORT_DATE, first_end="2026-01-31", last_end="2026-06-30") -> DataFrame:
    w = Warehouse(spark, root, as_of)
    return rf.aging_trend(w.stg_invoices, w.stg_payments, month_ends(first_end, last_end))


def payment_method_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return rf.payment_method_breakdown(Warehouse(spark, root).stg_payments)


def days_to_pay_histogram(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    return rf.days_to_pay_histogram(Warehouse(spark, root, as_of).fact_invoice_collections)


def collections_vs_invoiced(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    w = Warehouse(spark, root, as_of)
    return rf.collections_vs_invoiced(w.fact_invoice_collections, w.stg_payments, as_of)


def top_clients_by_revenue(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    w = Warehouse(spark, root, as_of)
    return rf.top_clients_by_revenue(w.fact_invoice_collections, w.clients)


def top_overdue_clients(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    w = Warehouse(spark, root, as_of)
    return rf.top_overdue_clients(w.fact_invoice_collections, w.clients)


def overdue_invoices(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    w = Warehouse(spark, root, as_of)
    return rf.overdue_invoices(w.fact_invoice_collections, w.clients)


def payment_reconciliation(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    w = Warehouse(spark, root, as_of)
    return rf.payment_reconciliation(w.stg_invoices, w.stg_payments)


def project_margin(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    w = Warehouse(spark, root, as_of)
    return rf.project_margin(w.stg_timesheets, w.fact_invoice_collections, w.dim_project)
