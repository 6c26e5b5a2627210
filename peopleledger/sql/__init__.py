"""Reference SQL (DuckDB dialect) stating what some jobs return, for tests.

Each ``<name>.sql`` file is a query over the raw tables registered as views
under their own names. ``stg_*.sql`` and ``fact_*.sql`` hold common table
expressions that the report queries build on; ``query(name)`` assembles a
report with the expressions it needs.
"""

from __future__ import annotations

from importlib import resources

REPORT_DATE = "DATE '2026-07-01'"

# Common table expressions a query may depend on, in dependency order.
_CTE_ORDER = ["stg_invoices", "fact_invoice_collections", "clients", "stg_payments", "stg_timesheets", "stg_requisitions"]
_DEPENDS = {
    "fact_invoice_collections": ["stg_invoices"],
}


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _closure(names):
    out = set()
    stack = list(names)
    while stack:
        n = stack.pop()
        if n not in out:
            out.add(n)
            stack.extend(_DEPENDS.get(n, []))
    return [n for n in _CTE_ORDER if n in out]


def query(name: str, uses=()) -> str:
    """The SQL of ``name`` preceded by the common table expressions it ``uses``."""
    ctes = [f"{n} AS (\n{_read('cte_' + n)}\n)" for n in _closure(uses)]
    body = _read(name)
    if ctes and body.startswith("WITH "):
        return "WITH " + ",\n".join(ctes) + ",\n" + body.removeprefix("WITH ")
    return ("WITH " + ",\n".join(ctes) + "\n" + body) if ctes else body


# Queries with reference SQL, and the expressions each uses.
QUERIES = {
    "stg_invoices": ["stg_invoices"],
    "stg_payments": ["stg_payments"],
    "stg_timesheets": ["stg_timesheets"],
    "fact_invoice_collections": ["fact_invoice_collections"],
    "client_cdc_apply": ["clients"],
    "invoice_aging_summary": ["fact_invoice_collections", "clients"],
    "invoice_status_breakdown": ["fact_invoice_collections"],
    "aging_bucket_summary": ["fact_invoice_collections"],
    "monthly_revenue_trend": ["fact_invoice_collections"],
    "client_receivables": ["fact_invoice_collections", "clients"],
    "days_to_pay_histogram": ["fact_invoice_collections"],
    "payment_method_breakdown": ["stg_payments"],
    "top_clients_by_revenue": ["fact_invoice_collections", "clients"],
    "overdue_invoices": ["fact_invoice_collections", "clients"],
    "fact_payment_collection": ["stg_invoices", "stg_payments"],
    "revenue_per_consultant": ["stg_timesheets"],
    "load_health": [],
    "sensitive_access_audit": [],
    "dim_recruitment_stage": [],
    "query_performance_log": [],
    "access_review": [],
    "load_volume_check": [],
    "open_requisition_aging": ["stg_requisitions"],
    "payment_reconciliation": ["stg_invoices", "stg_payments"],
    "project_margin": ["fact_invoice_collections", "stg_timesheets"],
}


def all_queries() -> dict:
    return {name: query(name, uses) for name, uses in QUERIES.items()}
