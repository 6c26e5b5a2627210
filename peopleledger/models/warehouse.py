"""Lazy composition of the modelled tables over one folder of raw extracts.

Each attribute is a DataFrame built on first use; nothing runs until an
action. Reports take these DataFrames, so a report's plan is one Catalyst
plan from the raw scans to its result.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import REPORT_DATE
from ..functions.text import trim_spaces
from ..tables import read_table
from . import dimensions as dims
from . import facts, staging


class Warehouse:
    """The staged, dimensional and fact tables derived from ``root``."""

    def __init__(self, spark: SparkSession, root: str, as_of=REPORT_DATE):
        self.spark = spark
        self.root = root
        self.as_of = as_of

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def stg_employees(self) -> DataFrame:
        return staging.stg_employees(self.raw("raw_employees"))

    @cached_property
    def latest_employee_rows(self) -> DataFrame:
        return staging.latest_employee_rows(self.raw("raw_employees"))

    @cached_property
    def staff_attributes(self) -> DataFrame:
        """Per employee: demographic and grade attributes from the winning raw row, trimmed."""
        c = F.col
        return self.latest_employee_rows.select(
            "employee_id",
            trim_spaces(c("gender")).alias("gender"),
            trim_spaces(c("ethnicity")).alias("ethnicity"),
            trim_spaces(c("grade_band")).alias("grade_band"),
            "is_minority", "is_leader",
            trim_spaces(c("position_id")).alias("position_id"),
        )

    @cached_property
    def stg_invoices(self) -> DataFrame:
        return staging.stg_invoices(self.raw("raw_invoices"), self.as_of)

    @cached_property
    def stg_timesheets(self) -> DataFrame:
        return staging.stg_timesheets(self.raw("raw_timesheets"))

    @cached_property
    def stg_payments(self) -> DataFrame:
        return staging.stg_payments(self.raw("raw_payments"))

    @cached_property
    def stg_requisitions(self) -> DataFrame:
        return staging.stg_requisitions(self.raw("raw_requisitions"))

    @cached_property
    def stg_candidates(self) -> DataFrame:
        return staging.stg_candidates(self.raw("raw_candidates"))

    @cached_property
    def clients(self) -> DataFrame:
        return staging.client_cdc_apply(self.raw("raw_clients"))

    @cached_property
    def departments(self) -> DataFrame:
        return self.raw("departments")

    @cached_property
    def dim_employee_history(self) -> DataFrame:
        return dims.dim_employee_history(self.raw("raw_employees"))

    @cached_property
    def dim_project(self) -> DataFrame:
        return dims.dim_project(self.raw("raw_projects"), self.clients)

    @cached_property
    def dim_position(self) -> DataFrame:
        return dims.dim_position(self.stg_requisitions, self.departments)

    @cached_property
    def dim_candidate(self) -> DataFrame:
        return dims.dim_candidate(self.raw("raw_candidates"), self.raw("stage_events"))

    @cached_property
    def dim_department(self) -> DataFrame:
        return dims.dim_department(self.stg_employees, self.stg_requisitions, self.departments)

    @cached_property
    def fact_invoice_collections(self) -> DataFrame:
        return facts.fact_invoice_collections(self.stg_invoices, self.as_of)

    @cached_property
    def fact_payment_collection(self) -> DataFrame:
        return facts.fact_payment_collection(self.stg_payments, self.stg_invoices)

    @cached_property
    def fact_consultant_utilization(self) -> DataFrame:
        return facts.fact_consultant_utilization(self.stg_timesheets, self.dim_project, self.raw("raw_timesheets"))

    @cached_property
    def fact_recruitment_stages(self) -> DataFrame:
        return facts.fact_recruitment_stages(
            self.raw("stage_events"), self.stg_requisitions, self.as_of, extra_columns=("is_offer_accepted",)
        )

    @cached_property
    def fact_employee_snapshot(self) -> DataFrame:
        return facts.fact_employee_snapshot(self.dim_employee_history)

    def snapshot_staff(self, snapshot_date, with_attributes: bool = False) -> DataFrame:
        """Active staff on one snapshot date, optionally with demographic attributes."""
        staff = self.fact_employee_snapshot.where(
            (F.col("snapshot_date") == F.lit(snapshot_date).cast("date")) & F.col("is_active")
        )
        if with_attributes:
            staff = staff.join(self.staff_attributes, "employee_id", "left")
        return staff
