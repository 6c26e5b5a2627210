"""Recruitment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import REPORT_DATE
from ..models import dimensions as dims
from ..models.marts import mart_recruitment
from ..models.warehouse import Warehouse
from ..operators.dedup import desc_last, latest_per_key
from ..operators.slicers import measures_by_slicer
from ..reports import recruitment as rr


def time_to_fill_by_recruiter(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    w = Warehouse(spark, root, as_of)
    return rr.time_to_fill_by_recruiter(w.fact_recruitment_stages, w.dim_position, w.stg_employees)


def stage_conversion(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    return rr.stage_conversion(Warehouse(spark, root, as_of).fact_recruitment_stages)


def hiring_funnel(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    return rr.hiring_funnel(Warehouse(spark, root, as_of).fact_recruitment_stages)


def time_to_fill_by_department(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    w = Warehouse(spark, root, as_of)
    return rr.time_to_fill_by_department(w.fact_recruitment_stages, w.dim_position, w.dim_department, as_of)


def recruitment_kpis_by_department(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    w = Warehouse(spark, root, as_of)
    return rr.recruitment_kpis_by_department(w.fact_recruitment_stages, w.dim_position)


def weekly_applications(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    return rr.weekly_applications(Warehouse(spark, root).raw("raw_candidates"), as_of)


def candidate_breakdown(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    cands = dims.dim_candidate(w.raw("raw_candidates"), w.raw("stage_events"), extra_columns=("location",))
    return rr.candidate_breakdown(cands)


def stage_time_waterfall(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    return rr.stage_time_waterfall(Warehouse(spark, root, as_of).fact_recruitment_stages)


def time_to_fill_heatmap(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    w = Warehouse(spark, root, as_of)
    mart = mart_recruitment(w.fact_recruitment_stages, w.dim_candidate, w.dim_position, as_of)
    return rr.time_to_fill_heatmap(mart)


def source_channel_report(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return rr.source_channel_report(w.dim_candidate, w.raw("stage_events"))


def source_effectiveness_trend(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    w = Warehouse(spark, root, as_of)
    return rr.source_effectiveness_trend(w.dim_candidate, w.raw("stage_events"), as_of)


def diversity_funnel(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    w = Warehouse(spark, root, as_of)
    return rr.diversity_funnel(w.fact_recruitment_stages, w.dim_candidate)


def diversity_hiring(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    w = Warehouse(spark, root, as_of)
    return rr.diversity_hiring(w.dim_candidate, w.fact_recruitment_stages, w.dim_position)


def recruiter_performance(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    w = Warehouse(spark, root, as_of)
    return rr.recruiter_performance(w.dim_candidate, w.fact_recruitment_stages)


def open_requisition_aging(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    return rr.open_requisition_aging(Warehouse(spark, root).stg_requisitions, as_of)


def longest_open_requisitions(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    return rr.longest_open_requisitions(Warehouse(spark, root).stg_requisitions, as_of)


def recruitment_measures_by_slicer(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    """Monthly stage entries and diverse hires for every choice of department, requisition status and hiring manager."""
    w = Warehouse(spark, root, as_of)
    position = latest_per_key(w.dim_position, ["requisition_id"], [desc_last("position_id")])
    position = position.select("requisition_id", "department", "status", "hiring_manager_id")
    # Stages are counted per month and requisition before the join, so a popular requisition is no hot key.
    stages = w.fact_recruitment_stages.join(w.dim_candidate.select("candidate_id", "is_diverse_candidate"), "candidate_id", "left")
    names = {"applications": "Applied", "interviews": "Interview", "offers": "Offer", "hires": "Hired"}
    counts = [F.count_if(F.col("stage_name") == stage).alias(name) for name, stage in names.items()]
    diverse = F.count_if((F.col("stage_name") == "Hired") & F.col("is_diverse_candidate")).alias("diverse_hires")
    monthly = stages.groupBy(F.trunc("stage_entry_date", "month").alias("month"), "requisition_id").agg(*counts, diverse)
    found = measures_by_slicer(
        monthly.join(position, "requisition_id", "left"), "month", ["department", "status", "hiring_manager_id"],
        [F.sum(name).alias(name) for name in [*names, "diverse_hires"]],
    )
    return found.withColumn("diverse_hire_rate", F.when(F.col("hires") > 0, F.col("diverse_hires") / F.col("hires")))
