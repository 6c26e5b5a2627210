"""Recruitment reports over the stage fact, candidates and positions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import add_months, lit_date, to_date_value
from ..functions.numbers import pct, safe_divide
from ..functions.text import title_case, trim_spaces
from ..models.dimensions import HIRING_STAGES
from ..operators.dedup import desc_last, latest_per_key

SLA_DAYS = 45


def position_by_requisition(dim_position: DataFrame) -> DataFrame:
    """One position per requisition (the greatest position id)."""
    return latest_per_key(dim_position, ["requisition_id"], [desc_last("position_id")])


def candidate_stage_flags(fact: DataFrame) -> DataFrame:
    """Per candidate: which stages were reached, their entry dates, offer acceptance and requisition."""
    c = F.col

    def entry(stage):
        return F.min(F.when(c("stage_name") == stage, c("stage_entry_date")))

    return fact.groupBy("candidate_id").agg(
        *[entry(s).alias(f"{s.lower()}_date") for s in HIRING_STAGES],
        F.max(F.when(c("stage_name") == "Offer", F.coalesce(c("is_offer_accepted"), F.lit(False)))).alias("offer_accepted"),
        F.max("requisition_id").alias("requisition_id"),
    )


def time_to_fill_by_recruiter(fact: DataFrame, dim_position: DataFrame, stg_employees: DataFrame) -> DataFrame:
    c = F.col
    pos = dim_position.select("requisition_id", "recruiter_id", "job_title", "department")
    emp = stg_employees.select(
        c("employee_id").alias("recruiter_id"), F.concat(c("first_name"), F.lit(" "), c("last_name")).alias("recruiter_name")
    )
    rows = fact.join(pos, "requisition_id").join(emp, "recruiter_id")
    return rows.groupBy("recruiter_name", "job_title", "department").agg(
        F.avg("time_to_fill").cast("double").alias("avg_days_to_fill"),
        F.countDistinct(F.when(c("is_hired"), c("candidate_id"))).alias("total_hires"),
    ).orderBy(c("avg_days_to_fill").asc_nulls_last(), "recruiter_name", "job_title", "department")


def stage_conversion(fact: DataFrame) -> DataFrame:
    c = F.col
    agg = fact.groupBy("stage_name", "stage_order").agg(
        F.count(F.lit(1)).alias("total_candidates"), F.count_if(c("is_converted")).alias("converted")
    )
    return agg.withColumn("conversion_rate_pct", pct(c("converted"), c("total_candidates"), 2, "decimal(7,2)")).orderBy("stage_order")


def hiring_funnel(fact: DataFrame) -> DataFrame:
    """Rows per stage and their share of all stage rows (shares computed on the five aggregated rows)."""
    c = F.col
    agg = fact.groupBy("stage_name", "stage_order").agg(F.count(F.lit(1)).alias("candidate_count"))
    total = F.sum("candidate_count").over(Window.partitionBy(F.lit(1)))
    return agg.withColumn("pct_of_total", pct(c("candidate_count"), total, 1, "decimal(5,1)")).orderBy("stage_order")


def hire_dates(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("stage_name") == "Hired").select("candidate_id", F.col("stage_entry_date").alias("hire_date"))


def time_to_fill_by_department(fact: DataFrame, dim_position: DataFrame, dim_department: DataFrame, as_of, months: int = 12) -> DataFrame:
    """Hires of the last ``months`` months: mean days to fill and SLA breaches per department, slowest first."""
    c = F.col
    since = add_months(as_of, -months)
    rows = fact.join(hire_dates(fact), "candidate_id").where(c("hire_date") >= lit_date(since))
    rows = rows.join(dim_position.select("requisition_id", c("department").alias("department_name")), "requisition_id")
    rows = rows.join(dim_department.select("department_name"), "department_name")
    return rows.groupBy("department_name").agg(
        F.avg("time_to_fill").cast("double").alias("avg_days_to_fill"),
        F.count_if(c("time_to_fill") > SLA_DAYS).alias("sla_breaches"),
    ).orderBy(c("avg_days_to_fill").desc(), "department_name")


def recruitment_kpis_by_department(fact: DataFrame, dim_position: DataFrame) -> DataFrame:
    """Headline recruiting figures per position department (NULL department is one group)."""
    c = F.col
    key = F.coalesce(c("department"), F.lit("\u0000")).alias("_dk")
    positions = dim_position.select("*", key)
    pos_req = position_by_requisition(dim_position).select("requisition_id", key)
    base = positions.groupBy("_dk").agg(
        F.first("department").alias("department"),
        F.count_if(c("status") == "Open").alias("open_requisitions"),
        F.count_if(F.coalesce(F.datediff("close_date", "open_date") > SLA_DAYS, F.lit(False))).alias("_breached"),
        F.count(F.lit(1)).alias("_positions"),
    )
    pipe = fact.join(pos_req, "requisition_id").groupBy("_dk").agg(
        F.count(F.lit(1)).alias("pipeline_rows"), F.avg("time_to_fill").cast("double").alias("avg_days_to_fill")
    )
    flags = candidate_stage_flags(fact).join(pos_req, "requisition_id")

    def since_applied(stage):
        return F.avg(F.when(c("applied_date").isNotNull(), F.datediff(c(f"{stage}_date"), c("applied_date"))))

    cand = flags.groupBy("_dk").agg(
        F.count_if(c("offer_date").isNotNull()).alias("_offers"),
        F.count_if(c("offer_date").isNotNull() & c("offer_accepted")).alias("_accepted"),
        since_applied("screened").cast("double").alias("avg_days_to_screen"),
        since_applied("interview").cast("double").alias("avg_days_to_interview"),
        since_applied("offer").cast("double").alias("avg_days_to_offer"),
    )
    out = base.join(pipe, "_dk", "left").join(cand, "_dk", "left")
    return out.select(
        "department", "open_requisitions",
        F.coalesce(c("pipeline_rows"), F.lit(0)).cast("bigint").alias("pipeline_rows"),
        "avg_days_to_fill",
        safe_divide(c("_accepted").cast("double"), c("_offers").cast("double"), 0.0).alias("offer_acceptance_rate"),
        "avg_days_to_screen", "avg_days_to_interview", "avg_days_to_offer",
        safe_divide(c("_breached").cast("double"), c("_positions").cast("double"), 0.0).alias("sla_breach_rate"),
    )


def weekly_applications(raw_candidates: DataFrame, as_of, weeks: int = 12) -> DataFrame:
    """Distinct applications per Monday-start week, for the ``weeks`` weeks ending with as_of's week."""
    c = F.col
    d = to_date_value(as_of)
    last_monday = d - _dt.timedelta(days=d.weekday())
    mondays = [last_monday - _dt.timedelta(weeks=i) for i in range(weeks - 1, -1, -1)]
    cal = raw_candidates.sparkSession.createDataFrame([(m,) for m in mondays], "week_start date")
    counts = (
        raw_candidates.where(c("applied_date").between(lit_date(mondays[0]), lit_date(d)))
        .groupBy(F.date_trunc("week", "applied_date").cast("date").alias("week_start"))
        .agg(F.countDistinct("candidate_id").alias("applications"))
    )
    return cal.join(counts, "week_start", "left").select(
        "week_start", F.coalesce("applications", F.lit(0)).cast("bigint").alias("applications")
    ).orderBy("week_start")


def candidate_breakdown(candidates: DataFrame) -> DataFrame:
    """Counts and shares by source and by location (``candidates`` carries ``location``)."""
    c = F.col
    src = candidates.groupBy(c("source").alias("value")).agg(F.count(F.lit(1)).alias("candidate_count")).withColumn("dimension", F.lit("source"))
    loc = candidates.groupBy(trim_spaces(c("location")).alias("value")).agg(F.count(F.lit(1)).alias("candidate_count")).withColumn("dimension", F.lit("location"))
    both = src.unionByName(loc)
    total = F.sum("candidate_count").over(Window.partitionBy("dimension"))
    return both.select("dimension", "value", "candidate_count", pct(c("candidate_count"), total, 1, "decimal(5,1)").alias("pct_of_total"))


def stage_time_waterfall(fact: DataFrame) -> DataFrame:
    c = F.col
    agg = fact.where(c("is_converted")).groupBy("stage_name", "stage_order").agg(F.avg("days_in_stage").cast("double").alias("avg_days"))
    run = Window.partitionBy(F.lit(1)).orderBy("stage_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return agg.withColumn("cumulative_days", F.sum("avg_days").over(run)).orderBy("stage_order")


def time_to_fill_heatmap(mart: DataFrame) -> DataFrame:
    c = F.col
    hired = mart.where(c("stage_name") == "Hired")
    return hired.groupBy(F.trunc("stage_entry_date", "month").alias("hire_month"), "department").agg(
        F.count(F.lit(1)).alias("hires"), F.avg("days_to_fill").cast("double").alias("avg_days_to_fill")
    )


def hired_candidates_from_events(stage_events: DataFrame) -> DataFrame:
    """Candidate ids with any Hired event (name trimmed, case ignored)."""
    return stage_events.where(F.lower(trim_spaces(F.col("stage_name"))) == "hired").select("candidate_id").distinct()


def source_channel_report(dim_candidate: DataFrame, stage_events: DataFrame) -> DataFrame:
    c = F.col
    hired = hired_candidates_from_events(stage_events).withColumn("_hired", F.lit(1))
    cands = dim_candidate.select("candidate_id", "source").join(hired, "candidate_id", "left")
    per_source = cands.groupBy("source").agg(
        F.count(F.lit(1)).alias("applicants"), F.count(c("_hired")).alias("hires")
    )
    cost = (
        stage_events.distinct()
        .groupBy("candidate_id")
        .agg(F.sum(F.coalesce(c("agency_fee"), F.lit(0)) + F.coalesce(c("job_board_cost"), F.lit(0))).alias("_cost"))
        .join(dim_candidate.select("candidate_id", "source"), "candidate_id")
        .groupBy("source").agg(F.sum("_cost").alias("_cost"))
    )
    out = per_source.join(cost, per_source["source"].eqNullSafe(cost["source"]), "left").drop(cost["source"])
    all_w = Window.partitionBy(F.lit(1))
    top_w = Window.partitionBy(F.lit(1)).orderBy(c("source").isNull(), c("hires").desc(), c("source").asc())
    return out.select(
        "source", "applicants", "hires",
        (c("hires") / c("applicants")).cast("double").alias("hire_rate"),
        safe_divide(c("hires").cast("double"), F.sum("hires").over(all_w).cast("double"), 0.0).alias("share_of_hires"),
        F.coalesce(c("_cost"), F.lit(0)).cast("decimal(24,2)").alias("recruiting_cost"),
        safe_divide(F.coalesce(c("_cost"), F.lit(0)).cast("double"), c("hires").cast("double"), 0.0).alias("cost_per_hire"),
        (c("source").isNotNull() & (F.row_number().over(top_w) == 1)).alias("is_top_source"),
    )


def source_effectiveness_trend(dim_candidate: DataFrame, stage_events: DataFrame, as_of, months: int = 6) -> DataFrame:
    c = F.col
    first = add_months(to_date_value(as_of).replace(day=1), -(months - 1))
    hired = hired_candidates_from_events(stage_events).withColumn("_hired", F.lit(1))
    rows = dim_candidate.where(c("applied_date").between(lit_date(first), lit_date(as_of))).join(hired, "candidate_id", "left")
    agg = rows.groupBy(F.trunc("applied_date", "month").alias("month"), "source").agg(
        F.count(F.lit(1)).alias("applicants"), F.count(c("_hired")).alias("hires")
    )
    return agg.withColumn("hire_rate", (c("hires") / c("applicants")).cast("double"))


def diversity_funnel(fact: DataFrame, dim_candidate: DataFrame) -> DataFrame:
    """Diverse share among candidates reaching Applied, Interview and Hired, with the drop-off."""
    c = F.col
    spark = fact.sparkSession
    stages = spark.createDataFrame([("Applied", 1), ("Interview", 3), ("Hired", 5)], "stage_name string, stage_order int")
    div = dim_candidate.select("candidate_id", "is_diverse_candidate")
    rows = fact.where(c("stage_name").isin("Applied", "Interview", "Hired")).select("candidate_id", "stage_name").distinct()
    agg = rows.join(div, "candidate_id", "left").groupBy("stage_name").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(F.coalesce(c("is_diverse_candidate"), F.lit(False))).alias("diverse"),
    )
    out = stages.join(F.broadcast(agg), "stage_name", "left").select(
        "stage_name", "stage_order",
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.coalesce("diverse", F.lit(0)).cast("bigint").alias("diverse"),
    ).withColumn("diverse_rate", safe_divide(c("diverse").cast("double"), c("candidates").cast("double"), 0.0))
    w = Window.partitionBy(F.lit(1)).orderBy("stage_order")
    return out.withColumn("drop_off", F.lag("diverse_rate").over(w) - c("diverse_rate")).orderBy("stage_order")


def diversity_hiring(dim_candidate: DataFrame, fact: DataFrame, dim_position: DataFrame) -> DataFrame:
    c = F.col
    hired = fact.where(c("stage_name") == "Hired").select("candidate_id").distinct()
    pos = position_by_requisition(dim_position).select("requisition_id", "department")
    rows = dim_candidate.join(hired, "candidate_id", "left_semi").join(pos, "requisition_id", "left")
    return rows.groupBy("department").agg(
        F.count(F.lit(1)).alias("hires"),
        F.count_if(c("is_diverse_candidate")).alias("diverse_hires"),
    ).withColumn("diverse_hire_rate", (c("diverse_hires") / c("hires")).cast("double"))


def recruiter_performance(dim_candidate: DataFrame, fact: DataFrame) -> DataFrame:
    c = F.col
    flags = fact.groupBy("candidate_id").agg(
        F.max((c("stage_name") == "Screened").cast("int")).alias("_s"),
        F.max((c("stage_name") == "Interview").cast("int")).alias("_i"),
        F.max((c("stage_name") == "Hired").cast("int")).alias("_h"),
    )
    rows = dim_candidate.select("candidate_id", F.upper(trim_spaces(c("recruiter_id"))).alias("recruiter_id")).join(flags, "candidate_id", "left")
    return rows.groupBy("recruiter_id").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(c("_s") == 1).alias("submittals"),
        F.count_if(c("_i") == 1).alias("interviews"),
        F.count_if(c("_h") == 1).alias("placements"),
    )


def open_requisition_aging(stg_requisitions: DataFrame, as_of) -> DataFrame:
    c = F.col
    return stg_requisitions.where(c("status") == "Open").groupBy("department").agg(
        F.count(F.lit(1)).alias("open_count"),
        F.avg(F.datediff(lit_date(as_of), c("open_date"))).cast("double").alias("avg_age_days"),
    )


def longest_open_requisitions(stg_requisitions: DataFrame, as_of, k: int = 10) -> DataFrame:
    c = F.col
    rows = stg_requisitions.where(c("status") == "Open").withColumn("age_days", F.datediff(lit_date(as_of), c("open_date")))
    order = [c("age_days").desc_nulls_last(), c("position_id").asc()]
    top = rows.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order)).cast("int")).select(
        "rank", "position_id", "job_title", "department", "open_date", "age_days"
    ).orderBy("rank")
