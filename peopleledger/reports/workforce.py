"""Workforce reports over the month-end employee snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import lit_date, month_ends, to_date_value
from ..functions.numbers import safe_divide

MONEY = "decimal(24,2)"


def workforce_kpis(staff: DataFrame, snapshot_date) -> DataFrame:
    """Per department on one snapshot date: headcount, new hires, tenure, salary and payroll."""
    c = F.col
    year = to_date_value(snapshot_date).year
    return staff.groupBy("department").agg(
        F.count(F.lit(1)).alias("active_headcount"),
        F.count_if(c("is_new_hire")).alias("new_hires_mtd"),
        F.avg(F.lit(year) - F.year("hire_date")).cast("double").alias("avg_tenure_years"),
        F.avg("salary").cast("double").alias("avg_salary"),
        F.sum("salary").cast(MONEY).alias("total_payroll"),
    )


def attrition_ytd(snapshot: DataFrame, as_of_month_end) -> DataFrame:
    """Leavers this year over mean month-end headcount this year, per department."""
    c = F.col
    end = to_date_value(as_of_month_end)
    n_dates = end.month
    rows = snapshot.where(c("snapshot_date").between(lit_date(end.replace(month=1, day=1)), lit_date(end)))
    agg = rows.groupBy("department").agg(
        F.countDistinct(F.when(c("is_exit"), c("employee_id"))).alias("terminations"),
        (F.count_if(c("is_active")) / F.lit(n_dates)).cast("double").alias("avg_headcount"),
    )
    return agg.withColumn("attrition_rate", safe_divide(c("terminations").cast("double"), c("avg_headcount"), 0.0))


def attrition_matrix(snapshot: DataFrame) -> DataFrame:
    """Exits over mean month-end headcount per department and calendar quarter."""
    c = F.col
    agg = snapshot.groupBy("department", F.year("snapshot_date").alias("year"), F.quarter("snapshot_date").alias("quarter")).agg(
        F.count_if(c("is_exit")).alias("exits"),
        (F.count_if(c("is_active")) / F.lit(3)).cast("double").alias("avg_headcount"),
    )
    return agg.withColumn("attrition_rate", safe_divide(c("exits").cast("double"), c("avg_headcount"), 0.0))


def headcount_trend(snapshot: DataFrame, first_end, last_end) -> DataFrame:
    c = F.col
    ends = month_ends(first_end, last_end)
    cal = snapshot.sparkSession.createDataFrame([(d,) for d in ends], "snapshot_date date")
    counts = snapshot.where(c("is_active") & c("snapshot_date").between(lit_date(ends[0]), lit_date(ends[-1]))).groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("headcount"))
    return cal.join(counts, "snapshot_date", "left").select(
        "snapshot_date", F.coalesce("headcount", F.lit(0)).cast("bigint").alias("headcount")
    ).orderBy("snapshot_date")


def gender_pay_gap(staff: DataFrame) -> DataFrame:
    c = F.col
    agg = staff.groupBy("department").agg(
        F.avg(F.when(c("gender") == "Male", c("salary"))).cast("double").alias("avg_male_salary"),
        F.avg(F.when(c("gender") == "Female", c("salary"))).cast("double").alias("avg_female_salary"),
    )
    return agg.withColumn(
        "pay_gap", safe_divide(c("avg_male_salary") - c("avg_female_salary"), c("avg_male_salary"))
    )


def salary_distribution(staff: DataFrame) -> DataFrame:
    """Exact min, quartiles (linear interpolation) and max per grade band.

    Staff are counted per salary first, and quartiles are read off the running
    totals, so a grade of any size needs no memory for its salaries.
    """
    c = F.col
    by_grade = Window.partitionBy("grade_band")
    counts = staff.where(c("salary").isNotNull()).groupBy("grade_band", c("salary").cast("double").alias("s")).agg(F.count(F.lit(1)).alias("n"))
    placed = counts.select("*", F.sum("n").over(by_grade.orderBy("s")).alias("upto"), F.sum("n").over(by_grade).alias("total"))

    def quantile(share: float) -> Column:
        place = (c("total") - 1) * F.lit(share)
        low, high = (F.max(F.when((c("upto") - c("n") <= k) & (k < c("upto")), c("s"))) for k in (F.floor(place), F.ceil(place)))
        return low + (high - low) * F.max(place - F.floor(place))

    return placed.groupBy("grade_band").agg(
        F.sum("n").alias("headcount"), F.min("s").alias("min_salary"),
        quantile(0.25).alias("q1"), quantile(0.5).alias("median"), quantile(0.75).alias("q3"),
        F.max("s").alias("max_salary"),
    )


def salary_quartiles_approx(staff: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per department with a bounded-size sketch per group.

    ``percentile_approx`` returns values from the data whose rank error is at
    most n / ``accuracy``, well inside one percent of the group size; the
    sketch is mergeable, so partial aggregation works on any group size.
    """
    c = F.col
    q = F.percentile_approx(c("salary").cast("double"), [0.25, 0.5, 0.75], accuracy)
    agg = staff.where(c("salary").isNotNull()).groupBy("department").agg(F.count(F.lit(1)).alias("headcount"), q.alias("_q"))
    return agg.select("department", "headcount", c("_q")[0].alias("q1"), c("_q")[1].alias("median"), c("_q")[2].alias("q3"))


def salary_vs_tenure(staff: DataFrame, snapshot_date) -> DataFrame:
    c = F.col
    year = to_date_value(snapshot_date).year
    return staff.groupBy("grade_band", (F.lit(year) - F.year("hire_date")).cast("int").alias("tenure_years")).agg(
        F.count(F.lit(1)).alias("headcount"), F.avg("salary").cast("double").alias("avg_salary")
    )


def top_paid_roles(staff: DataFrame, k: int = 10) -> DataFrame:
    c = F.col
    agg = staff.where(c("job_title").isNotNull() & c("salary").isNotNull()).groupBy("job_title").agg(
        F.avg("salary").cast("double").alias("avg_salary"), F.count(F.lit(1)).alias("headcount")
    )
    order = [c("avg_salary").desc(), c("job_title").asc()]
    top = agg.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order)).cast("int")).select(
        "rank", "job_title", "avg_salary", "headcount").orderBy("rank")


def _shares():
    c = F.col
    female = c("gender") == "Female"
    leader = F.coalesce(c("is_leader"), F.lit(False))
    diverse_leader = leader & (F.coalesce(female, F.lit(False)) | F.coalesce(c("is_minority"), F.lit(False)))
    return [
        F.count(F.lit(1)).alias("headcount"),
        (F.count_if(F.coalesce(female, F.lit(False))) / F.count(F.lit(1))).cast("double").alias("female_share"),
        (F.count_if(F.coalesce(c("is_minority"), F.lit(False))) / F.count(F.lit(1))).cast("double").alias("minority_share"),
        F.count_if(leader).alias("leaders"),
        safe_divide(F.count_if(diverse_leader).cast("double"), F.count_if(leader).cast("double"), 0.0).alias("diverse_leader_share"),
    ]


def representation_by_department(staff: DataFrame) -> DataFrame:
    per_dept = staff.groupBy("department").agg(*_shares()).withColumn("scope", F.lit("DEPARTMENT"))
    overall = staff.agg(*_shares()).withColumn("scope", F.lit("ALL")).withColumn("department", F.lit(None).cast("string"))
    cols = ["scope", "department", "headcount", "female_share", "minority_share", "leaders", "diverse_leader_share"]
    return per_dept.select(*cols).unionByName(overall.select(*cols))


def demographic_breakdown(staff: DataFrame) -> DataFrame:
    c = F.col
    g = staff.groupBy("department", c("gender").alias("value")).agg(F.count(F.lit(1)).alias("headcount")).withColumn("kind", F.lit("gender"))
    g = g.withColumn("share", (c("headcount") / F.sum("headcount").over(Window.partitionBy("department"))).cast("double"))
    e = staff.groupBy(c("ethnicity").alias("value")).agg(F.count(F.lit(1)).alias("headcount")).withColumn("kind", F.lit("ethnicity"))
    e = e.withColumn("department", F.lit(None).cast("string")).withColumn(
        "share", (c("headcount") / F.sum("headcount").over(Window.partitionBy(F.lit(1)))).cast("double"))
    cols = ["kind", "department", "value", "headcount", "share"]
    return g.select(*cols).unionByName(e.select(*cols))


def diversity_trend(active_rows: DataFrame, first_end, last_end) -> DataFrame:
    """Shares at each month end; ``active_rows`` are active snapshot rows with attributes."""
    c = F.col
    rows = active_rows.where(c("snapshot_date").between(lit_date(first_end), lit_date(last_end)))
    return rows.groupBy("snapshot_date").agg(*_shares()).select(
        "snapshot_date", "headcount", "female_share", "minority_share", "diverse_leader_share").orderBy("snapshot_date")


def salary_to_revenue(staff: DataFrame, fact_invoices: DataFrame, start, end) -> DataFrame:
    c = F.col
    payroll = staff.agg(F.coalesce(F.sum("salary"), F.lit(0)).cast(MONEY).alias("payroll"), F.lit(1).alias("_one"))
    revenue = fact_invoices.where(c("invoice_date").between(lit_date(start), lit_date(end))).agg(
        F.coalesce(F.sum("invoice_amount"), F.lit(0)).cast(MONEY).alias("revenue"), F.lit(1).alias("_one"))
    return payroll.join(revenue, "_one").select(
        "payroll", "revenue", safe_divide(c("payroll").cast("double"), c("revenue").cast("double")).alias("ratio"))


def executive_salary_view(staff: DataFrame) -> DataFrame:
    """Department aggregates only; no employee-level column leaves this function."""
    c = F.col
    return staff.groupBy("department").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.round(F.avg("salary"), -3).cast("decimal(14,0)").alias("avg_salary"),
        F.sum("salary").cast(MONEY).alias("total_payroll"),
    )


def representation_target_gap(representation: DataFrame, targets: dict[str, float]) -> DataFrame:
    """Each share of ``representation_by_department`` that has a target, and its distance from it."""
    c = F.col
    measured = F.array(*[F.struct(F.lit(m).alias("measure"), c(m).alias("share"), F.lit(t).alias("target")) for m, t in targets.items()])
    return representation.select("scope", "department", F.inline(measured)).withColumns(
        {"gap": c("share") - c("target"), "target_met": c("share") >= c("target")})
