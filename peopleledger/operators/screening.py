"""Candidate screening: skills found in resumes, match scores, ranking and decisions.

Scoring runs as column expressions after one join of applications to their
job; ranking is split by (job, score) so that a job with a very large pool
does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Weights of the default score and of the guide's variant with preferred skills.
DEFAULT_WEIGHTS = {"skills": 0.6, "experience": 0.3, "education": 0.1}
PREFERRED_WEIGHTS = {"required": 0.4, "experience": 0.3, "preferred": 0.2, "education": 0.1}
BACHELOR_SCORE = 0.8
OTHER_EDUCATION_SCORE = 0.5
EXPERIENCE_SPAN_YEARS = 5
PHONE_SCREEN_THRESHOLD = 0.70

EXACT = "decimal(20,10)"


def phrase_pattern(skill: Column) -> Column:
    """A regex for ``skill`` as a whole phrase bounded by non-letter, non-digit characters."""
    return F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), skill, F.lit(r"\E(?![\p{L}\p{N}])"))


def held_skills(skills: Column, text_lower: Column) -> Column:
    """The elements of ``skills`` that occur in ``text_lower`` as whole phrases."""
    return F.filter(skills, lambda s: F.regexp_like(text_lower, phrase_pattern(s)))


def years_of_experience(text_lower: Column) -> Column:
    """The first digit run followed by spaces and 'year', else 0."""
    digits = F.regexp_extract(text_lower, r"([0-9]+) +year", 1)
    return F.coalesce(F.when(digits != "", digits.try_cast("int")), F.lit(0))


def has_bachelor(text_lower: Column) -> Column:
    return text_lower.contains("bachelor")


def share(held: Column, wanted: Column) -> Column:
    """held / wanted as an exact decimal, 0 when nothing is wanted."""
    return F.when(F.size(wanted) > 0, F.size(held).cast(EXACT) / F.size(wanted).cast(EXACT)).otherwise(F.lit(0).cast(EXACT))


def experience_fit(years: Column, required: Column) -> Column:
    gap = F.abs(years.cast(EXACT) - F.coalesce(required, F.lit(0.0)).cast(EXACT))
    return F.greatest(F.lit(0).cast(EXACT), F.lit(1).cast(EXACT) - gap / F.lit(EXPERIENCE_SPAN_YEARS))


def education_fit(bachelor: Column) -> Column:
    return F.when(bachelor, F.lit(BACHELOR_SCORE)).otherwise(F.lit(OTHER_EDUCATION_SCORE)).cast(EXACT)


def applications_with_jobs(candidates: DataFrame, jobs: DataFrame) -> DataFrame:
    """Each application joined to its job by requisition (the greatest position per requisition).

    ``candidates`` carry ``resume_text``; ``jobs`` carry skill lists and the
    experience requirement. Applications without a job are left out.
    """
    c = F.col
    w = Window.partitionBy("requisition_id").orderBy(c("position_id").desc())
    job = jobs.withColumn("_r", F.row_number().over(w)).where(c("_r") == 1).select(
        "requisition_id", "position_id", "required_skills", "preferred_skills", "experience_required")
    apps = candidates.join(job, "requisition_id")
    text = F.lower(F.coalesce(c("resume_text"), F.lit("")))
    return apps.withColumn("_text", text).select(
        "*",
        held_skills(c("required_skills"), c("_text")).alias("held_required"),
        held_skills(c("preferred_skills"), c("_text")).alias("held_preferred"),
        years_of_experience(c("_text")).alias("years_experience"),
        has_bachelor(c("_text")).alias("_bachelor"),
    ).drop("_text")


def score(apps: DataFrame) -> DataFrame:
    """Default match score: 0.6 skills + 0.3 experience + 0.1 education, rounded half up to 2 places."""
    c = F.col
    wts = DEFAULT_WEIGHTS
    raw = (
        share(c("held_required"), c("required_skills")) * F.lit(wts["skills"]).cast(EXACT)
        + experience_fit(c("years_experience"), c("experience_required")) * F.lit(wts["experience"]).cast(EXACT)
        + education_fit(c("_bachelor")) * F.lit(wts["education"]).cast(EXACT)
    )
    return apps.withColumn("match_score", F.round(raw, 2).cast("decimal(3,2)")).withColumn(
        "skills_matched", F.size("held_required").cast("int"))


def score_with_preferred(apps: DataFrame) -> DataFrame:
    """The guide's score: required 0.4, experience 0.3, preferred 0.2, education 0.1."""
    c = F.col
    wts = PREFERRED_WEIGHTS
    raw = (
        share(c("held_required"), c("required_skills")) * F.lit(wts["required"]).cast(EXACT)
        + experience_fit(c("years_experience"), c("experience_required")) * F.lit(wts["experience"]).cast(EXACT)
        + share(c("held_preferred"), c("preferred_skills")) * F.lit(wts["preferred"]).cast(EXACT)
        + education_fit(c("_bachelor")) * F.lit(wts["education"]).cast(EXACT)
    )
    return apps.withColumn("score", F.round(raw, 2).cast("decimal(3,2)"))


def rank_candidates(scored: DataFrame, score_col: str = "match_score") -> DataFrame:
    """Rank within requisition by score descending, then candidate id.

    Scores have at most 101 values, so the rank is (candidates with a
    higher score in the job) + (position within the same score). The first
    term comes from a small per-(job, score) count; the second is a window
    over (job, score), which splits a large job's pool by score.
    """
    c = F.col
    counts = scored.groupBy("requisition_id", score_col).agg(F.count(F.lit(1)).alias("_n"))
    above = counts.withColumn(
        "_above",
        F.coalesce(F.sum("_n").over(Window.partitionBy("requisition_id").orderBy(c(score_col).desc()).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("requisition_id", score_col, "_above")
    within = F.row_number().over(Window.partitionBy("requisition_id", score_col).orderBy("candidate_id"))
    return scored.withColumn("_within", within).join(above, ["requisition_id", score_col]).withColumn(
        "rank", (c("_above") + c("_within")).cast("int")).drop("_above", "_within")


def recommend(scored: DataFrame, threshold: float = PHONE_SCREEN_THRESHOLD) -> DataFrame:
    return scored.withColumn(
        "recommendation", F.when(F.col("match_score") >= F.lit(threshold), "Phone Screen").otherwise("Rejected"))


def summary_sentence(scored: DataFrame) -> Column:
    """A templated sentence: name, years, first three matched skills, score."""
    c = F.col
    skills = F.array_join(F.slice(c("held_required"), 1, 3), ", ")
    return F.format_string(
        "%s %s: %d years in work; required skills held: %s; score %s",
        F.coalesce(c("first_name"), F.lit("")), F.coalesce(c("last_name"), F.lit("")),
        c("years_experience"), F.when(skills == "", F.lit("none listed")).otherwise(skills), c("match_score").cast("string"),
    )


def skill_gaps(apps: DataFrame) -> DataFrame:
    c = F.col
    return apps.select(
        "requisition_id", "candidate_id",
        F.array_sort(F.array_distinct(c("held_required"))).alias("matched"),
        F.array_sort(F.array_except(c("required_skills"), c("held_required"))).alias("missing"),
    )


def screening_summary(jobs: DataFrame, results: DataFrame) -> DataFrame:
    """Per job: candidates, phone screens and rejection rate (0 for an empty pool)."""
    c = F.col
    per_req = results.groupBy("requisition_id").agg(
        F.count(F.lit(1)).alias("candidates"), F.count_if(c("recommendation") == "Phone Screen").alias("recommended"))
    return jobs.select("position_id", "requisition_id").join(per_req, "requisition_id", "left").select(
        "position_id", "requisition_id",
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.coalesce("recommended", F.lit(0)).cast("bigint").alias("recommended"),
    ).withColumn("rejection_rate", F.when(c("candidates") > 0, (c("candidates") - c("recommended")) / c("candidates")).otherwise(F.lit(0.0)))
