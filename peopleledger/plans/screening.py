"""Screening jobs: score, rank and recommend every application against its job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..models import dimensions as dims
from ..models.warehouse import Warehouse
from ..operators import screening as sc
from ..operators.merge import merge_upsert
from ..sources.storage import read_back, write_clustered, write_table
from ..workspace import new_run_dir

SCORE_COLUMNS = ["requisition_id", "candidate_id", "skills_matched", "years_experience", "match_score", "recommendation"]
RESULT_COLUMNS = [*SCORE_COLUMNS[:-1], "rank", "recommendation"]


def _applications(w: Warehouse) -> DataFrame:
    cands = dims.dim_candidate(w.raw("raw_candidates"), w.raw("stage_events"), extra_columns=("resume_text",))
    return sc.applications_with_jobs(cands, w.stg_requisitions)


def candidate_screening(spark: SparkSession, root: str) -> DataFrame:
    """Store results by candidate and job (upserted, so a rerun changes nothing) and read them back best first.

    Resumes are searched once: scores are written, and ranks come from that
    table. Its rows are then dealt out by job and score, so that a job with
    very many applications is split.
    """
    scored = sc.recommend(sc.score(_applications(Warehouse(spark, root))))
    run = new_run_dir(spark, "screening")
    write_table(scored.select(*SCORE_COLUMNS, sc.summary_sentence(scored).alias("summary")), f"{run}/scores")
    results = sc.rank_candidates(read_back(spark, f"{run}/scores")).select(*RESULT_COLUMNS, "summary")
    best_first = ["requisition_id", "rank"]
    write_clustered(results, f"{run}/v1", [], best_first)
    again = merge_upsert(read_back(spark, f"{run}/v1"), results, ["requisition_id", "candidate_id"])
    write_clustered(again, f"{run}/v2", [], best_first)
    return read_back(spark, f"{run}/v2").select(*RESULT_COLUMNS).orderBy(*best_first)


def match_score_preferred(spark: SparkSession, root: str) -> DataFrame:
    scored = sc.score_with_preferred(_applications(Warehouse(spark, root)))
    return scored.select("requisition_id", "candidate_id", "score")


def skill_gaps(spark: SparkSession, root: str) -> DataFrame:
    return sc.skill_gaps(_applications(Warehouse(spark, root)))


def screening_summary(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return sc.screening_summary(w.stg_requisitions, sc.recommend(sc.score(_applications(w))))
