"""Resume enrichment with a pluggable text model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models.warehouse import Warehouse
from ..operators.enrichment import RESUME_FALLBACK, RESUME_SCHEMA, enrich_text, parse_resumes


def resume_enrichment(spark: SparkSession, root: str, model: Callable[[str], str] | None = None) -> DataFrame:
    """Parse every application's resume with ``model`` (text -> JSON); failures get the fallback and a flag.

    Without a model, resumes are searched for every skill that any job names.
    """
    w = Warehouse(spark, root)
    apps = w.raw("raw_candidates").dropDuplicates(["candidate_id"])
    if model:
        return enrich_text(apps, "candidate_id", "resume_text", model, RESUME_SCHEMA, RESUME_FALLBACK)
    skills = w.stg_requisitions.select(F.explode(F.array_union("required_skills", "preferred_skills")).alias("skill"))
    return parse_resumes(apps, "candidate_id", "resume_text", skills)
