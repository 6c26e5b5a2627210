"""Structured fields from free text: by a caller's text model, or by known skills and phrases."""

from __future__ import annotations

import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .screening import held_skills, years_of_experience


def enrich_text(df: DataFrame, key_col: str, text_col: str, fn: Callable[[str], str], schema: StructType | str, fallback: dict) -> DataFrame:
    """Run ``fn`` (text -> JSON text) over ``text_col`` in batches with ``mapInPandas``.

    The model runs in Python workers, one Arrow batch at a time. A row whose
    call raises, or whose output is not a JSON object of ``schema``, gets ``fallback`` and
    ``enrich_error = true``. Output: ``key_col``, the parsed fields, the flag.
    """
    fallback_json = json.dumps(fallback)

    def run(batches):
        for pdf in batches:
            outs, errs = [], []
            for text in pdf[text_col].tolist():
                try:
                    out = fn("" if text is None else text)
                    if not isinstance(json.loads(out), dict):
                        raise ValueError("not a JSON object")
                    outs.append(out)
                    errs.append(False)
                except Exception:
                    outs.append(fallback_json)
                    errs.append(True)
            yield pd.DataFrame({key_col: pdf[key_col], "_json": outs, "enrich_error": errs})

    raw = df.select(key_col, text_col).mapInPandas(run, f"{key_col} string, _json string, enrich_error boolean")
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    checked = StructType([*fields.fields, StructField("_unread", StringType())])
    parsed = raw.withColumn("_p", F.from_json("_json", checked, {"columnNameOfCorruptRecord": "_unread"}))
    failed = F.col("enrich_error") | F.col("_p._unread").isNotNull()
    default = F.from_json(F.lit(fallback_json), fields)
    values = [F.when(failed, default[f.name]).otherwise(F.col("_p")[f.name]).alias(f.name) for f in fields.fields]
    return parsed.select(key_col, *values, failed.alias("enrich_error"))


RESUME_SCHEMA = "skills array<string>, years_experience int, education string"
RESUME_FALLBACK = {"skills": [], "years_experience": 0, "education": ""}


_DEGREES = {"phd": r"\bph\.?d\b"} | {d: rf"\b{d}('?s\b| of | degree)" for d in ("master", "bachelor", "associate")}


def _first_word(text: Column) -> Column:
    return F.regexp_extract(text, r"[\p{L}\p{N}]+", 0)


def parse_resumes(df: DataFrame, key_col: str, text_col: str, skills: DataFrame) -> DataFrame:
    """Parse resumes without a model: known skills as whole phrases, years of experience and the highest degree.

    ``skills`` has one column of skill names, of any number. A skill is looked
    for only in the texts that hold its first word. Output as from
    ``enrich_text``, where no row fails; ``key_col`` must be unique.
    """
    text = F.lower(F.coalesce(F.col(text_col), F.lit("")))
    known = skills.select(F.lower(skills.columns[0]).alias("skill")).where("skill <> ''").distinct().withColumn("word", _first_word(F.col("skill")))
    texts = df.select(F.col(key_col), text.alias("text"))
    # A skill without letters or digits has the empty word, which every text gets too.
    words = F.array_distinct(F.concat(F.regexp_extract_all("text", F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), F.array(F.lit(""))))
    named = texts.select(key_col, F.explode(words).alias("word")).join(known, "word").groupBy(key_col).agg(F.sort_array(F.collect_set("skill")).alias("named"))
    degree = F.coalesce(*(F.when(F.regexp_like("text", F.lit(pattern)), d) for d, pattern in _DEGREES.items()), F.lit(""))
    return texts.join(named, key_col, "left").select(
        key_col,
        held_skills(F.coalesce("named", F.array().cast("array<string>")), F.col("text")).alias("skills"),
        years_of_experience(F.col("text")).alias("years_experience"),
        degree.alias("education"),
        F.lit(False).alias("enrich_error"),
    )
