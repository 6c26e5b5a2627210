"""peopleledger: staffing, hiring and billing analytics on Spark.

Raw extracts (HR, CRM, billing, timekeeping, applicant tracking, query logs)
are cleaned into staged tables, modelled into a star schema with history, and
reported on. Everything is a function over DataFrames so that Catalyst plans
each report as one job.
"""

REPORT_DATE = "2026-07-01"
