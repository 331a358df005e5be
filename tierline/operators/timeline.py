"""Employee details through time, from the type-2 histories behind them.

Versions meet where their validity overlaps, along the same keys as the details
report.  The dimensions meet among themselves first, so that employees are
joined to one small table of places and one of jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.operators.joins import broadcast_if_small
from tierline.operators.report import REPORT_COLUMNS


def _valid(history: DataFrame, *columns: str) -> DataFrame:
    return history.select(
        *columns, F.col("edw_effective_start_date").alias("valid_from"), F.col("edw_effective_end_date").alias("valid_to"))


def meet(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join on ``key`` wherever both sides are valid; the result is valid while both are."""
    other = right.withColumnsRenamed({"valid_from": "_from", "valid_to": "_to"})
    both = left.join(other, key).filter((F.col("valid_from") < F.col("_to")) & (F.col("_from") < F.col("valid_to")))
    return both.withColumns({"valid_from": F.greatest("valid_from", "_from"), "valid_to": F.least("valid_to", "_to")}).drop(
        "_from", "_to")


def details_timeline(histories: dict[str, DataFrame]) -> DataFrame:
    """The details report's columns with valid_from and valid_to, one row per unbroken period without a change.

    ``histories`` are named as the entities.  Times at which an employee lacks a
    match give no row; changes in other columns don't split a period.
    """
    place = _valid(histories["departments"], "department_id", "department_name", "location_id")
    place = meet(place, _valid(histories["locations"], "location_id", "city", "state_province", "country_id"), "location_id")
    place = meet(place, _valid(histories["countries"], "country_id", "country_name", "region_id"), "country_id")
    place = meet(place, _valid(histories["regions"], "region_id", "region_name"), "region_id")
    employees = _valid(histories["employees"], "employee_id", "job_id", "manager_id", "department_id", "first_name",
                       "last_name", "salary", "commission_pct")
    details = meet(employees, broadcast_if_small(place), "department_id")
    details = meet(details, broadcast_if_small(_valid(histories["jobs"], "job_id", "job_title")), "job_id")

    in_time = Window.partitionBy("employee_id").orderBy("valid_from")
    goes_on = F.lag("details").over(in_time).eqNullSafe(F.col("details")) & (
        F.lag("valid_to").over(in_time) == F.col("valid_from"))
    periods = details.select("employee_id", "valid_from", "valid_to", F.struct(*REPORT_COLUMNS).alias("details")).withColumn(
        "begins", F.when(goes_on, 0).otherwise(1))
    return periods.withColumn("period", F.sum("begins").over(in_time)).groupBy("employee_id", "period").agg(
        F.first("details").alias("details"), F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"),
    ).select("details.*", "valid_from", "valid_to")
