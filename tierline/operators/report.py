"""The denormalised employee details report and its materialisations.

Employees join departments, locations, countries and regions along a key
chain, plus jobs on the side.  The five dimensions are joined among
themselves first and broadcast to the employee rows when a count shows they
are small, so the large employee side is never shuffled for the report and a
department holding a large share of employees causes no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators.joins import broadcast_if_small

REPORT_COLUMNS = [
    "employee_id", "job_id", "manager_id", "department_id", "location_id", "country_id",
    "first_name", "last_name", "salary", "commission_pct", "department_name", "job_title",
    "city", "state_province", "country_name", "region_name",
]


def employee_details(employees: DataFrame, departments: DataFrame, jobs: DataFrame,
                     locations: DataFrame, countries: DataFrame, regions: DataFrame) -> DataFrame:
    """Inner join of the six inputs; rows lacking any match are left out.

    Equality is exact and NULL never matches.  Every input row takes part, so
    passing all history versions multiplies rows for keys with several versions.
    """
    place = (
        departments.select("department_id", "department_name", "location_id")
        .join(locations.select("location_id", "city", "state_province", "country_id"), "location_id")
        .join(countries.select("country_id", "country_name", "region_id"), "country_id")
        .join(regions.select("region_id", "region_name"), "region_id")
    )
    job = jobs.select("job_id", "job_title")
    emp = employees.select(
        "employee_id", "job_id", "manager_id", "department_id",
        "first_name", "last_name", "salary", "commission_pct",
    )
    return (
        emp.join(broadcast_if_small(place), "department_id")
        .join(broadcast_if_small(job), "job_id")
        .select(*REPORT_COLUMNS)
    )


def open_versions(history: DataFrame) -> DataFrame:
    return history.filter(F.col("active_flag") == "Y")


def publish_view(report: DataFrame, name: str = "emp_details_v") -> DataFrame:
    """Publish the report under its 16-column list as a session view, evaluated on every read."""
    report.select(*REPORT_COLUMNS).createOrReplaceTempView(name)
    return report.sparkSession.table(name)
