"""Declarations of the seven HR entities: fields, keys, tracked columns, hash inputs.

One staging load, one history merge and one report serve all entities; these
specs are the only per-entity code.
"""

from __future__ import annotations

from dataclasses import dataclass

from tierline.functions.typing import Field


@dataclass(frozen=True)
class Entity:
    name: str
    feed: str
    fields: tuple[Field, ...]
    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    hashed: tuple[str, ...]
    surrogate: str

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> Field:
        return next(f for f in self.fields if f.name == name)

    @property
    def staging_table(self) -> str:
        return f"stg_{self.name}"

    @property
    def history_table(self) -> str:
        return f"edw_{self.name}"


EMPLOYEES = Entity(
    name="employees",
    feed="hr_employee_feed",
    fields=(
        Field("employee_id", "int"),
        Field("first_name", max_len=20),
        Field("last_name", max_len=25),
        Field("email", max_len=25),
        Field("phone_number", max_len=20),
        Field("hire_date", "date"),
        Field("job_id", max_len=10),
        Field("salary", "dec", precision=8, scale=2),
        Field("commission_pct", "dec", precision=2, scale=2),
        Field("manager_id", "int"),
        Field("department_id", "int"),
    ),
    keys=("employee_id",),
    tracked=(
        "first_name", "last_name", "email", "phone_number", "hire_date",
        "job_id", "salary", "commission_pct", "manager_id", "department_id",
    ),
    hashed=(
        "first_name", "last_name", "email", "phone_number", "hire_date",
        "job_id", "salary", "commission_pct", "manager_id", "department_id",
    ),
    surrogate="employee_key",
)

JOB_HISTORY = Entity(
    name="job_history",
    feed="hr_job_history_feed",
    fields=(
        Field("employee_id", "int"),
        Field("start_date", "date"),
        Field("end_date", "date"),
        Field("job_id", max_len=10),
        Field("department_id", "int"),
    ),
    keys=("employee_id", "start_date"),
    tracked=("end_date", "job_id", "department_id"),
    hashed=("start_date", "end_date", "job_id", "department_id"),
    surrogate="job_history_key",
)

DEPARTMENTS = Entity(
    name="departments",
    feed="hr_departments_feed",
    fields=(
        Field("department_id", "int"),
        Field("department_name", max_len=30),
        Field("manager_id", "int"),
        Field("location_id", "int"),
    ),
    keys=("department_id",),
    tracked=("department_name", "manager_id", "location_id"),
    hashed=("department_name", "manager_id", "location_id"),
    surrogate="department_key",
)

LOCATIONS = Entity(
    name="locations",
    feed="hr_locations_feed",
    fields=(
        Field("location_id", "int", not_null=True),
        Field("street_address", max_len=40),
        Field("postal_code", max_len=12),
        Field("city", max_len=30),
        Field("state_province", max_len=25),
        Field("country_id", max_len=2),
    ),
    keys=("location_id",),
    tracked=("street_address", "postal_code", "city", "state_province", "country_id"),
    hashed=("street_address", "postal_code", "city", "state_province", "country_id"),
    surrogate="location_key",
)

JOBS = Entity(
    name="jobs",
    feed="hr_jobs_feed",
    fields=(
        Field("job_id", max_len=10),
        Field("job_title", max_len=35),
        Field("min_salary", "dec", precision=6, scale=0),
        Field("max_salary", "dec", precision=6, scale=0),
    ),
    keys=("job_id",),
    tracked=("job_title", "min_salary", "max_salary"),
    hashed=("job_title", "min_salary", "max_salary"),
    surrogate="job_key",
)

COUNTRIES = Entity(
    name="countries",
    feed="hr_countries_feed",
    fields=(
        Field("country_id", max_len=2),
        Field("country_name", max_len=40),
        Field("region_id", "int"),
    ),
    keys=("country_id",),
    tracked=("country_name", "region_id"),
    hashed=("country_name", "region_id"),
    surrogate="country_key",
)

REGIONS = Entity(
    name="regions",
    feed="hr_regions_feed",
    fields=(Field("region_id", "int"), Field("region_name", max_len=25)),
    keys=("region_id",),
    tracked=("region_name",),
    hashed=("region_name",),
    surrogate="region_key",
)

ALL_ENTITIES = (EMPLOYEES, JOB_HISTORY, DEPARTMENTS, LOCATIONS, JOBS, COUNTRIES, REGIONS)
BY_NAME = {e.name: e for e in ALL_ENTITIES}

# Order extract files of the bulk-load example: prices and keys are declared
# without scale, so they load as whole numbers.
ORDERS = Entity(
    name="orders",
    feed="orders",
    fields=(
        Field("o_orderkey", "dec", precision=38, scale=0),
        Field("o_custkey", "dec", precision=38, scale=0),
        Field("o_orderstatus"),
        Field("o_totalprice", "dec", precision=38, scale=0),
        Field("o_orderdate", "date"),
        Field("o_orderpriority"),
    ),
    keys=("o_orderkey",),
    tracked=("o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority"),
    hashed=("o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority"),
    surrogate="order_key",
)

DOCUMENTS = Entity(
    name="documents",
    feed="documents",
    fields=(Field("doc_id", "int"), Field("text"), Field("lang"), Field("source"), Field("n_chars", "int")),
    keys=("doc_id",),
    tracked=("text", "lang", "source", "n_chars"),
    hashed=("text", "lang", "source", "n_chars"),
    surrogate="document_key",
)
