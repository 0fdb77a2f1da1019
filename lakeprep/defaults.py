"""Default business parameters for jobs."""

from datetime import date

DEPARTMENT = "VALLE DEL CAUCA"

# Business date for the jobs in lakeprep.pinned and their SQL. All other jobs default to today.
RUN_DATE = date(2025, 3, 1)
