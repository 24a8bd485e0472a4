"""The registry: six typed tables with integer keys, and their integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, DecimalType, LongType, StringType

from rollbook.functions.dates import ISO
from rollbook.operators import coercion
from rollbook.operators.columns import union_with_source_label

# Parent tables come first. "performances" stores papers and "student_performances" stores marks.
SCHEMA = ()
TABLE_NAMES = tuple(table.name for table in SCHEMA)

# Labels for each child table's parent tables in the integrity report.
_PARENT_LABELS = {
    "employees": "dept",
    "admissions": "student/department",
    "student_performances": "student/paper",
}
