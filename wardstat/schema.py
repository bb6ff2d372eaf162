"""Column names and schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

# The seven positional fields of a delivered line, in file order.
INCIDENT_COLUMNS = ["code", "area", "category", "subcategory", "occurrences", "year", "month"]

INCIDENT_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("occurrences", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)

INCIDENT_DDL = (
    "code STRING, area STRING, category STRING, subcategory STRING, "
    "occurrences BIGINT, year INT, month INT"
)

# The same layout with a floating measure, as the daily-average jobs read it.
INCIDENT_DDL_TEXT = (
    "code STRING, area STRING, category STRING, subcategory STRING, "
    "occurrences STRING, year INT, month INT"
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("file_modified", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)

# A revision replaces the count of exactly one grain.
GRAIN = ["code", "category", "subcategory", "year", "month"]

# Default parameters of the two questions.
DEFAULT_CATEGORY = "Robbery"
DEFAULT_MIN_YEAR = 2013
DEFAULT_K = 3
DEFAULT_DAYS = 365
