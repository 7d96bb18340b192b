"""Headered CSV staging files and JSON exports.

CSV options are chosen so that free text survives a round trip byte for byte: fields
are quoted when needed with doubled quotes, white space is never trimmed, NULL is an
empty unquoted field while an empty string is a quoted one, and records may span lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "nanValue": "NaN",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str, sort_by: list[str] | None = None, single_file: bool = True) -> None:
    """Write a headered CSV.

    With ``single_file`` the sorted rows land in one file, as a staging hand-off expects;
    otherwise rows are range-partitioned by the sort keys into many sorted files.
    """
    out = df
    if sort_by:
        out = out.orderBy(*sort_by)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


# Stand-in for a quoted empty field while reading, so that it is not taken for NULL.
_EMPTY_MARK = "\u0001"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headered CSV with a declared schema; nothing is inferred."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import StringType

    opts = dict(CSV_OPTIONS)
    opts["emptyValue"] = _EMPTY_MARK
    df = spark.read.schema(schema).options(mode="FAILFAST", **opts).csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def write_json_records(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines (arrays stay arrays, NULLs are kept)."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
