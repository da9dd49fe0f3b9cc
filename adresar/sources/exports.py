"""CSV and JSON Lines exports for downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting. Preserve whitespace around values and line breaks inside quotes.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_by_region(df: DataFrame, folder: str) -> None:
    """Write UTF-8 CSV files to a new folder, partitioned by region."""
    writer = df.hint("rebalance", "regioncode").write.partitionBy("regioncode")
    writer.csv(folder, quoteAll=True, **_CSV_DIALECT)


def read_csv_by_region(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read a CSV export written by `write_csv_by_region`."""
    return spark.read.csv(folder, schema, multiLine=True, **_CSV_DIALECT).select(
        *schema.names
    )


def write_json_lines(df: DataFrame, folder: str) -> None:
    """Write one JSON object per row to a new folder, including null fields."""
    df.write.json(folder, ignoreNullFields=False)
