"""Parse lines of landed CSV files into bronze orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_csv, when

from orderloom.schemas import BRONZE
from orderloom.sources.text_fields import STRING_SCHEMA, with_order_columns

HEADER = ",".join(BRONZE.names)

# Spark's CSV reader silently accepts an unterminated quote at the end of a line, so a line truncated
# in its last field would pass. The line structure is therefore validated separately with a regex.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(BRONZE) - 1}}}\z"
# With the default charToEscapeQuoteEscaping, the reader drops a NUL character next to a quote.
_QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into `is_malformed` and the twelve order columns, skipping headers and empty lines.

    A line is malformed if it does not have exactly twelve fields, has an unterminated quote, or has a
    quantity or amount that is not a 32-bit integer. Empty fields become null.
    """
    text = col("line_text")
    fields = when(
        text.rlike(_LINE_PATTERN),
        from_csv(text, STRING_SCHEMA.simpleString(), _QUOTE_ESCAPE_OPTIONS),
    )
    return with_order_columns(
        lines.where(~text.isin("", HEADER)).withColumn("_fields", fields), "_fields"
    )
