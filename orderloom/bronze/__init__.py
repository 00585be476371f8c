"""Bronze layer: ingestion of unmodified raw orders, and data quality profiling."""

from orderloom.bronze.export import bronze_load, orders_preview
from orderloom.bronze.landing import (
    bronze_ingest_csv,
    bronze_ingest_json,
    json_schema_drift,
    landing_file_report,
)
from orderloom.bronze.profiles import (
    bronze_column_profile,
    bronze_quality_profile,
    heavy_hitter_keys,
)

__all__ = [
    "bronze_column_profile",
    "bronze_ingest_csv",
    "bronze_ingest_json",
    "bronze_load",
    "bronze_quality_profile",
    "heavy_hitter_keys",
    "json_schema_drift",
    "landing_file_report",
    "orders_preview",
]
