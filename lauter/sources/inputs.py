"""Input tables with explicit schemas, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, TimestampType

from lauter.schema import RAW_COLUMNS, RAW_SCHEMA, schema_of

SCHEMAS = {
    # Parsed JSON records, before cleaning.
    "raw_listings": RAW_SCHEMA,
    # Records fetched by each daily refresh. Rows with the same record_id are redeliveries.
    "daily_listings": schema_of(
        *RAW_COLUMNS,
        record_id=LongType(),
        fetched_at=TimestampType(),
        arrived_at=TimestampType(),
    ),
    # Bronze files for all feeds.
    "bronze_files": "feed_id bigint, file_name string, modified_at timestamp, content string",
    # Scheduled ingest runs. Null pagination parameters fall back to their defaults.
    "fetch_runs": (
        "run_id bigint, feed_id bigint, started_at timestamp, "
        "first_page int, per_page int, last_page int"
    ),
    # Recorded API responses. Rows with the same run, attempt and page are duplicates.
    "api_responses": (
        "run_id bigint, attempt int, page int, status int, elapsed_ms int, body string"
    ),
    # Candidate duplicate pairs, with a manual review label where available.
    "review_pairs": "pair_id bigint, id_a string, id_b string, is_match boolean",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
