"""Fixed schemas for the bronze and silver layers."""

from pyspark.sql.types import DataType, DoubleType, StringType, StructField, StructType

# Fields of a brewery directory record, in source order.
RAW_COLUMNS = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
)

COORDINATES = ("longitude", "latitude")
ADDRESS_LINES = ("address_1", "address_2", "address_3")
TEXT_COLUMNS = tuple(name for name in RAW_COLUMNS if name not in COORDINATES)

# Raw columns that are merged into other columns during cleaning.
MERGED_COLUMNS = ("state_province", "street")

LOCATION_KEY = ("country", "state")
TYPE_LOCATION_KEY = ("brewery_type", *LOCATION_KEY)
CITY_KEY = (*LOCATION_KEY, "city")

# Partition keys come last, as they do when a partitioned table is read back.
SILVER_COLUMNS = (
    *(c for c in RAW_COLUMNS if c not in MERGED_COLUMNS + LOCATION_KEY),
    *LOCATION_KEY,
)


def schema_of(*listing_columns: str, **extra_columns: DataType) -> StructType:
    """Build a schema from the given listing columns, followed by explicitly typed extra columns."""
    types = {
        name: DoubleType() if name in COORDINATES else StringType()
        for name in listing_columns
    }
    return StructType(
        [StructField(name, dtype) for name, dtype in (types | extra_columns).items()]
    )


RAW_SCHEMA = schema_of(*RAW_COLUMNS)
