"""Schemas and field groups for brewery directory records."""

from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

# The fields of a directory record, in the order returned by the endpoint.
RECORD_FIELDS = (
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

COORDINATE_FIELDS = ("longitude", "latitude")
TEXT_FIELDS = tuple(field for field in RECORD_FIELDS if field not in COORDINATE_FIELDS)

LOCATION_FIELDS = ("country", "state", "city")

# Fields normalized through stored mapping tables; the gold layer groups its counts by them.
DIMENSIONS = (*LOCATION_FIELDS, "brewery_type")

# The natural key of a brewery within a batch. The silver layer requires all of these fields.
IDENTITY_FIELDS = ("name", *DIMENSIONS)

# Non-key fields. The number that are populated is a record's completeness score.
DETAIL_FIELDS = tuple(field for field in RECORD_FIELDS if field not in IDENTITY_FIELDS)

RECORD_SCHEMA = StructType(
    [
        StructField(field, DoubleType() if field in COORDINATE_FIELDS else StringType())
        for field in RECORD_FIELDS
    ]
)

FACT_SCHEMA = StructType(
    [
        StructField("batch", DateType()),
        StructField("part", StringType()),
        *RECORD_SCHEMA,
    ]
)
