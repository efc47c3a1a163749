"""Schemas for the banking records. Non-nullable columns are required in silver."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
TEXT = StringType()
MONEY = DecimalType(15, 2)
DATE = DateType()
TIME = TimestampType()

_OPTIONAL_COLUMNS = {
    "phone",
    "address",
    "date_of_birth",
    "closed_date",
    "description",
    "merchant",
}


def _columns(**column_types) -> StructType:
    return StructType(
        [
            StructField(name, data_type, name in _OPTIONAL_COLUMNS)
            for name, data_type in column_types.items()
        ]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of the given schemas, in order."""
    return StructType([field for schema in schemas for field in schema])


CUSTOMER = _columns(
    customer_id=ID,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    phone=TEXT,
    address=TEXT,
    date_of_birth=DATE,
    created_date=TIME,
    updated_date=TIME,
)
ACCOUNT = _columns(
    account_id=ID,
    customer_id=ID,
    account_type=TEXT,
    account_number=TEXT,
    balance=MONEY,
    status=TEXT,
    opened_date=DATE,
    closed_date=DATE,
)
TRANSACTION = _columns(
    transaction_id=ID,
    account_id=ID,
    transaction_type=TEXT,
    amount=MONEY,
    transaction_date=TIME,
    description=TEXT,
    merchant=TEXT,
    status=TEXT,
)

# CDC metadata columns from the source, followed by the columns added during ingestion.
OPERATION = _columns(op_type=TEXT)
CHANGE_TIMES = _columns(op_ts=TIME, source_ts=TIME)
RESCUE = _columns(_rescued_data=TEXT)
LINEAGE = _columns(_file_name=TEXT, _load_timestamp=TIME)

# Surrogate key column that uniquely identifies quarantined rows, including duplicates.
ENTRY = "_entry"

# Columns added in the silver layer.
_VALIDITY = _columns(valid_from=TIME, valid_to=TIME)
_ACTIVE = _columns(is_active=BooleanType())
_CALENDAR = _columns(year=IntegerType(), month=IntegerType(), day=IntegerType())
_CDC_TIMESTAMP = _columns(cdc_timestamp=TIME)
_TOMBSTONE = _columns(is_delete=BooleanType())

# Storage schemas of the silver tables.
STORED_SILVER = {
    "customer_silver": concat_schemas(
        CUSTOMER, CHANGE_TIMES, _VALIDITY, _ACTIVE, _CDC_TIMESTAMP, _TOMBSTONE
    ),
    "account_silver": concat_schemas(
        ACCOUNT, CHANGE_TIMES, RESCUE, _CDC_TIMESTAMP, _TOMBSTONE
    ),
    "transaction_silver": concat_schemas(
        TRANSACTION, CHANGE_TIMES, RESCUE, _CALENDAR, _CDC_TIMESTAMP
    ),
}

# Schema contracts for downstream consumers of the silver tables.
DECLARED_SILVER = {
    "customer_silver": concat_schemas(CUSTOMER, _ACTIVE, _CDC_TIMESTAMP),
    "account_silver": concat_schemas(ACCOUNT, _CDC_TIMESTAMP),
    "transaction_silver": concat_schemas(TRANSACTION, _CDC_TIMESTAMP),
}
