"""Schema definitions and validation for the input tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tailwatch.errors import SchemaError
from tailwatch.settings import FEATURE_COLUMNS


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TEXT = StringType()
_DAY = DateType()
_TIME = TimestampNTZType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()

TREE_NODE_SCHEMA = _struct(
    node_no=_INT,
    feature_no=_INT,
    threshold=_DOUBLE,
    left_no=_INT,
    right_no=_INT,
    weight_0=_DOUBLE,
    weight_1=_DOUBLE,
)

SCHEMAS = {
    "sensor_files": _struct(
        file_path=_TEXT, recorder_id=_LONG, arrived_at=_TIME, content=_TEXT
    ),
    "aircraft_utilization": _struct(
        timeid=_DAY,
        aircraftid=_TEXT,
        flighthours=_DOUBLE,
        flightcycles=_DOUBLE,
        delayedminutes=_DOUBLE,
        loaded_at=_TIME,
    ),
    "operation_interruptions": _struct(
        interruption_id=_LONG,
        aircraftregistration=_TEXT,
        starttime=_TIME,
        subsystem=_TEXT,
        recorded_at=_TIME,
    ),
    "scoring_requests": _struct(
        request_id=_LONG, aircraftid=_TEXT, request_date=_TEXT, requested_at=_TIME
    ),
    "labeled_days": _struct(
        timeid=_DAY,
        aircraftid=_TEXT,
        **dict.fromkeys(FEATURE_COLUMNS, _DOUBLE),
        label=_DOUBLE,
    ),
    "tree_models": _struct(
        model_id=_LONG,
        saved_at=_TIME,
        max_depth=_INT,
        min_instances=_INT,
        nodes=ArrayType(TREE_NODE_SCHEMA),
    ),
}

# Models saved by this library also record their feature order and prediction horizon.
OPTIONAL_COLUMNS = {
    "tree_models": _struct(features=ArrayType(_TEXT), horizon_days=_INT)
}

# Streaming reads cannot infer the schema, so these types must match the files exactly. The
# warehouse exports `flightcycles` and `delayedminutes` as integers.
FILE_SCHEMAS = SCHEMAS | {
    "aircraft_utilization": _struct(
        timeid=_DAY,
        aircraftid=_TEXT,
        flighthours=_DOUBLE,
        flightcycles=_LONG,
        delayedminutes=_LONG,
        loaded_at=_TIME,
    )
}


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if expected == _DOUBLE:
        return isinstance(actual, NumericType)
    if isinstance(expected, IntegralType):
        return isinstance(actual, IntegralType)
    if expected == _TIME:
        return isinstance(actual, (TimestampNTZType, TimestampType))
    return actual.simpleString() == expected.simpleString()


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Conform `df` to the column names, order and types declared for `table`.

    Names are matched case-insensitively, and any numeric type is accepted for a double. Undeclared
    columns are dropped. Raises `SchemaError` listing every missing or incompatible column.
    """
    actual_fields = {field.name.lower(): field for field in df.schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in actual_fields:
            errors.append(f"column {field.name} is missing")
        elif not _is_compatible_type(
            actual_fields[field.name].dataType, field.dataType
        ):
            actual = actual_fields[field.name].dataType
            expected = field.dataType
            errors.append(
                f"column {field.name} is {actual.simpleString()}, not {expected.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")

    def conform_column(field: StructField) -> Column | str:
        actual_field = actual_fields[field.name]
        if (actual_field.name, actual_field.dataType) == (field.name, field.dataType):
            return field.name
        return F.col(actual_field.name).cast(field.dataType).alias(field.name)

    optional_columns = [
        field.name
        for field in OPTIONAL_COLUMNS.get(table, ())
        if field.name in actual_fields
    ]
    return df.select(*map(conform_column, SCHEMAS[table]), *optional_columns)
