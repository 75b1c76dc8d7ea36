"""Column names and schemas shared by the batch and streaming jobs."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CATEGORICAL_COLUMNS = ("genre", "platform", "publisher")
MODEL_INPUTS = (*CATEGORICAL_COLUMNS, "release_year")
TRAINING_COLUMNS = (*MODEL_INPUTS, "global_sales")
SALES_COLUMNS = ("na_sales", "eu_sales", "jp_sales", "other_sales", "global_sales")

# Feed file header. The historical export uses the same header without the last column.
CSV_HEADER = (
    "Rank",
    "Name",
    "Platform",
    "Year",
    "Genre",
    "Publisher",
    "NA_Sales",
    "EU_Sales",
    "JP_Sales",
    "Other_Sales",
    "Global_Sales",
    "Transaction_Time",
)


def _build_fields(**column_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in column_types.items()]


def _build_listing_fields(year_type: DataType) -> list[StructField]:
    return _build_fields(
        game_rank=LongType(),
        game_name=StringType(),
        platform=StringType(),
        release_year=year_type,
        genre=StringType(),
        publisher=StringType(),
        **dict.fromkeys(SALES_COLUMNS, DoubleType()),
    )


# One game on one platform, with its sales in millions.
LISTING_SCHEMA = StructType(_build_listing_fields(IntegerType()))

# A snapshot of a listing. transaction_time is the producer's raw string and may be malformed.
SALE_RECORD_SCHEMA = StructType(
    LISTING_SCHEMA.fields + _build_fields(transaction_time=StringType())
)

# A scored record, as stored in the predictions table.
PREDICTION_SCHEMA = StructType(
    _build_fields(
        game_name=StringType(),
        platform=StringType(),
        genre=StringType(),
        real_sales=DoubleType(),
        ai_prediction=DoubleType(),
        transaction_time=StringType(),
    )
)

# One of the latest predictions, with its position and the table's row count and latest timestamp.
LIVE_VIEW_SCHEMA = StructType(
    _build_fields(pos=IntegerType())
    + PREDICTION_SCHEMA.fields
    + _build_fields(total_rows=LongType(), newest_time=StringType())
)

# Schemas of the Parquet tables in the data directory.
INPUT_TABLE_SCHEMAS = {
    "game_history": StructType(_build_listing_fields(StringType())),
    "history_csv": StructType(
        _build_fields(line_no=LongType(), line_text=StringType())
    ),
    "sale_feed": StructType(
        _build_fields(
            file_id=LongType(), line_no=IntegerType(), arrived_at=TimestampNTZType()
        )
        + SALE_RECORD_SCHEMA.fields
    ),
    "feed_files": StructType(
        _build_fields(
            file_id=LongType(),
            file_name=StringType(),
            arrived_at=TimestampNTZType(),
            file_text=StringType(),
        )
    ),
    "prediction_log": PREDICTION_SCHEMA,
    "scored_feed": StructType(
        _build_fields(
            file_id=LongType(), line_no=IntegerType(), scored_at=TimestampNTZType()
        )
        + PREDICTION_SCHEMA.fields
    ),
}
