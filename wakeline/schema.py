"""Column names and types of the raw records and of the two lake tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 17 columns of a daily CSV file, mapped to their legacy header names.
LEGACY_HEADERS = {
    "mmsi": "MMSI",
    "base_date_time": "BaseDateTime",
    "latitude": "LAT",
    "longitude": "LON",
    "sog": "SOG",
    "cog": "COG",
    "heading": "Heading",
    "vessel_name": "VesselName",
    "imo": "IMO",
    "call_sign": "CallSign",
    "vessel_type": "VesselType",
    "status": "Status",
    "length": "Length",
    "width": "Width",
    "draft": "Draft",
    "cargo": "Cargo",
    "transceiver": "TransceiverClass",
}
RECORD_COLUMNS = tuple(LEGACY_HEADERS)
MEASURE_COLUMNS = (
    "latitude",
    "longitude",
    "sog",
    "cog",
    "heading",
    "length",
    "width",
    "draft",
)
CODE_COLUMNS = ("vessel_type", "status", "cargo")

# Sentinel values that an AIS transceiver sends when it has no reading.
NOT_AVAILABLE_SENTINELS = {
    "latitude": 91.0,
    "longitude": 181.0,
    "sog": 102.3,
    "cog": 360.0,
    "heading": 511.0,
}


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_REPORTS = _table(
    source_file=StringType(), **dict.fromkeys(RECORD_COLUMNS, StringType())
)

BROADCASTS = _table(
    mmsi=IntegerType(),
    date=DateType(),
    base_date_time=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    sog=DoubleType(),
    cog=DoubleType(),
    heading=DoubleType(),
    vessel_name=StringType(),
    imo=StringType(),
    call_sign=StringType(),
    vessel_type=IntegerType(),
    status=IntegerType(),
    length=DoubleType(),
    width=DoubleType(),
    draft=DoubleType(),
    cargo=IntegerType(),
    transceiver=StringType(),
    timestamp=TimestampType(),
    geometry=BinaryType(),
    h3_res15=LongType(),
)
SPATIAL_COLUMNS = ("geometry", "h3_res15")
TYPED_COLUMNS = tuple(name for name in BROADCASTS.names if name not in SPATIAL_COLUMNS)

# Sort order of broadcasts within a vessel-day; position breaks timestamp ties.
REPORT_ORDER = ("timestamp", "latitude", "longitude")

INDEX = _table(
    mmsi=IntegerType(),
    date=DateType(),
    vessel_names=ArrayType(StringType()),
    imos=ArrayType(StringType()),
    call_signs=ArrayType(StringType()),
    vessel_types=ArrayType(IntegerType()),
    cargos=ArrayType(IntegerType()),
    lengths=ArrayType(DoubleType()),
    widths=ArrayType(DoubleType()),
    drafts=ArrayType(DoubleType()),
    transceiver_classes=ArrayType(StringType()),
    message_count=LongType(),
    first_timestamp=TimestampType(),
    last_timestamp=TimestampType(),
    duration_s=DoubleType(),
    centroid_lat=DoubleType(),
    centroid_lon=DoubleType(),
    min_lat=DoubleType(),
    max_lat=DoubleType(),
    min_lon=DoubleType(),
    max_lon=DoubleType(),
    distance_m=DoubleType(),
    h3_cell_count=LongType(),
    sog_min=DoubleType(),
    sog_max=DoubleType(),
    sog_mean=DoubleType(),
    max_inter_msg_speed_ms=DoubleType(),
    status_codes=ArrayType(IntegerType()),
)
