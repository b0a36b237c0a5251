"""Explicit schemas of the input tables, so no job infers types from data."""

from pyspark.sql import types as T

PARCELS = T.StructType(
    [
        T.StructField("parcel_id", T.LongType()),
        T.StructField("consignment", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("depot_code", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("salt", T.IntegerType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("description", T.StringType()),
    ]
)

CONTAINERS = T.StructType(
    [
        T.StructField("container_id", T.LongType()),
        T.StructField("depot_code", T.StringType()),
        T.StructField("capacity", T.LongType()),
        T.StructField("container_type", T.StringType()),
        T.StructField("in_service", T.BooleanType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

DEPOTS = T.StructType(
    [
        T.StructField("depot_code", T.StringType()),
        T.StructField("depot_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("crate_capacity", T.LongType()),
        T.StructField("opened_at", T.TimestampType()),
    ]
)

WEIGHT_BATCHES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("weights", T.ArrayType(T.IntegerType())),
        T.StructField("bin_capacity", T.IntegerType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

LOADINGS = T.StructType(
    [
        T.StructField("loading_id", T.LongType()),
        T.StructField("container_id", T.LongType()),
        T.StructField("parcel_id", T.LongType()),
        T.StructField("slot", T.IntegerType()),
        T.StructField("scanned_weight", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PART = T.StructType(
    [
        T.StructField("p_partkey", T.LongType()),
        T.StructField("p_name", T.StringType()),
        T.StructField("p_brand", T.StringType()),
        T.StructField("p_type", T.StringType()),
        T.StructField("p_size", T.IntegerType()),
        T.StructField("p_retailprice", T.DoubleType()),
    ]
)

LINEITEM = T.StructType(
    [
        T.StructField("l_orderkey", T.LongType()),
        T.StructField("l_partkey", T.LongType()),
        T.StructField("l_suppkey", T.LongType()),
        T.StructField("l_linenumber", T.IntegerType()),
        T.StructField("l_quantity", T.DoubleType()),
        T.StructField("l_extendedprice", T.DoubleType()),
        T.StructField("l_discount", T.DoubleType()),
        T.StructField("l_tax", T.DoubleType()),
        T.StructField("l_returnflag", T.StringType()),
        T.StructField("l_linestatus", T.StringType()),
        T.StructField("l_shipdate", T.TimestampType()),
    ]
)

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

SCHEMAS = {
    "parcels": PARCELS,
    "containers": CONTAINERS,
    "depots": DEPOTS,
    "weight_batches": WEIGHT_BATCHES,
    "loadings": LOADINGS,
    "part": PART,
    "lineitem": LINEITEM,
    "documents": DOCUMENTS,
}
