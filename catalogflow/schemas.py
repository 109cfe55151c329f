"""Schemas of the frames passed between operators."""

from pyspark.sql import types as T

PATH = T.ArrayType(T.StringType())

ENTRIES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("path", PATH),
    T.StructField("ord", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("version", T.LongType()),
])

TARGET_ENTRIES = T.StructType([
    T.StructField("lang", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("path", PATH),
    T.StructField("ord", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("value", T.StringType()),
])

BODY_CHECK = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("repeated_name", T.BooleanType()),
    T.StructField("leaves", T.LongType()),
])

REPLY_VALUES = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("members", T.LongType()),
    T.StructField("values", T.ArrayType(T.StructType([
        T.StructField("lang", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]))),
])

REQUEST_ITEM = T.StructType([
    T.StructField("ord", T.LongType()),
    T.StructField("path", PATH),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

REPLIES = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("batch_no", T.LongType()),
    T.StructField("requested_keys", T.ArrayType(T.StringType())),
    T.StructField("langs", T.ArrayType(T.StringType())),
    T.StructField("reply_text", T.StringType()),
    T.StructField("input_tokens", T.LongType()),
    T.StructField("output_tokens", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])
