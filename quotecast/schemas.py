"""Schemas shared by sources, sinks and operators."""

from pyspark.sql import types as T

# The JSON envelope carried by every message of the quote topic.  All three
# fields are text on the wire; a JSON number in ``amount`` is read as its text.
ENVELOPE = T.StructType(
    [
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField("amount", T.StringType()),
                    T.StructField("base", T.StringType()),
                    T.StructField("currency", T.StringType()),
                ]
            ),
        )
    ]
)

# A raw topic record as Spark's Kafka source yields it, or as it is replayed
# from a Parquet archive of the topic.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

# The stored tick table: one row per quote, keyed by ``id``.
TICK = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("amount", T.FloatType()),
        T.StructField("base_currency", T.StringType()),
        T.StructField("target_currency", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

TICK_COLUMNS = [f.name for f in TICK.fields]

# The saved sequence model: a min-max scaler and a one-layer LSTM with a dense
# output, gate blocks in the order input, forget, candidate, output.
SAVED_MODEL = T.StructType(
    [
        T.StructField("base_currency", T.StringType()),
        T.StructField("data_min", T.DoubleType()),
        T.StructField("data_max", T.DoubleType()),
        T.StructField("seq_length", T.IntegerType()),
        T.StructField("units", T.IntegerType()),
        T.StructField("kernel", T.ArrayType(T.DoubleType())),
        T.StructField("recurrent_kernel", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("bias", T.ArrayType(T.DoubleType())),
        T.StructField("dense_kernel", T.ArrayType(T.DoubleType())),
        T.StructField("dense_bias", T.DoubleType()),
    ]
)
