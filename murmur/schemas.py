"""Fixed schemas. Nothing in the package infers a schema from data."""

from pyspark.sql import types as T

# A scored post: the record of the history folder and of the live topic.
POST = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("text", T.StringType(), True),
        T.StructField("sentiment", T.DoubleType(), True),
    ]
)

# A raw status as landed from the collector.
STATUS = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("created_at", T.TimestampType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("text", T.StringType(), True),
        T.StructField("retweeted", T.BooleanType(), True),
        T.StructField(
            "extended_tweet",
            T.StructType([T.StructField("full_text", T.StringType(), True)]),
            True,
        ),
        T.StructField("lang", T.StringType(), True),
    ]
)

# One record of a message topic, as a Kafka source returns it.
MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestamp_type", T.IntegerType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

# One physical line of a JSON-lines history file.
POST_LINE = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

LEXICON = T.StructType(
    [T.StructField("token", T.StringType(), True), T.StructField("valence", T.DoubleType(), True)]
)

MODIFIERS = T.StructType(
    [T.StructField("token", T.StringType(), True), T.StructField("kind", T.StringType(), True)]
)

TRACKED_PHRASES = T.StructType(
    [
        T.StructField("phrase_id", T.LongType(), True),
        T.StructField("phrase", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
    ]
)
