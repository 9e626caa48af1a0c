"""Column names and schemas shared by every job."""

from pyspark.sql import types as T

# The key of a retargeting target: one shopper in one category.
KEY = ["user_id", "category_id"]
# The key of the stored search table: one search per shopper, category and second.
SEARCH_KEY = ["user_id", "category_id", "event_time"]

# The six fields of an activity log line, in line order.
LINE_FIELDS = ["event_time", "username", "user_id", "product_id", "category_id", "action"]

ACTIVITY_LINE_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("username", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("action", T.StringType()),
    ]
)

# Time format of log lines and messages (shopper's clock, whole seconds, UTC).
LINE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Time format of the older log files, with English month abbreviations.
LEGACY_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"

# Exact action spellings; any other value is neither a search nor a purchase.
SEARCH = "search"
BUY = "buy"

STORED_COLUMNS = ["user_id", "category_id", "event_time", "product_id", "username"]
