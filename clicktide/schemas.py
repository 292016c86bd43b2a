"""Declared schemas of the topics and tables. All times are epoch milliseconds."""

MESSAGE = "seq bigint, shard int, arrival_ms bigint, value string"
REJECTED_MESSAGE = f"{MESSAGE}, error string"
CLICK = (
    "seq bigint, shard int, arrival_ms bigint, ad_id int, dev_id string, time_ms bigint"
)
VIEW = "seq bigint, shard int, arrival_ms bigint, user_id bigint, page string, time_ms bigint"
STUDENT = "id int, name string, password string, age int"

TABLES = {
    "click_messages": MESSAGE,
    "view_messages": MESSAGE,
    "student_messages": MESSAGE,
    "ad_clicks": CLICK,
    "page_views": VIEW,
    "students": STUDENT,
}

CLICK_FIELDS = ("ad_id", "dev_id", "time_ms")
VIEW_FIELDS = ("user_id", "page", "time_ms")
STUDENT_FIELDS = ("id", "name", "password", "age")

# DataFrames are unordered, so all logic that depends on arrival order sorts by these columns.
ARRIVAL_ORDER = ("arrival_ms", "seq")
