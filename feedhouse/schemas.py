"""Schema definitions for all inputs and output tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()
VECTOR = ArrayType(FloatType())
WORKBOOK = ArrayType(ArrayType(ArrayType(STRING)))


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def drop_fields(base_schema: StructType, *names: str) -> StructType:
    """Return ``base_schema`` without the named fields."""
    return StructType([field for field in base_schema if field.name not in names])


# Warehouse measure types: counts are longs and rates are doubles.
DAILY_MEASURES = {
    "bookmarks": LONG,
    "clicks": LONG,
    "comments": LONG,
    "engagement_rate": DOUBLE,
    "engagements": LONG,
    "followers_gained": LONG,
    "followers_total": LONG,
    "impressions": LONG,
    "reactions": LONG,
    "shares": LONG,
    "unfollows": LONG,
}
POST_MEASURES = {
    "impressions": LONG,
    "views": LONG,
    "clicks": LONG,
    "click_through_rate": DOUBLE,
    "reactions": LONG,
    "comments": LONG,
    "shares": LONG,
    "followers_gained": LONG,
    "engagement_rate": DOUBLE,
    "engagements": LONG,
    "bookmarks": LONG,
    "profile_visits": LONG,
    "detail_expands": LONG,
    "url_clicks": LONG,
    "hashtag_clicks": LONG,
    "permalink_clicks": LONG,
}
POST_CONTENT = {"post_text": STRING, "post_url": STRING, "posted_at": TIMESTAMP}
LABEL_KINDS = ("format", "content_pillar", "strategy_pillar")
LABEL_IDS = {f"{kind}_id": LONG for kind in LABEL_KINDS}
MAP_COORDINATES = {"umap_x": DOUBLE, "umap_y": DOUBLE}

# Fact tables.
METRICS = schema(
    row_hash=STRING,
    account_id=LONG,
    metric_date=TIMESTAMP,
    **DAILY_MEASURES,
    updated_at=TIMESTAMP,
)
POSTS = schema(
    row_hash=STRING,
    account_id=LONG,
    **POST_CONTENT,
    **LABEL_IDS,
    **POST_MEASURES,
    **MAP_COORDINATES,
    updated_at=TIMESTAMP,
)
BASE_POSTS = drop_fields(POSTS, *LABEL_IDS, *MAP_COORDINATES)
TERMS = schema(
    row_hash=STRING,
    account_id=LONG,
    term=STRING,
    engagement_score=DOUBLE,
    updated_at=TIMESTAMP,
)

# Lookup tables.
BRANDS = schema(brand_id=LONG, brand_name=STRING)
ACCOUNTS = schema(account_id=LONG, brand_id=LONG, channel=STRING)
SHARED_LABELS = schema(label_id=LONG, label_name=STRING)
STRATEGY_PILLARS = schema(label_id=LONG, brand_id=LONG, label_name=STRING)
TRAFFIC_SOURCES = schema(
    source_id=LONG,
    utm_source=STRING,
    utm_medium=STRING,
    utm_campaign=STRING,
    brand_id=LONG,
)
WEBSITES = schema(
    website_id=LONG, site_url=STRING, page_name=STRING, property_id=LONG, brand_id=LONG
)

# Operational metadata tables.
ISSUE = schema(
    run_date=DATE,
    stage=STRING,
    code=STRING,
    brand_id=LONG,
    channel=STRING,
    account_id=LONG,
    detail=STRING,
)
ISSUES = schema(ISSUE, issue_id=STRING)
QUARANTINED_ROW = schema(source=STRING, reason=STRING, record=STRING, copies=LONG)
QUARANTINE = schema(QUARANTINED_ROW, record_id=STRING)
# ``uploads`` is a checksum of the file names and timestamps in the run's most recent load.
RUNS = schema(
    run_date=DATE,
    stamp=TIMESTAMP,
    uploads=LONG,
    loaded=BOOLEAN,
    issue_count=LONG,
    status=STRING,
)
RUN_REPORT = schema(run_date=DATE, stage=STRING, code=STRING, issue_count=LONG)
ROUTE = schema(
    run_date=DATE,
    file_name=STRING,
    brand_id=LONG,
    channel=STRING,
    file_kind=STRING,
    account_id=LONG,
    chosen=BOOLEAN,
)
MANIFEST = schema(ROUTE, route_id=STRING)
FILE_LEDGER = schema(
    run_date=DATE,
    file_name=STRING,
    modified_at=TIMESTAMP,
    channel=STRING,
    file_kind=STRING,
    brand_count=INT,
    text_bytes=LONG,
    sheet_rows=LONG,
)

# Inputs.
EXPORT_FILES = schema(
    file_name=STRING,
    run_date=DATE,
    modified_at=TIMESTAMP,
    csv_text=STRING,
    sheets=WORKBOOK,
)
API_RESPONSES = schema(
    response_id=LONG,
    run_date=DATE,
    endpoint=STRING,
    object_id=STRING,
    page_url=STRING,
    attempt=INT,
    http_status=INT,
    body=STRING,
)
MODEL_OUTPUTS = {"embedding": VECTOR, "label_reply": STRING}
POST_FEED = schema(
    post_id=LONG,
    account_id=LONG,
    updated_at=TIMESTAMP,
    **POST_CONTENT,
    **dict.fromkeys(POST_MEASURES, DOUBLE),
    **MODEL_OUTPUTS,
)
LEGACY_CODES = {"chan": STRING, "acc": STRING}
INPUT_TABLES = {
    "brands": schema(BRANDS, file_keyword=STRING, legacy_code=STRING),
    "social_accounts": schema(ACCOUNTS, api_user_id=STRING, api_token=STRING),
    "label_options": schema(
        label_id=LONG, label_kind=STRING, brand_id=LONG, label_name=STRING
    ),
    "stop_words": schema(word=STRING, word_list=STRING),
    "export_files": EXPORT_FILES,
    "api_responses": API_RESPONSES,
    "post_feed": POST_FEED,
    "stored_metrics": METRICS,
    "stored_posts": POSTS,
    "stored_terms": TERMS,
    "traffic_sources": TRAFFIC_SOURCES,
    "websites": WEBSITES,
    "legacy_metrics": schema(
        **LEGACY_CODES, metric_date=TIMESTAMP, **dict.fromkeys(DAILY_MEASURES, DOUBLE)
    ),
    "legacy_posts": schema(
        **LEGACY_CODES,
        **POST_CONTENT,
        **dict.fromkeys(POST_MEASURES, DOUBLE),
        **MAP_COORDINATES,
        **MODEL_OUTPUTS,
    ),
    "legacy_terms": schema(**LEGACY_CODES, term=STRING, engagement_score=DOUBLE),
}
