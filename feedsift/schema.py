"""Column names and schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The four free-text questions of the survey, in export order.
COMMENT_COLUMNS = (
    "comment_why_you_came",
    "comment_where_for_help",
    "comment_other_where_for_help",
    "comment_further_comments",
)

# Short names used for the per-comment feature columns.
COMMENT_SHORT = {
    "comment_why_you_came": "why",
    "comment_where_for_help": "where",
    "comment_other_where_for_help": "other",
    "comment_further_comments": "further",
}

# The export as the survey tool writes it: every answer is text.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("UserID", T.StringType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("Started", T.StringType()),
        T.StructField("Ended", T.StringType()),
        T.StructField("Status", T.StringType()),
        T.StructField("Link", T.StringType()),
        T.StructField("cat_reason", T.StringType()),
        T.StructField("cat_device", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in COMMENT_COLUMNS]
)
RAW_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields)

# Columns without which no export can be cleaned.
REQUIRED_RAW_COLUMNS = ("UserID", "file_id", "Started", "Ended", "Link") + COMMENT_COLUMNS

# The cleaned, page-enriched response table.
CLEANED_COLUMNS = (
    "respondent_id",
    "file_id",
    "start_date",
    "end_date",
    "status",
    "full_url",
    "page",
    "section",
    "org",
    "cat_reason",
    "cat_device",
) + COMMENT_COLUMNS

# The cleaned table before any URL work.
RESPONSE_COLUMNS = tuple(c for c in CLEANED_COLUMNS if c not in ("page", "section", "org"))

# Projection used for the URL export and the merge back onto raw lines.
URL_COLUMNS = ("respondent_id", "start_date", "end_date", "full_url", "page", "section", "org")

# The six classes staff assign by hand.
CODE_CLASSES = ("ok", "none", "complaint", "finding-general", "finding-specific", "other")

# Categorical columns that become index features.
CATEGORY_COLUMNS = {"section": "section_ix", "org": "org_ix", "cat_reason": "reason_ix", "cat_device": "device_ix"}

# Numeric features in the order the model sees them.
FEATURE_COLUMNS = tuple(
    f"{COMMENT_SHORT[c]}_{kind}" for c in COMMENT_COLUMNS for kind in ("len", "upper", "punct")
) + ("start_hour", "start_weekday", "duration_s") + tuple(CATEGORY_COLUMNS.values())
