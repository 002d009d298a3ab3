"""Table specifications: column lists, keys, serving widths and topics.

One spec per entity replaces per-table copies of the same stream code. The
names and widths below must match the source and serving schemas exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Source table of job postings (search_by_jobid), in source-table order.
POSTING_SOURCE_COLUMNS = [
    "job_id", "benefits", "bid", "campaign_budget", "campaign_id", "city_name", "company_logo",
    "company_name", "description", "feed_id", "lat", "lon", "major_category", "minor_category",
    "pay_currentcy", "pay_from", "pay_option", "pay_to", "pay_type", "postal_code", "requirements",
    "state", "status", "title", "work_schedule", "updated_at",
]
POSTING_TEXT_COLUMNS = POSTING_SOURCE_COLUMNS[:-1]

# Columns of the postings export file (search.csv), in file-header order.
POSTING_FILE_COLUMNS = [
    "job_id", "title", "company_name", "company_logo", "city_name", "state", "postal_code", "lat",
    "lon", "major_category", "minor_category", "pay_from", "pay_to", "pay_type", "pay_currentcy",
    "pay_option", "work_schedule", "status", "description", "requirements", "benefits", "bid",
    "campaign_budget", "campaign_id", "feed_id",
]

# Serving table of postings and the widest value each string column accepts.
POSTING_SERVING_COLUMNS = [
    "job_id", "company_name", "title", "city_name", "state", "major_category", "minor_category",
    "pay_from", "pay_to", "pay_type", "work_schedule",
]
POSTING_WIDTHS = {
    "job_id": 50, "company_name": 255, "title": 255, "city_name": 255, "state": 255,
    "major_category": 255, "minor_category": 255, "pay_type": 50, "work_schedule": 50,
}
POSTING_FLOAT_COLUMNS = ["pay_from", "pay_to"]

# The 29 fields of a tracking export line, create_time to vp, in file order.
TRACKING_FIELDS = [
    "create_time", "bid", "bn", "campaign_id", "cd", "custom_track", "de", "dl", "dt", "ed", "ev",
    "group_id", "id", "job_id", "md", "publisher_id", "rl", "sr", "ts", "tz", "ua", "uid",
    "utm_campaign", "utm_content", "utm_medium", "utm_source", "utm_term", "v", "vp",
]
TRACKING_SOURCE_COLUMNS = ["uuid", *TRACKING_FIELDS, "updated_at"]

# Serving table of tracking events; every string column holds at most 50 characters.
TRACKING_SERVING_COLUMNS = [
    "uuid", "create_time", "job_id", "custom_track", "bid", "campaign_id", "group_id",
    "publisher_id", "ev", "ts",
]
TRACKING_WIDTHS = {name: 50 for name in TRACKING_SERVING_COLUMNS}

# Missing-value tokens of the postings export; these and the empty string mean NULL.
MISSING_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

TOPIC_PREFIX = "cdc"
SOURCE_SCHEMA = "public"
POSTINGS_FILE = "search.csv"
TRACKING_FILE = "tracking_clean.csv"


@dataclass(frozen=True)
class EntitySpec:
    """Everything the capture, decode and serve steps need about one entity."""

    table: str
    key: str
    source_columns: list[str]
    serving_columns: list[str]
    widths: dict[str, int]
    float_columns: list[str] = field(default_factory=list)
    # Timestamp columns, carried in change events as epoch microseconds.
    time_columns: list[str] = field(default_factory=list)

    @property
    def topic(self) -> str:
        return topic_name(self.table)


def topic_name(table: str, prefix: str = TOPIC_PREFIX, schema: str = SOURCE_SCHEMA) -> str:
    """Topic of a captured table: ``<prefix>.<schema>.<table>``."""
    return f"{prefix}.{schema}.{table}"


POSTINGS = EntitySpec(
    table="search_by_jobid",
    key="job_id",
    source_columns=POSTING_SOURCE_COLUMNS,
    serving_columns=POSTING_SERVING_COLUMNS,
    widths=POSTING_WIDTHS,
    float_columns=POSTING_FLOAT_COLUMNS,
    time_columns=["updated_at"],
)

TRACKING = EntitySpec(
    table="tracking_events",
    key="uuid",
    source_columns=TRACKING_SOURCE_COLUMNS,
    serving_columns=TRACKING_SERVING_COLUMNS,
    widths=TRACKING_WIDTHS,
)

ENTITIES = {spec.table: spec for spec in (POSTINGS, TRACKING)}
