"""The legal-entity preset: schema, date formats, lookups, rules and target names.

Everything here is data.  The operators take these values as arguments, so a
different record type only needs another preset.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 business fields of a legacy extract, in file order.
FIELDS = (
    "EntityID",
    "EntityName",
    "EntityType",
    "RegistrationNumber",
    "IncorporationDate",
    "Country",
    "CountryCode",
    "State",
    "StateCode",
    "Status",
    "Industry",
    "ContactEmail",
    "LastUpdate",
)

# Provenance columns carried beside the business fields.
SOURCE_FILE = "source_file"
SOURCE_LINE = "source_line"
RECEIVED_AT = "received_at"

ID = "EntityID"
NAME = "EntityName"
TYPE = "EntityType"
REGISTRATION = "RegistrationNumber"
DATE_FIELDS = ("IncorporationDate", "LastUpdate")

# Accepted date formats, tried in order.  Month-first is the shipped priority.
INCORPORATION_FORMATS_MONTH_FIRST = (
    "yyyy-M-d",
    "M/d/yy",
    "M/d/yyyy",
    "d/M/yy",
    "d/M/yyyy",
    "M-d-yy",
    "M-d-yyyy",
    "d-MMM-yy",
    "d-MMM-yyyy",
)
INCORPORATION_FORMATS_DAY_FIRST = (
    "yyyy-M-d",
    "d/M/yy",
    "M/d/yy",
    "d/M/yyyy",
    "M/d/yyyy",
    "M-d-yy",
    "M-d-yyyy",
    "d-MMM-yy",
    "d-MMM-yyyy",
)
LAST_UPDATE_FORMATS = ("M/d/yy", "M/d/yyyy", "yyyy-M-d")
CENTURY_START = 1950
OUTPUT_DATE_FORMAT = "yyyy-MM-dd"

# Lookup steps, in cleaning order: (lookup field in value_map, source column, target column).
LOOKUP_STEPS = (
    ("country", "Country", "CountryCode"),
    ("state", "State", "StateCode"),
    ("status", "Status", "Status"),
    ("industry", "Industry", "Industry"),
)

# Contact email shape, applied to the lower-cased value.
EMAIL_PATTERN = r"^[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}\z"

# Fields counted by the completeness score (all but EntityID, Country and State).
SCORE_FIELDS = (
    "EntityName",
    "EntityType",
    "RegistrationNumber",
    "IncorporationDate",
    "CountryCode",
    "StateCode",
    "Status",
    "Industry",
    "ContactEmail",
    "LastUpdate",
)

# Duplicate-group key tiers: the first present key decides the group.
KEY_TIERS = (("registration", "RegistrationNumber"), ("name", "EntityName"))

# Validation settings.
REQUIRED_FIELDS = ("EntityName", "EntityType")
ALLOWED_TYPES = ("Company", "Partnership", "Trust", "Nonprofit")
ALLOWED_STATUSES = ("Active", "Inactive", "Pending")
# Character limits of the registry columns.
MAX_LENGTHS = (
    ("EntityName", 150),
    ("EntityType", 30),
    ("RegistrationNumber", 50),
    ("CountryCode", 3),
    ("StateCode", 50),
    ("Status", 30),
    ("Industry", 100),
    ("ContactEmail", 100),
)
# Only the name limit rejects a row by default; the rest are reported.
BLOCKING_LENGTH_FIELDS = ("EntityName",)

# Rejection labels, in report order.
REASON_REQUIRED = "Missing required fields"
REASON_TYPE = "Invalid entity type"
REASON_STATUS = "Invalid status value"
REASON_LENGTH = "Field length exceeded"
REASON_COUNTRY_STATE = "Country-State inconsistency"

# Source field to registry column.
TARGET_COLUMNS = (
    ("EntityName", "entity_name"),
    ("EntityType", "entity_type"),
    ("RegistrationNumber", "registration_number"),
    ("IncorporationDate", "incorporation_date"),
    ("CountryCode", "country_code"),
    ("StateCode", "state_code"),
    ("Status", "status"),
    ("Industry", "industry"),
    ("ContactEmail", "contact_email"),
    ("LastUpdate", "last_update"),
)
TARGET_NAMES = tuple(dst for _, dst in TARGET_COLUMNS)
TARGET_NOT_NULL = ("entity_name",)
TARGET_LENGTHS = tuple((dict(TARGET_COLUMNS)[src], n) for src, n in MAX_LENGTHS)

# Quarantine output: the 13 fields without Country and State, then the reasons.
QUARANTINE_FIELDS = tuple(f for f in FIELDS if f not in ("Country", "State"))

# Columns of the raw profile, compared before and after.
PROFILE_COLUMNS = (
    "EntityName",
    "IncorporationDate",
    "CountryCode",
    "StateCode",
    "Status",
    "Industry",
    "ContactEmail",
)


def extract_schema() -> T.StructType:
    """The explicit all-text schema of the 13 fields; types are never inferred."""
    return T.StructType([T.StructField(f, T.StringType(), True) for f in FIELDS])
