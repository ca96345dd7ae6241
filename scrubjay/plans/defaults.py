"""Default parameters of the shop cleaning jobs.

These are the values the shop's exports need; every job takes them as
parameters, so other exports can pass their own.
"""

from __future__ import annotations

# Product names starting with this prefix are the misspelt monitor ...
MISSPELT_PREFIX = "27inches"
# ... and are replaced by this canonical name.
CANONICAL_MONITOR = "27in UHD gaming display"

# Email provider typos and their corrections, applied in this order.
EMAIL_TYPOS = [("mialor", "mailor"), ("postbx.", "postbox.")]
# Known email providers: a missing '@' is inserted before these.
EMAIL_PROVIDERS = ["mailor.example", "postbox.example", "inboxly.example", "webpost.example"]
# Substrings that mark a mistyped email in the audit.
EMAIL_TYPO_NEEDLES = [" ", "mialor.", "postbx.", ".exmaple"]

# Membership flag variants mapped to Yes and No (case-sensitive).
FLAG_YES = ["Y", "True"]
FLAG_NO = ["N", "FALSE"]

# Region recoding: alias and placeholder values, and the value for blanks.
REGION_MAPPING = {"X.x": "APAC", "North America": "NA"}
REGION_BLANK = "EMEA"
# The standard region names.
STANDARD_REGIONS = ["EMEA", "APAC", "LATAM", "NA"]
# Pseudo-countries that orders use but the region lookup lacks.
EXTRA_REGIONS = [("AP", "APAC"), ("EU", "EMEA")]

# Value for blank categories.
UNKNOWN = "unknown"

# Whole-value patterns of well-formed names and phone numbers.
NAME_PATTERN = "[A-Z][a-z]+(?: [A-Z][a-z]+)*"
PHONE_PATTERN = r"\+?[0-9]+"
ISO_DATE_SHAPE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Placeholder birth date used by the export for unknown dates.
BIRTH_PLACEHOLDER = "1900-01-01"

PHONE_MIN_LEN = 8
MAX_AGE_YEARS = 120
PRICE_SCALE = 2
