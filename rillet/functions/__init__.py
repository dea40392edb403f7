"""Column expressions used by the operators and jobs."""
from rillet.functions.parsing import is_uuid_text, parse_access_log, parse_id_count, status_and_bytes
from rillet.functions.text import (
    TOKEN_PATTERN,
    contains_token,
    last_folder_name,
    parent_folder,
    tokenize_space,
    tokenize_whitespace,
)
from rillet.functions.time import (
    digits_to_long,
    floor_millis,
    floor_time,
    millis_to_time,
    signed_integer,
    utc_clock,
    utc_date_string,
    utc_hhmm,
)

__all__ = [
    "TOKEN_PATTERN", "contains_token", "digits_to_long",
    "floor_millis", "floor_time", "is_uuid_text", "last_folder_name", "millis_to_time",
    "parent_folder", "parse_access_log", "parse_id_count", "signed_integer", "status_and_bytes",
    "tokenize_space", "tokenize_whitespace", "utc_clock", "utc_date_string", "utc_hhmm",
]
