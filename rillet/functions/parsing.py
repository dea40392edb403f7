"""Parsers for delimited lines, access-log lines and identifiers, as column expressions.

Every parser here is lenient: input that does not parse gives null fields and
a ``valid`` flag of false, so a job can quarantine it instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions.time import signed_integer

# A UUID written as text: five hyphen-separated groups of 8, 4, 4, 4 and 12
# hexadecimal digits, either case.
UUID_PATTERN = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\z"

# The common web access-log layout: client IPv4 address (octets 0-255), two dashes, the time
# in brackets as dd/Mon/yyyy:HH:mm:ss +hhmm, the quoted request (method, target,
# protocol), the status as three digits and the bytes sent, then anything.
IPV4_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
ACCESS_LOG_PATTERN = (
    rf"^({IPV4_OCTET}\.{IPV4_OCTET}\.{IPV4_OCTET}\.{IPV4_OCTET}) - - "
    r"\[(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "
    r'"([^ "]+) ([^ "]+) ([^ "]+)" (\d{3}) (\d+)'
)
ACCESS_LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Status and bytes after the closing quote of the request, wherever the line
# otherwise deviates from the full layout.
STATUS_BYTES_PATTERN = r'^[^"]*"[^"]*" (\d{3}) (\d+)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_id_count(line: Column | str) -> Column:
    """Parse ``"<id>,<count>"`` into ``struct<valid, sensor_id, count>``.

    The line is cut at commas; it parses when there are at least two fields and
    the second, stripped of U+0020 spaces at both ends, is a signed 32-bit
    base-10 integer.  The id is the first field exactly as written; later fields
    are ignored.
    """
    parts = F.split(_col(line), ",", -1)
    has_two = F.size(parts) >= 2
    count = F.when(has_two, signed_integer(F.trim(F.get(parts, 1)), "int"))
    valid = count.isNotNull()
    return F.struct(
        valid.alias("valid"),
        F.when(valid, F.get(parts, 0)).alias("sensor_id"),
        count.alias("count"),
    )


def is_uuid_text(s: Column | str) -> Column:
    c = _col(s)
    return F.coalesce(c.rlike(UUID_PATTERN), F.lit(False))


def parse_access_log(body: Column | str) -> Column:
    """Parse an access-log line into typed fields with a ``valid`` flag.

    One regular-expression match checks the whole layout; since no field of a
    matching line holds a space, the fields are then cut out by position.
    """
    b = _col(body)
    matched = F.coalesce(b.rlike(ACCESS_LOG_PATTERN), F.lit(False))
    parts = F.split(b, " ", 11)   # ip, -, -, [day:time, zone], "method, target, proto", status, bytes, rest
    ip = F.get(parts, 0)
    stamp = F.concat_ws(" ", F.substring(F.get(parts, 3), 2, 20), F.regexp_replace(F.get(parts, 4), r"\]$", ""))
    method = F.substring(F.get(parts, 5), 2, 1 << 20)
    target = F.get(parts, 6)
    status = F.get(parts, 8).try_cast("int")
    size = F.regexp_extract(F.get(parts, 9), r"^\d+", 0).try_cast("long")   # anything may follow the digits
    request_time = F.try_to_timestamp(stamp, F.lit(ACCESS_LOG_TIME_FORMAT))
    valid = matched & request_time.isNotNull() & status.isNotNull() & size.isNotNull()
    return F.struct(
        valid.alias("valid"),
        F.when(valid, ip).alias("client_ip"),
        F.when(valid, request_time).alias("request_time"),
        F.when(valid, method).alias("method"),
        F.when(valid, F.substring_index(target, "?", 1)).alias("path"),
        F.when(valid, status).alias("status"),
        F.when(valid, size).alias("bytes"),
    )


def status_and_bytes(body: Column | str) -> Column:
    """``struct<status int, bytes long>`` from after the request's closing quote, or nulls."""
    b = _col(body)
    found = F.coalesce(b.rlike(STATUS_BYTES_PATTERN), F.lit(False))
    status = F.when(found, F.regexp_extract(b, STATUS_BYTES_PATTERN, 1).try_cast("int"))
    size = F.when(found, F.regexp_extract(b, STATUS_BYTES_PATTERN, 2).try_cast("long"))
    ok = status.isNotNull() & size.isNotNull()
    return F.struct(F.when(ok, status).alias("status"), F.when(ok, size).alias("bytes"))
