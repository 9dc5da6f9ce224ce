"""De-identified names and timestamps. All functions are deterministic, so reruns produce the same values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    conv,
    extract,
    floor,
    format_string,
    hour,
    lit,
    lpad,
    make_dt_interval,
    minute,
    regexp_extract_all,
    regexp_replace,
    reverse,
    second,
    sha2,
    shiftrightunsigned,
    translate,
    when,
    xxhash64,
)

# Base-24 alphabet for batch codes. Excludes vowels and easily confused characters.
BATCH_ALPHABET = "BCDFGHJKMPQRTVWXY2346789"
BATCH_DIGITS = 7


def batch_code(sha256: Column) -> Column:
    """Return ``B-`` followed by the seven lowest base-24 digits of a hex SHA-256, least significant first."""
    base = len(BATCH_ALPHABET)
    # Only the remainder is needed, so reduce the 256-bit number 16 bits at a time.
    remainder = aggregate(
        regexp_extract_all(sha256, lit(".{4}"), 0),
        lit(0).cast("bigint"),
        lambda acc, word: (acc * 0x10000 + conv(word, 16, 10).cast("bigint"))
        % base**BATCH_DIGITS,
    )
    digits = reverse(lpad(conv(remainder.cast("string"), 10, base), BATCH_DIGITS, "0"))
    return concat(
        lit("B-"), translate(digits, "0123456789ABCDEFGHIJKLMN", BATCH_ALPHABET)
    )


def derived_uuid(*parts: Column | str) -> Column:
    """Hash ``parts`` into a deterministic, opaque identifier formatted as a version 4 UUID."""
    digest = sha2(concat_ws(":", *parts), 256)
    return regexp_replace(
        digest, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-4$3-a$4-$5"
    )


def format_local_time(utc_time: Column, offset_minutes: Column) -> Column:
    """Format local time as the service expects, with both a Z and an offset: ``2022-05-09T07:04:05.060Z-03:30``.

    The string is built from individual fields because ``date_format`` would apply the session time zone.
    """
    local_time = utc_time + make_dt_interval(mins=offset_minutes)
    millis = floor(extract(lit("second"), local_time) * 1000) % 1000
    return format_string(
        "%sT%02d:%02d:%02d.%03dZ%s%02d:%02d",
        local_time.cast("date").cast("string"),
        hour(local_time),
        minute(local_time),
        second(local_time),
        millis.cast("int"),
        when(offset_minutes < 0, "-").otherwise("+"),
        floor(F.abs(offset_minutes) / 60),
        F.abs(offset_minutes) % 60,
    )


def path_id(*uris: Column | str) -> Column:
    """Return a stable, non-negative surrogate key for files that are read from a folder and have no id."""
    return shiftrightunsigned(xxhash64(*uris), 1)
