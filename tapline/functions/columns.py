"""Column expressions. All are built-in Spark functions, so they stay inside
whole-stage code generation; none of them touches the data on its own."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapline.config import FAIL_CODE

# Nine consecutive ASCII digits. Java's [0-9] matches no other Unicode digit.
BATCH_NUMBER_PATTERN = "[0-9]{9}"

# ASCII punctuation except the backslash.
BRAND_PUNCTUATION = r"""[!"#$%&'()*+,\-./:;<=>?@\[\]^_`{|}~]"""

# A token: two or more Unicode letters, Unicode numbers or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def batch_number(name: Column) -> Column:
    """Leftmost run of nine ASCII digits in a sample name (a longer run gives
    its first nine), null when there is none."""
    found = F.regexp_extract(name, BATCH_NUMBER_PATTERN, 0)
    return F.when(found != "", found)


def batch_id(site: Column, number: Column) -> Column:
    """Site followed by the batch number, no separator; null if either is null.

    ``concat`` (not ``concat_ws``) so a missing number never invents a key.
    """
    return F.concat(site, number)


def nan_to_null(value: Column) -> Column:
    """NaN is a missing value here: it would poison averages and compare true."""
    return F.when(~F.isnan(value), value)


def normalize_brand(flavor: Column) -> Column:
    """Remove ASCII punctuation (backslash excepted) and lower-case over full
    Unicode. White space is kept as typed."""
    return F.lower(F.regexp_replace(flavor, BRAND_PUNCTUATION, ""))


def recode_vote(code: Column) -> Column:
    """Raw vote code -> 0 for a fail, 1 for anything else (null included)."""
    return F.when(code == FAIL_CODE, F.lit(0)).otherwise(F.lit(1))


def tokens(text: Column) -> Column:
    """Lower-cased tokens of a free-text column, in text order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def portable_hash(seed: int | str, key: Column) -> Column:
    """Non-negative 60-bit hash of ``seed:key``.

    The first 15 hex digits of MD5: the same value in any engine with md5, so
    samples are reproducible independently of partitioning and row order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def utc_date(at: Column) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86_400).cast("int"))
