"""Message keys: local-time digits followed by the zero-padded location id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wxhouse.functions.timefns import format_clock

# Ids of 100,000 and above would give keys of 20 digits, beyond a 64-bit integer.
MAX_LOCATION_ID = 99999


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def message_key(local_clock, location_id) -> Column:
    """'yyyyMMddHHmmss' of the local clock, then the id padded to at least 3 digits.

    A null input gives a null key; an id above ``MAX_LOCATION_ID`` raises an error.
    """
    return message_key_from_text(format_clock(_col(local_clock)), location_id)


def message_key_from_text(local_text, location_id, any_id: bool = False) -> Column:
    """The key from the local time as text: '-', ' ' and ':' removed, 14 characters kept,
    then the id padded to at least 3 digits. With ``any_id`` a large id gives a longer key, not an error."""
    text = _col(local_text)
    return _key(F.substring(F.translate(text, "- :", ""), 1, 14), text, location_id, any_id)


def _key(digits: Column, local_time: Column, location_id, any_id: bool = False) -> Column:
    loc = _col(location_id)
    checked = loc if any_id else F.when(
        loc > F.lit(MAX_LOCATION_ID),
        F.raise_error(F.concat(F.lit("location_id too large for a message key: "), loc.cast("string"))),
    ).otherwise(loc)
    padded = F.when(
        (checked >= 0) & (checked < 100), F.lpad(checked.cast("string"), 3, "0")
    ).otherwise(F.format_string("%03d", checked.cast("long")))
    key = F.concat(digits, padded)
    return F.when(local_time.isNotNull() & loc.isNotNull(), key)


def key_number(key_text) -> Column:
    """A key's digits as a 64-bit integer; null when null, not all digits or out of range."""
    k = _col(key_text)
    return F.when(k.rlike(r"^[0-9]+\z"), k.try_cast("long"))
