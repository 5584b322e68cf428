"""Contact and message id expressions.

Vendor feeds write the same contact id in several forms: dashed 8-4-4-4-12
hex, bare 32-digit hex, upper or lower case.  Ids are compared on a key with
dashes removed and letters lower-cased, and stored in one canonical form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX32 = "^[0-9a-f]{32}$"
_HEX36 = "^[0-9a-f]{36}$"
# "\\z" is the very end of a text, while "$" also matches before a last line break.
_ONLY_HEX32 = r"^[0-9a-fA-F]{32}\z"
_ONLY_DASHED = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
#: Packed texts that are no UUID start with this, so none is as short as a UUID's 16 bytes.
_TEXT = " " * 17


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_empty_id(c) -> Column:
    """True for the values the vendor uses for a missing id: NULL, '' and '0'."""
    c = _col(c)
    return c.isNull() | c.isin("", "0")


def id_key(c) -> Column:
    """Join key that ignores case and dashes."""
    return F.lower(F.replace(_col(c), F.lit("-"), F.lit("")))


def _dashed(hex32: Column) -> Column:
    return F.concat_ws("-", F.substring(hex32, 1, 8), F.substring(hex32, 9, 4),
                       F.substring(hex32, 13, 4), F.substring(hex32, 17, 4),
                       F.substring(hex32, 21, 12))


def canonical_contact_id(c) -> Column:
    """Lower-case dashed form for ids that are 32 hex digits; other ids lower-cased."""
    c = _col(c)
    key = id_key(c)
    return F.when(key.rlike(_HEX32), _dashed(key)).otherwise(F.lower(c))


def canonical_id(c) -> Column:
    """Strict canonical text: dashed form for 32 hex digits, bare digits for 36, else NULL."""
    key = id_key(c)
    return (F.when(key.rlike(_HEX32), _dashed(key))
            .when(key.rlike(_HEX36), key))


def id_bytes(c) -> Column:
    """Binary form of an id (16 bytes for a UUID, 18 for a field id), else NULL."""
    key = id_key(c)
    return F.when(key.rlike(_HEX32) | key.rlike(_HEX36), F.unhex(key))


def pack_id(c) -> Column:
    """An id text as bytes, to move many of them: 16 for a lower-case dashed UUID.
    ``unpack_id`` gives back exactly the same text, whatever it is."""
    c = _col(c)
    return (F.when(c.rlike(_ONLY_DASHED), F.unhex(F.replace(c, F.lit("-"), F.lit(""))))
            .otherwise(F.concat(F.lit(_TEXT), c).cast("binary")))


def unpack_id(c) -> Column:
    """The text that ``pack_id`` packed."""
    c = _col(c)
    parts = [F.hex(F.substring(c, start, n)) for start, n in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))]
    return (F.when(F.octet_length(c) == 16, F.lower(F.concat_ws("-", *parts)))
            .otherwise(F.substring(c.cast("string"), len(_TEXT) + 1, 2**31 - 1)))


def packed_id_key(c) -> Column:
    """``id_key`` as bytes: equal for the same ids, and half as long for a UUID."""
    bare = F.replace(_col(c), F.lit("-"), F.lit(""))
    return (F.when(bare.rlike(_ONLY_HEX32), F.unhex(bare))
            .otherwise(F.concat(F.lit(_TEXT), F.lower(bare)).cast("binary")))
