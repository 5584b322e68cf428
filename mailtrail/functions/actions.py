"""Response codes of the activity and delivery types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type -> (response code, description), as the response file spells them.
ACTION_CODES = {
    "send": ("SE", "Sent"),
    "open": ("OP", "Open"),
    "click": ("CL", "Click"),
    "bounce": ("HB", "Hard Bounce"),
    "unsubscribe": ("OO", "Opt Out"),
    "forwardtoafriend": ("FR", "Forward"),
}


def _lookup(c, pos: int) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    pairs = []
    for key, value in ACTION_CODES.items():
        pairs += [F.lit(key), F.lit(value[pos])]
    return F.try_element_at(F.create_map(*pairs), c)


def action_code(c) -> Column:
    """Two-letter code for an exact lower-case type, NULL for any other value."""
    return _lookup(c, 0)


def action_desc(c) -> Column:
    """Description for an exact lower-case type, NULL for any other value."""
    return _lookup(c, 1)
