"""The five quality rules in plain Python, used as an independent check."""

from __future__ import annotations

import re

# Java's \s is ASCII; its $ also matches before one final line terminator.
_NOT_SPACE = r"[^@ \t\n\x0b\f\r]+"
EMAIL = re.compile(_NOT_SPACE + "@" + _NOT_SPACE + r"\." + _NOT_SPACE + "(?:\r\n|[\n\r\x85\u2028\u2029])?")


def email_ok(email):
    return email is not None and EMAIL.fullmatch(email) is not None


def errors(rec, as_of):
    """Failed labels in rule order for a 12-field record."""
    out = []
    if not rec[0]:
        out.append("missing_id")
    if not email_ok(rec[4]):
        out.append("invalid_email")
    if not rec[5]:
        out.append("missing_username")
    if not rec[6]:
        out.append("missing_country")
    if rec[10] is not None and rec[10] > as_of:
        out.append("registered_date_in_future")
    return out
