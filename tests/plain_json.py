"""Plain-Python reading of raw signup responses, used as an independent check."""

from __future__ import annotations

import datetime as dt
import json

UTC = dt.timezone.utc


def plain_record(body):
    """The record a plain Python reader takes from a body, or None."""
    if body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("results"), list) or not doc["results"]:
        return None
    first = doc["results"][0]
    if not isinstance(first, dict):
        return None

    def get(*path):
        node = first
        for step in path:
            if not isinstance(node, dict):
                return None
            node = node.get(step)
        return node

    postcode = get("location", "postcode")
    date = get("registered", "date")
    try:
        instant = dt.datetime.fromisoformat(date).astimezone(UTC) if isinstance(date, str) else None
    except ValueError:
        instant = None
    values = [get("name", "first"), get("name", "last"), get("gender"), get("email"), get("login", "username"),
              get("location", "country"), None if postcode is None else str(postcode), get("phone"),
              get("picture", "medium"), instant]
    return tuple(values)
