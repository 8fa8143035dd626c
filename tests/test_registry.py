"""Schema registry lookups and the layout check that guards encoding and decoding."""

import json

import pytest

from eventsieve.sources import registry, tables


def user_schema(**changes):
    fields = [{"name": n, "type": "string"} for n in (
        "id", "first_name", "last_name", "gender", "email", "username", "country", "post_code", "phone", "picture_url")]
    fields += [{"name": n, "type": {"type": "long", "logicalType": "timestamp-millis"}}
               for n in ("registered_date", "created_at")]
    schema = {"type": "record", "name": "UserCreated", "fields": fields}
    schema.update(changes)
    return json.dumps(schema)


def test_latest_version_of_the_value_subject(spark, small):
    reg = tables.read_registry(spark, small)
    rows = registry.latest_schema(reg).collect()
    assert [(r["schema_id"], r["version"]) for r in rows] == [(3, 2)]
    assert registry.resolve_value_schema(reg) == 3
    assert registry.latest_schema(reg, "Users_created-value").count() == 0
    with pytest.raises(LookupError):
        registry.resolve_value_schema(reg, "no-such-subject")


def test_layout_check(spark):
    registry.check_user_schema(user_schema())
    bad = [
        '"string"',
        "not json",
        user_schema(type="enum"),
        user_schema(fields=[{"name": "id", "type": "string"}]),
        user_schema(fields=json.loads(user_schema())["fields"][::-1]),
    ]
    nullable = json.loads(user_schema())
    nullable["fields"][4]["type"] = ["null", "string"]
    bad.append(json.dumps(nullable))
    micros = json.loads(user_schema())
    micros["fields"][11]["type"]["logicalType"] = "timestamp-micros"
    bad.append(json.dumps(micros))
    for text in bad:
        with pytest.raises(registry.UnsupportedSchemaError):
            registry.check_user_schema(text)
