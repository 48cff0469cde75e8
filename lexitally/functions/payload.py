"""Typed fields out of raw JSON article payloads.

The feed delivers each article as JSON text. The payload is parsed once into
a VARIANT (``try_parse_json``), which keeps the JSON type of every value, and
each field is then extracted with an explicit type check: a field declared as
text must hold a JSON string, and ``label`` must be a JSON integer. A plain
``from_json`` would silently turn ``"label": "3"`` into 3 and a numeric title
into the text ``"5"``, which is not what the feed promises.

Invalid JSON, empty or NULL payloads and JSON values that are not objects are
reported by :func:`is_json_object` so callers can quarantine them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexitally.functions.columns import ColumnOrName, to_col
from lexitally.functions.timefns import parse_iso_timestamp

# The declared payload schema: output column, JSON key and kind of value.
PAYLOAD_FIELDS = (
    ("label", "label", "integer"),
    ("title", "title", "string"),
    ("description", "description", "string"),
    ("source", "source", "string"),
    ("split", "split", "string"),
    ("published_at", "published", "timestamp"),
)

# Variant type names of JSON integers.
_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_payload(payload: ColumnOrName) -> Column:
    """Payload text as a VARIANT; NULL when it is not valid JSON.

    The parser stops after the first value and ignores what follows. The
    payload is therefore parsed as the first element of a list: other text
    after it breaks the list or moves the closing element from its place. That
    element is the payload's own hash, which no payload can contain.
    """
    end = F.sha2(to_col(payload), 256)
    listed = F.try_parse_json(F.concat(F.lit("["), to_col(payload), F.lit(', "'), end, F.lit('"]')))
    whole = F.try_variant_get(listed, "$[1]", "string") == end
    return F.when(whole & F.variant_get(listed, "$[2]", "variant").isNull(), F.variant_get(listed, "$[0]", "variant"))


def is_json_object(variant: ColumnOrName) -> Column:
    """True when the parsed payload is a JSON object; never NULL."""
    kind = F.schema_of_variant(to_col(variant))
    return F.coalesce(kind.startswith("OBJECT<"), F.lit(False))


def _kind(variant: Column, key: str) -> Column:
    return F.schema_of_variant(F.variant_get(variant, f"$.{key}", "variant"))


def string_field(variant: ColumnOrName, key: str) -> Column:
    """The key's value when it is a JSON string, else NULL."""
    v = to_col(variant)
    return F.when(_kind(v, key) == "STRING", F.variant_get(v, f"$.{key}", "string"))


def integer_field(variant: ColumnOrName, key: str) -> Column:
    """The key's value when it is a JSON integer that fits an int, else NULL."""
    v = to_col(variant)
    return F.when(
        _kind(v, key).isin(*_INTEGER_KINDS), F.try_variant_get(v, f"$.{key}", "int")
    )


def timestamp_field(variant: ColumnOrName, key: str) -> Column:
    """The key's ISO-8601 text as a UTC timestamp, NULL if absent or invalid."""
    return parse_iso_timestamp(string_field(variant, key))


def payload_columns(variant: ColumnOrName) -> list[Column]:
    """All declared payload fields, typed and named, for a ``select``."""
    v = to_col(variant)
    extract = {"integer": integer_field, "string": string_field, "timestamp": timestamp_field}
    return [extract[kind](v, key).alias(name) for name, key, kind in PAYLOAD_FIELDS]
