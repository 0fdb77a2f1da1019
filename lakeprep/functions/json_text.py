"""Column expressions for parsing JSON text."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    forall,
    from_json,
    get,
    lit,
    map_contains_key,
    size,
    when,
)

# The key is random so that input cannot inject JSON that closes the envelope or opens another.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"
_ENVELOPE_SCHEMA = f"{_SENTINEL_KEY} array<array<map<string,string>>>, corrupt string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_document(body: Column) -> Column:
    """Parse ``body`` for :func:`extract_object_array`.

    ``from_json`` accepts a single object as an array and ignores trailing text. Wrapping the body
    in an envelope with a trailing sentinel element turns both cases into errors. Parsing is
    expensive, so store the result in a column.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), body, lit(f',[{{"{_SENTINEL_KEY}":""}}]]}}')
    )
    return from_json(wrapped, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)


def extract_object_array(document: Column) -> Column:
    """Return the elements of a well-formed JSON array of objects, or null for any other document.

    Each object is a ``map<string,string>``. JSON nulls become null; nested values stay JSON strings.
    """
    objects = get(document[_SENTINEL_KEY], 0)
    sentinel = get(document[_SENTINEL_KEY], 1)
    is_well_formed = (
        map_contains_key(get(sentinel, 0), _SENTINEL_KEY)
        & document["corrupt"].isNull()
        & (size(document[_SENTINEL_KEY]) == 2)
        & forall(objects, lambda item: item.isNotNull())
    )
    return when(is_well_formed, objects)
