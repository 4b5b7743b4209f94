"""Strict parsing of JSON documents."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_document(text: Column, schema: str) -> Column:
    """Parse `text` as JSON, returning null unless the entire input is a single value matching `schema`.

    By itself, `from_json` returns partial results for truncated documents, ignores content after the first value
    and accepts a single object as an array. To reject these, the text is wrapped in an envelope that must parse to
    exactly one document and the two expected keys. The last key is a random sentinel, so the input cannot spoof it.
    """
    sentinel_key = uuid.uuid4().hex
    envelope = F.from_json(
        F.concat(
            F.lit('{"envelope": {"documents": ['),
            text,
            F.lit(f'], "{sentinel_key}": []}}}}'),
        ),
        f"envelope map<string, array<{schema}>>",
        _STRICT_JSON_OPTIONS,
    )["envelope"]

    def unwrap(parsed: Column) -> Column:
        has_expected_keys = F.map_keys(parsed) == F.lit(["documents", sentinel_key])
        return F.when(
            has_expected_keys & (F.size(parsed["documents"]) == 1),
            parsed["documents"][0],
        )

    # Bind the envelope to a lambda variable so the text is parsed once rather than on every field access.
    return F.transform(F.array(envelope), unwrap)[0]
