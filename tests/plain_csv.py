"""Character-by-character readings of the feed's CSV dialect, to check the expressions against."""

from __future__ import annotations

from skumend.sources.csv_feed import BLANK, FIELD_COUNT, NULL_SKU, UNTERMINATED_QUOTE


def record_problem(text: str | None, expected_fields: int = 3, key_field: int = 1) -> str | None:
    """Why one raw CSV record must be rejected, or None when it is valid.

    Tokenises the record as the feed dialect does: a field that starts with
    a quote runs to the matching unescaped quote (characters after it up to
    the next comma still belong to the field); any other field runs to the
    next comma and takes quotes literally.  The key field is NULL when it is
    unquoted and empty.
    """
    if text is None or text == "":
        return BLANK
    fields = 0
    key_null = False
    i, n = 0, len(text)
    while True:
        # At the start of a field.
        if i < n and text[i] == '"':
            i += 1
            while True:
                if i >= n:
                    return UNTERMINATED_QUOTE
                if text[i] == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        i += 2
                        continue
                    i += 1
                    break
                i += 1
            empty_unquoted = False
        else:
            empty_unquoted = i >= n or text[i] == ","
        while i < n and text[i] != ",":
            i += 1
        if fields == key_field and empty_unquoted:
            key_null = True
        fields += 1
        if i >= n:
            break
        i += 1  # the comma
    if fields != expected_fields:
        return FIELD_COUNT
    if key_null:
        return NULL_SKU
    return None


def split_records(text: str) -> list[str]:
    """Split a CSV file's text into records, at line feeds outside quoted fields.

    A quote opens a quoted field only at the start of a field; inside it,
    ``""`` is one quote and the next lone quote closes it.  The line feed
    that ends the last record does not start another one.  An unterminated
    quote runs to the end of the file, making one (bad) record.
    """
    records: list[str] = []
    start = 0
    i, n = 0, len(text)
    field_start = True
    in_quotes = False
    while i < n:
        ch = text[i]
        if in_quotes:
            if ch == '"':
                if i + 1 < n and text[i + 1] == '"':
                    i += 2
                    continue
                in_quotes = False
        elif ch == '"' and field_start:
            in_quotes = True
            field_start = False
        elif ch == ",":
            field_start = True
        elif ch == "\n":
            records.append(text[start:i])
            start = i + 1
            field_start = True
        else:
            field_start = False
        i += 1
    if start < n:
        records.append(text[start:])
    return records
