"""Pulling JSON objects out of free text returned by a language model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An opening code fence: three backticks, an optional language word, a line break.
FENCE_OPEN = r"```[A-Za-z0-9_+-]*[ \t]*\r?\n"
_FENCED = r"(?s)" + FENCE_OPEN + r"(.*?)```"
_BRACED = r"(?s)(\{.*\})"


def json_candidate(raw: Column) -> Column:
    """Text that should hold the JSON object of a model answer, or null.

    Inside the first fenced block when the answer has one, else from the first
    '{' to the last '}'.
    """
    fenced = F.regexp_extract(raw, _FENCED, 1)
    has_fence = F.regexp_extract(raw, r"(?s)(" + FENCE_OPEN + ")", 1) != F.lit("")
    braced = F.regexp_extract(raw, _BRACED, 1)
    return (F.when(raw.isNull(), F.lit(None).cast("string"))
            .when(has_fence, F.when(F.regexp_like(raw, F.lit(_FENCED)), fenced))
            .when(braced != F.lit(""), braced))


# Plain JSON: Spark's reader would also take single quotes and NaN.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value other than null.

    The reader stops behind the first value.  In a list, further text is an error unless
    it closes the list, and in an object unless it closes the object; only a single
    value passes both."""
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT)
    alone = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string", STRICT)
    return F.coalesce((F.size(listed) == 1) & alone["v"].isNotNull(), F.lit(False))


def json_object_payload(raw: Column) -> Column:
    """The trimmed candidate text when it parses as one JSON object, else null."""
    candidate = F.regexp_replace(json_candidate(raw), r"^\s+|\s+$", "")
    return F.when(candidate.startswith("{") & is_json(candidate), candidate)


def json_table(text: Column) -> Column:
    """A table written as JSON, as columns (names) and rows (a list of cells each, as
    text), or null when ``text`` is no table.

    A table is a list whose first element is an object, an object with ``columns`` and a
    list ``data``, or one with ``schema.fields`` and a list ``rows``; the first form that
    fits counts.  In a list of objects the first one names the columns.  Cells that are
    null or missing are null, and so is a row that is no row."""
    cells = lambda rows: F.transform(rows, lambda row: F.from_json(row, "array<string>", STRICT))
    objects = F.from_json(text, "array<string>", STRICT)
    names = F.json_object_keys(F.get(objects, 0))
    records = F.transform(F.transform(objects, lambda o: F.from_json(o, "map<string,string>", STRICT)),
                          lambda record: F.transform(names, lambda name: record[name]))
    parts = F.from_json(text, "columns string, data array<string>, schema struct<fields:string>, rows array<string>", STRICT)
    listed = F.from_json(text, "columns array<string>, schema struct<fields:array<struct<name:string>>>", STRICT)
    table = lambda columns, rows: F.struct(F.coalesce(columns, F.array().cast("array<string>")).alias("columns"), rows.alias("rows"))
    return F.when(is_json(text), F.when(F.regexp_like(text, F.lit(r"^\s*\[\s*\{")), table(names, records))
                  .when(parts["columns"].isNotNull() & parts["data"].isNotNull(), table(listed["columns"], cells(parts["data"])))
                  .when(parts["schema"]["fields"].isNotNull() & parts["rows"].isNotNull(),
                        table(F.transform(listed["schema"]["fields"], lambda f: f["name"]), cells(parts["rows"]))))


def json_field(payload: Column, path: str) -> Column:
    """Scalar text at a JSON path (``$.a.b``), null when missing."""
    return F.get_json_object(payload, path)


def json_text_or_empty(payload: Column, path: str) -> Column:
    return F.coalesce(json_field(payload, path), F.lit(""))


def lenient_list(payload: Column, field: str) -> Column:
    """List of texts in a field of a JSON object.

    A JSON array gives its elements as text, a non-empty string a one-element
    list, also where it looks like an array, and null, missing or '' an empty list.
    """
    text = json_field(payload, f"$.{field}")
    as_array = F.from_json(payload, f"`{field}` array<string>")[field]
    return F.coalesce(as_array, F.when(text != "", F.array(text)), F.array().cast("array<string>"))
