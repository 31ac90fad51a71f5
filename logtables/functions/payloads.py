"""JSON checks on message payloads.

``from_json`` is permissive: a field of the wrong JSON type becomes null (numbers) or its JSON text
(strings), and the record survives.  These expressions make that visible.  It also writes such text anew
(``12.50`` as ``12.5``); where the text as written is wanted, it is cut from the payload.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from logtables.schemas import WIRE

# Only standard JSON counts as a payload.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Integer wire fields and the SQL type their value must fit.
_INTEGER_FIELDS = {"status": "int", "latencyMs": "bigint"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_object(text: Column | str, schema: DataType | str) -> Column:
    """A text that is one standard JSON object and nothing else, under ``schema``; null for any other text.

    ``from_json`` stops reading where the first value ends.  Here the text is read as the first element of an
    array, and the empty object put behind it shows that the first one ended where the text does.
    """
    kind = schema if isinstance(schema, str) else schema.simpleString()
    array = F.concat(F.lit("["), _col(text), F.lit(",{}]"))
    parsed = F.from_json(array, f"array<{kind}>", STRICT_JSON)
    return F.transform(F.array(parsed), lambda parts: F.when(F.size(parts) == 2, parts[0]))[0]


def json_fields_as_text(text: Column | str) -> Column:
    """The top-level fields of a JSON object as a map of key to JSON text (strings unquoted).

    Null when the text is not a JSON object: null, empty, invalid, an array or a scalar.
    """
    return json_object(text, "map<string,string>")


def may_have_type_errors(text: Column | str) -> Column:
    """False for most texts in which :func:`wire_type_errors` finds nothing, at the cost of one quick look."""
    return _col(text).rlike(_MAYBE_WRONG)


def is_json_object(text: Column | str) -> Column:
    """True when the text is one JSON object."""
    return json_fields_as_text(text).isNotNull()


_INSIDE = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
MAX_NESTING = 128


def _member_pattern() -> str:
    """A regular expression for one member of the outermost object after another: its key and its value as written.

    Values nest at most ``MAX_NESTING`` deep.  No part of it gives back what it took, so a text is read once.
    """
    nested = r"[\[{][\]}]"
    for _ in range(MAX_NESTING):
        nested = rf'[\[{{][^"\[\]{{}}]*+(?:(?:"{_INSIDE}"|{nested})[^"\[\]{{}}]*+)*+[\]}}]'
    value = rf'"{_INSIDE}"|{nested}|[^\s",\[\]{{}}:]++'
    return rf'(?s)(?:\A\s*+\{{|\G\s*+,)\s*+"({_INSIDE})"\s*+:\s*+({value})'


_MEMBER = _member_pattern()
_TEXT_FIELDS = [name for name in WIRE.fieldNames() if name not in _INTEGER_FIELDS]
#: Finds every text whose text fields may hold something else than a string or null.
_MAYBE_NO_STRING = rf'"(?:{"|".join(_TEXT_FIELDS)})"\s*+:\s*+[^"n]'
#: The same for fields of any type; up to nine digits fit every integer field.
_MAYBE_WRONG = rf'{_MAYBE_NO_STRING}|"(?:{"|".join(_INTEGER_FIELDS)})"\s*+:\s*+(?!-?[0-9]{{1,9}}[\s,}}]|null)'


def json_members(text: Column | str) -> Column:
    """The members of a JSON object as an array of ``struct(key, raw)``, each value's text as written.

    Of a repeated key the last counts, as in ``from_json``.  The text has to be a JSON object.
    """
    keys, values = (F.regexp_extract_all(_col(text), F.lit(_MEMBER), F.lit(k)) for k in (1, 2))
    pairs = F.zip_with(keys, values, lambda key, raw: F.struct(key.alias("key"), raw.alias("raw")))

    def last_ones(pairs: Column) -> Column:
        return F.filter(pairs, lambda m, k: k == F.size(pairs) - F.array_position(F.reverse(pairs["key"]), m["key"]))

    return F.transform(F.array(pairs), last_ones)[0]  # bound once, not once a use


def _is_no_string(member: Column) -> Column:
    return ~member["raw"].startswith('"') & (member["raw"] != "null")


def texts_as_written(text: Column | str) -> Column:
    """The wire's text fields that hold a number, boolean, array or object: a map from name to JSON text as written.

    Null if there are none, which a quick look at the text mostly tells.  The text has to be a JSON object.
    """
    odd = F.filter(json_members(text), lambda m: m["key"].isin(_TEXT_FIELDS) & _is_no_string(m))
    return F.when(_col(text).rlike(_MAYBE_NO_STRING), F.map_from_entries(odd))


def wire_type_errors(text: Column | str) -> Column:
    """An array of ``struct(key, raw)``: each wire field present with a non-null value of the wrong
    JSON type, and that value's JSON text as written (a string keeps its quotes).

    ``status`` needs an integer literal within 32 bits, ``latencyMs`` one within 64 bits, and the
    other fields a JSON string.  Keys match case-sensitively and as written; missing keys and nulls are no error.
    """

    def is_wrong(member: Column) -> Column:
        key, raw = member["key"], member["raw"]
        wrong = key.isin(_TEXT_FIELDS) & _is_no_string(member)
        for field, kind in _INTEGER_FIELDS.items():
            fits = raw.rlike(r"\A-?[0-9]+\z") & raw.try_cast(kind).isNotNull()
            wrong = wrong | ((key == field) & (raw != "null") & ~fits)
        return wrong

    return F.filter(json_members(text), is_wrong)
