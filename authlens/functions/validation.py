"""Request validation rules as column expressions.

Each rule yields a boolean column; :func:`failed_rules` turns a mapping of rule
name -> "passes" column into the array of names of the rules a row fails, so
accepted rows are ``size(errors) = 0`` and the rest go to quarantine with the
reasons attached.  NULL means the field was absent; an empty string is present.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dotted-quad IPv4: four decimal octets 0-255 without leading zeros.
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4_PATTERN = rf"^({_OCTET}\.){{3}}{_OCTET}\z"

# IPv6: eight hex groups, or six followed by a dotted IPv4 address; one '::'
# may stand for one or more zero groups; an optional '%zone' suffix.  The
# compressed forms are generated from that rule: with '::', at most 7 explicit
# hex groups (at most 5 before an IPv4 tail) split in any way around it.
_H = r"[0-9a-fA-F]{1,4}"
_V4 = rf"({_OCTET}\.){{3}}{_OCTET}"


def _groups(n: int) -> str:
    """n hex groups joined by ':' (empty for none)."""
    return "" if n == 0 else rf"{_H}(:{_H}){{{n - 1}}}"


def _ipv6_pattern() -> str:
    forms = [rf"({_H}:){{7}}{_H}", rf"({_H}:){{6}}{_V4}"]
    forms += [f"{_groups(a)}::{_groups(b)}" for a in range(8) for b in range(8 - a)]
    forms += [f"{_groups(a)}::" + (rf"({_H}:){{{b}}}" if b else "") + _V4
              for a in range(6) for b in range(6 - a)]
    return "^(" + "|".join(forms) + r")(%[0-9A-Za-z._~-]+)?\z"


IPV6_PATTERN = _ipv6_pattern()

PLAIN_DIGITS = r"^[0-9]+\z"
SIGNED_DIGITS = r"^-?[0-9]+\z"
JSON_NULL = r"^\s*null\s*$"
# ISO 8601 date-time with optional fraction and offset, or 'YYYY-MM-DD HH:MM:SS'.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?\z"


def present(column: str) -> Column:
    return F.col(column).isNotNull()


def non_empty(column: str) -> Column:
    """Present and not the empty string (blank text passes)."""
    return F.col(column).isNotNull() & (F.length(F.col(column)) > 0)


def is_ip(column: str) -> Column:
    """Valid IPv4 or IPv6 address exactly as written (no trimming)."""
    c = F.col(column)
    return c.rlike(IPV4_PATTERN) | c.rlike(IPV6_PATTERN)


def is_json_null(column: str) -> Column:
    return F.col(column).rlike(JSON_NULL)


# Parser options for strict JSON: no single quotes, comments, unquoted names,
# raw control characters in strings, NaN / Infinity or leading zeros.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowUnquotedControlChars": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}


def is_json_object(column: str) -> Column:
    """Text that is exactly one strict JSON object (surrounding whitespace allowed).

    The parser stops after the first complete value, so trailing text is
    caught separately: the text must start with '{' and end with '}', and the
    text wrapped in brackets must parse as an array of exactly one element, and
    as the value of another object's only field.
    """
    c = F.col(column)
    as_object = F.from_json(c, "map<string,string>", STRICT_JSON)
    as_array = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<map<string,string>>",
                           STRICT_JSON)
    as_value = F.from_json(F.concat(F.lit('{"v":'), c, F.lit("}")), "map<string,string>", STRICT_JSON)
    return (c.rlike(r"^\s*\{[\s\S]*\}\s*$") & as_object.isNotNull() & as_value.isNotNull()
            & (F.coalesce(F.size(as_array), F.lit(-1)) == 1))


def optional(column: str, rule: Column) -> Column:
    """Rule that holds when the field is absent."""
    return F.col(column).isNull() | F.coalesce(rule, F.lit(False))


def optional_json_object(column: str) -> Column:
    """Absent, JSON null, or a JSON object."""
    return F.col(column).isNull() | is_json_null(column) | F.coalesce(
        is_json_object(column), F.lit(False))


def failed_rules(rules: dict[str, Column]) -> Column:
    """Array of the names of the rules that do not hold (NULL counts as failing).

    Built with ``array_except`` against a one-NULL array rather than a lambda
    filter, so the expression stays inside whole-stage code generation.
    """
    names = F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name))
                      for name, ok in rules.items()])
    return F.array_except(names, F.array(F.lit(None).cast("string")))


def stored_json(column: str) -> Column:
    """Metadata as stored: the posted JSON text, NULL for absent or JSON null."""
    return F.when(is_json_null(column), F.lit(None).cast("string")).otherwise(
        F.nullif(F.col(column), F.lit("")))


def parse_instant(column: str) -> Column:
    """Instant of ISO-8601 text (offset optional, none meaning UTC) or
    'YYYY-MM-DD HH:MM:SS' (UTC); NULL when the text is unreadable."""
    c = F.col(column)
    has_zone = c.rlike(r"(Z|[+-]\d{2}:?\d{2})\z")
    text = F.when(has_zone, c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(ISO_DATETIME), text.try_cast("timestamp"))
