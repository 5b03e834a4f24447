"""Column expressions for log text: typing, usability, masking and tokens.

Every function here returns a ``Column`` built from built-in Spark functions,
so the work stays in the JVM inside whole-stage code generation.  Regular
expressions use Java syntax with the ``(?U)`` flag, which makes ``\\d``,
``\\w``, ``\\s`` and ``\\b`` Unicode-aware: ``é12`` is one word and is not
masked as a number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WILDCARD = "<*>"

ENVOY = "envoy"
SERVICE = "service"

# Name endings that give a log stream its type.
ENVOY_SUFFIX = "envoy_gateway"
SERVICE_SUFFIX = "service_application"

# White space: Unicode white space plus the ASCII separators 0x1C-0x1F,
# which Python's str.split() also treats as white space.
_WS = r"\s\x1c-\x1f"
TOKEN_PATTERN = rf"(?U)[^{_WS}]+"
NON_BLANK_PATTERN = rf"(?U)[^{_WS}]"
EDGE_SPACE_PATTERN = rf"(?U)^[{_WS}]+|[{_WS}]+\z"

# Building blocks of the masking presets.
_UUID_ANY_CASE = r"\b[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\b"
_UUID_LOWER = r"\b[a-f0-9]{8}-[a-f0-9]{4}-[a-f0-9]{4}-[a-f0-9]{4}-[a-f0-9]{12}\b"
_IPV4 = r"\b\d{1,3}(?:\.\d{1,3}){3}\b"
_IPV4_PORT = r"\b\d{1,3}(?:\.\d{1,3}){3}:\d+\b"
_WORD_NUMBER = r"\b\d+\b"
# A colour code: ESC then `[digits;m`, or `[digits;m` holding at least one digit
# (so text such as `[main]` is left alone).
_COLOUR = r"\x1b\[[0-9;]*m|\[[0-9;]*[0-9][0-9;]*m"

COLOUR_PATTERN = "(?U)" + _COLOUR

# Masking presets: ordered (pattern, replacement) pairs.  Each rule runs on
# the previous rule's output and replaces every match.  Replacements use
# Java syntax (`$1` for a group).
MASK_PRESETS: dict[str, list[tuple[str, str]]] = {
    # Gateway access lines: trace ids, addresses with port, IPs, numbers.
    "envoy": [
        (_UUID_ANY_CASE, "<TID>"),
        (_IPV4_PORT, "<ADDR>"),
        (_IPV4, "<IP>"),
        (_WORD_NUMBER, "<NUM>"),
    ],
    # Service application lines: colour codes removed, trace ids, numbers.
    "service": [
        (_COLOUR, ""),
        (_UUID_ANY_CASE, "<TID>"),
        (_WORD_NUMBER, "<NUM>"),
    ],
    # Detailed service masks of the service report.
    "service_detailed": [
        (r"\x1b\[[\d;]*[a-zA-Z]", ""),
        (r"\[\d{2,3}m", "[<TIME>m"),
        (_UUID_LOWER, "<UUID>"),
        (_IPV4, "<IP>"),
        (_WORD_NUMBER, "<NUM>"),
    ],
    # Plain storage-node text: IPs, then every digit run even inside words.
    "generic": [
        (_IPV4, "<IP>"),
        (r"\d+", "<NUM>"),
    ],
}

# The preset each log type is mined with.
TYPE_PRESETS = {ENVOY: "envoy", SERVICE: "service"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def preset_rules(preset: str | Sequence[tuple[str, str]]) -> list[tuple[str, str]]:
    """Resolve a preset name or pass through an explicit rule list."""
    if isinstance(preset, str):
        if preset not in MASK_PRESETS:
            raise ValueError(f"unknown masking preset {preset!r}; known: {sorted(MASK_PRESETS)}")
        return MASK_PRESETS[preset]
    return list(preset)


def mask(col: Column | str, rules: str | Sequence[tuple[str, str]]) -> Column:
    """Apply masking rules in order, each replacing every match.

    ``rules`` is a preset name (``envoy``, ``service``, ``service_detailed``,
    ``generic``) or a list of ``(java_regex, replacement)`` pairs.
    """
    out = _col(col)
    for pattern, replacement in preset_rules(rules):
        out = F.regexp_replace(out, F.lit("(?U)" + pattern), F.lit(replacement))
    return out


def mask_by_type(col: Column | str, type_col: Column | str, presets: dict[str, str] | None = None) -> Column:
    """Mask each row with the preset of its log type; other types give NULL.

    Preset names are checked when the plan is built.
    """
    presets = presets or TYPE_PRESETS
    expr = None
    for log_type, preset in presets.items():
        branch = mask(col, preset)
        cond = _col(type_col) == F.lit(log_type)
        expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
    return expr


def log_type_by_suffix(name: Column | str, default: str | None = None) -> Column:
    """`envoy` or `service` from the ending of a stream name (case-sensitive)."""
    name = _col(name)
    expr = F.when(name.endswith(ENVOY_SUFFIX), F.lit(ENVOY)).when(
        name.endswith(SERVICE_SUFFIX), F.lit(SERVICE)
    )
    return expr.otherwise(F.lit(default)) if default is not None else expr


def log_type_by_substring(name: Column | str) -> Column:
    """Like :func:`log_type_by_suffix`, but the ending may sit anywhere in the name."""
    name = _col(name)
    return F.when(name.contains(ENVOY_SUFFIX), F.lit(ENVOY)).when(name.contains(SERVICE_SUFFIX), F.lit(SERVICE))


def log_type_with_default(name: Column | str) -> Column:
    """`envoy` for gateway names, `service` for everything else, NULL names included."""
    name = _col(name)
    return F.when(name.isNotNull() & name.endswith(ENVOY_SUFFIX), F.lit(ENVOY)).otherwise(F.lit(SERVICE))


def classify(name: Column | str, rule: str = "suffix") -> Column:
    """Log type under one of the three rules: ``suffix``, ``substring`` or ``default``."""
    if rule == "suffix":
        return log_type_by_suffix(name)
    if rule == "substring":
        return log_type_by_substring(name)
    if rule == "default":
        return log_type_with_default(name)
    raise ValueError(f"unknown classification rule {rule!r}")


def is_usable(value: Column | str) -> Column:
    """True when the value is present and holds a non-white-space character."""
    value = _col(value)
    return value.isNotNull() & value.rlike(NON_BLANK_PATTERN)


def strip_value(value: Column | str) -> Column:
    """Remove leading and trailing white space; inner white space is kept."""
    return F.regexp_replace(_col(value), F.lit(EDGE_SPACE_PATTERN), F.lit(""))


def tokenize(col: Column | str) -> Column:
    """Maximal runs of non-white-space characters, never an empty token."""
    return F.regexp_extract_all(_col(col), F.lit(TOKEN_PATTERN), 0)


def token_gaps(col: Column | str) -> Column:
    """The white space before, between and after the tokens: one entry more than there are tokens."""
    return F.split(_col(col), TOKEN_PATTERN, -1)


def without_colours(value: Column | str, log_type: Column | str) -> Column:
    """The text of a record without the colour codes that service records may hold."""
    value = _col(value)
    plain = F.regexp_replace(value, F.lit(COLOUR_PATTERN), F.lit(""))
    return F.when(_col(log_type) == SERVICE, plain).otherwise(value)


def raw_tokens(value: Column | str, log_type: Column | str) -> Column:
    """Unmasked tokens of a record, one for each of its masked ones.

    Masks replace text inside a token only, but for the colour codes of service records,
    which are removed here too.
    """
    return tokenize(without_colours(value, log_type))


def fill_template(template: Column | str, positions: Column | str, params: Column | str) -> Column:
    """The tokens of a template with ``params`` put at ``positions`` (from 1)."""
    values = F.map_from_arrays(_col(positions), _col(params))
    return F.transform(_col(template), lambda token, i: F.coalesce(F.try_element_at(values, i + 1), token))


def join_tokens(tokens: Column | str) -> Column:
    """Tokens joined by single spaces: the canonical line."""
    return F.array_join(_col(tokens), " ")


def split_template(col: Column | str) -> Column:
    """Tokens of a template or line split on white-space runs."""
    return tokenize(col)


def epoch_seconds(col: Column | str) -> Column:
    """Whole epoch seconds from a string of ASCII digits, else NULL.

    NULL too for values beyond what a timestamp of microseconds can hold.
    """
    col = _col(col)
    seconds = F.when(col.rlike(r"^[0-9]+\z"), col.try_cast("bigint"))
    return F.when(seconds <= 9_223_372_036_854, seconds)


def epoch_to_ts(col: Column | str) -> Column:
    """A UTC timestamp from a string of epoch seconds, else NULL."""
    return F.timestamp_seconds(epoch_seconds(col))


def floor_ts(seconds: Column | str, width: int) -> Column:
    """Timestamp of epoch seconds floored to a multiple of ``width`` seconds.

    Works on epoch arithmetic, so buckets do not depend on the session time zone.
    """
    s = _col(seconds)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(width)))


def wildcard_count(tokens: Column | str) -> Column:
    """Number of `<*>` tokens."""
    return F.size(F.filter(_col(tokens), lambda t: t == F.lit(WILDCARD)))
