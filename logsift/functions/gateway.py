"""Gateway (Envoy) access-line analytics as column expressions.

A gateway value starts with a quoted request line (``"GET /p HTTP/1.1" 200
...``), with ``"- - -"`` for raw TCP traffic, or with a level word for the
proxy's own messages.  Fields are pulled out with ``regexp_extract`` (first
match wins); a field with no match is NULL.  No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.text import WILDCARD

TCP = "tcp"
INTERNAL = "internal"
HTTP = "http"

# Patterns of the access-line format (Java syntax, Unicode-aware classes).
TCP_PREFIX = r'(?U)^"-\s+-\s+-"'
INTERNAL_PREFIX = r"(?iU)^(warning|error|info|debug|trace)\s"
REQUEST = r'(?U)"([A-Z]+)\s+(/\S*?)\s+(HTTP/\d(?:\.\d)?)"'
STATUS = r'(?U)HTTP/\d(?:\.\d)?"\s+(\d{3})'
TRACE_ID = r'"([a-f0-9]{8}-[a-f0-9]{4}-[a-f0-9]{4}-[a-f0-9]{4}-[a-f0-9]{12})"'
SERVICE = r'(?U)"(\w[\w.-]*):\d{2,5}"'
TCP_TARGET = r'(?U)"(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}):(\d{2,5})"\s+outbound\|(\d+)'
# After the request: status, flags, two details, a quoted reason, bytes in and out, then milliseconds.
DURATION = r'(?U)"[A-Z]+\s+/\S*?\s+HTTP/\d(?:\.\d)?"(?:\s+\S+){4}\s+"[^"]*"(?:\s+\S+){2}\s+([0-9]{1,15})(?!\S)'
# A path segment that names an entity rather than a route: upper case, digits, `_`, `-`.
ID_SEGMENT = r"^[A-Z0-9_\-]+\z"

ARROW = " → "

FIELD_NAMES = ("method", "path", "protocol", "status", "trace_id", "service", "tcp_target")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _extract(value: Column, pattern: str, group: int) -> Column:
    return F.nullif(F.regexp_extract(value, pattern, group), F.lit(""))


def gateway_kind(value: Column | str) -> Column:
    """``tcp``, ``internal`` or ``http``, checked in that order."""
    value = _col(value)
    return (
        F.when(value.rlike(TCP_PREFIX), F.lit(TCP))
        .when(value.rlike(INTERNAL_PREFIX), F.lit(INTERNAL))
        .otherwise(F.lit(HTTP))
    )


def gateway_fields(value: Column | str, kind: Column | str) -> dict[str, Column]:
    """The seven gateway fields as columns; HTTP fields only on HTTP lines, the
    TCP target only on TCP lines, nothing on internal lines."""
    value, kind = _col(value), _col(kind)
    is_http = kind == F.lit(HTTP)
    is_tcp = kind == F.lit(TCP)
    tcp_ip = _extract(value, TCP_TARGET, 1)
    tcp_port = _extract(value, TCP_TARGET, 3)
    return {
        "method": F.when(is_http, _extract(value, REQUEST, 1)),
        "path": F.when(is_http, _extract(value, REQUEST, 2)),
        "protocol": F.when(is_http, _extract(value, REQUEST, 3)),
        "status": F.when(is_http, _extract(value, STATUS, 1)),
        "trace_id": F.when(is_http, _extract(value, TRACE_ID, 1)),
        "service": F.when(is_http, _extract(value, SERVICE, 1)),
        "tcp_target": F.when(is_tcp & tcp_ip.isNotNull(), F.concat(tcp_ip, F.lit(":"), tcp_port)),
    }


def parse_gateway(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``kind`` and the gateway fields to every row."""
    df = df.withColumn("kind", gateway_kind(value))
    return df.withColumns(gateway_fields(value, "kind"))


def normalize_path(path: Column | str) -> Column:
    """Call path of a request path.

    Cut at the first ``?``, split on ``/`` and drop empty segments; an ID
    segment becomes ``<*>`` and a dotted name keeps the text after its last
    dot.  Segments are joined with ``/`` and no leading slash; when no
    segment remains the cut path itself is kept (``/`` stays ``/``).
    """
    cut = F.substring_index(_col(path), "?", 1)
    segments = F.filter(F.split(cut, "/"), lambda s: s != F.lit(""))
    normalised = F.transform(
        segments,
        lambda s: F.when(s.rlike(ID_SEGMENT), F.lit(WILDCARD))
        .when(s.contains("."), F.substring_index(s, ".", -1))
        .otherwise(s),
    )
    return F.when(F.size(segments) > 0, F.array_join(normalised, "/")).otherwise(cut)


def call_pattern(
    kind: Column | str,
    method: Column | str,
    norm_path: Column | str,
    status: Column | str,
    tcp_target: Column | str,
    with_status: bool = True,
) -> Column:
    """One label per gateway line.

    ``TCP → port:N`` / ``TCP`` for TCP lines, ``envoy internal`` for the
    proxy's own messages, ``METHOD path → status`` for HTTP lines
    (``with_status=False`` drops the status).  An unparseable line gives
    ``? `` followed by its status if one was found.
    """
    kind, method, norm_path, status, tcp_target = map(_col, (kind, method, norm_path, status, tcp_target))
    tcp_label = F.when(
        tcp_target.isNotNull(), F.concat(F.lit("TCP" + ARROW + "port:"), F.substring_index(tcp_target, ":", -1))
    ).otherwise(F.lit("TCP"))
    suffix = F.when(status.isNotNull(), F.concat(F.lit(ARROW), status)).otherwise(F.lit("")) if with_status else F.lit("")
    http_label = F.concat(F.coalesce(method, F.lit("?")), F.lit(" "), F.coalesce(norm_path, F.lit("")), suffix)
    return (
        F.when(kind == F.lit(TCP), tcp_label)
        .when(kind == F.lit(INTERNAL), F.lit("envoy internal"))
        .otherwise(http_label)
    )


def label_gateway(df: DataFrame, value: str = "value", with_status: bool = True) -> DataFrame:
    """Parse gateway fields and add ``norm_path`` and the call ``pattern``."""
    df = parse_gateway(df, value)
    df = df.withColumn("norm_path", normalize_path("path"))
    return df.withColumn(
        "pattern", call_pattern("kind", "method", "norm_path", "status", "tcp_target", with_status=with_status)
    )
