"""Column expressions used by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen; no
Python runs per row.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from shortfall.session import REPORT_ZONE

# A line is critical when more units than this are missing.
CRITICAL_THRESHOLD = 5


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- shortage --------------------------------------------------------------


def missing_units(quantity: str | Column = "quantity",
                  collected: str | Column = "collected_quantity") -> Column:
    """``max(0, quantity - collected)`` as a long, so the difference cannot overflow."""
    return F.greatest(F.lit(0).cast("long"), _c(quantity).cast("long") - _c(collected).cast("long"))


def is_critical(missing: str | Column = "missing_quantity",
                threshold: int = CRITICAL_THRESHOLD) -> Column:
    return _c(missing) > F.lit(threshold)


def line_severity(missing: str | Column = "missing_quantity",
                  threshold: int = CRITICAL_THRESHOLD) -> Column:
    """Highlight class of a line: critical above the threshold, short above 0."""
    m = _c(missing)
    return (F.when(m > threshold, F.lit("critical"))
            .when(m > 0, F.lit("short"))
            .otherwise(F.lit("complete")))


def assembler_flag(total_missing: str | Column = "total_missing", limit: int = 100) -> Column:
    """A picker is flagged when more than ``limit`` units are missing."""
    return _c(total_missing) > F.lit(limit)


def collected_class(percent: str | Column = "percent_collected") -> Column:
    """Detail-view class of the percent picked: below 50 danger, below 80 warning, else success."""
    p = _c(percent)
    return F.when(p < 50, F.lit("danger")).when(p < 80, F.lit("warning")).otherwise(F.lit("success"))


# --- local time ------------------------------------------------------------


def local_ts(ts: str | Column, tz: str = REPORT_ZONE) -> Column:
    """Wall-clock time in ``tz``; read it with a UTC session (see ``session.prepare``)."""
    return F.from_utc_timestamp(_c(ts), tz)


def local_date(ts: str | Column, tz: str = REPORT_ZONE) -> Column:
    return F.to_date(local_ts(ts, tz))


def local_hour(ts: str | Column, tz: str = REPORT_ZONE) -> Column:
    return F.hour(local_ts(ts, tz))


def local_format(ts: str | Column, pattern: str, tz: str = REPORT_ZONE) -> Column:
    return F.date_format(local_ts(ts, tz), pattern)


def local_day_bounds(date_from: date | str | None, date_to: date | str | None,
                     tz: str = REPORT_ZONE) -> tuple[datetime | None, datetime | None]:
    """UTC instants ``[start, end)`` covering local dates ``date_from..date_to``.

    Filtering the raw timestamp on these literals (instead of on a computed
    local date) lets the predicate reach the Parquet scan.
    """
    zone = ZoneInfo(tz)

    def as_date(d):
        return date.fromisoformat(d) if isinstance(d, str) else d

    start = end = None
    if date_from:
        start = datetime.combine(as_date(date_from), time(0), zone)
    if date_to:
        end = datetime.combine(as_date(date_to) + timedelta(days=1), time(0), zone)
    return start, end


def in_local_dates(ts: str | Column, date_from=None, date_to=None, tz: str = REPORT_ZONE) -> Column:
    start, end = local_day_bounds(date_from, date_to, tz)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (_c(ts) >= F.lit(start))
    if end is not None:
        cond = cond & (_c(ts) < F.lit(end))
    return cond


# --- text ------------------------------------------------------------------


def non_blank(c: str | Column) -> Column:
    """Neither NULL nor the empty string."""
    return _c(c).isNotNull() & (_c(c) != F.lit(""))


def or_default(c: str | Column, text: str) -> Column:
    """NULL or '' becomes ``text``."""
    return F.coalesce(F.nullif(_c(c), F.lit("")), F.lit(text))


def contains_ci(c: str | Column, text: str) -> Column:
    """Literal, case-insensitive substring test (``%`` and ``_`` are plain)."""
    return F.contains(F.lower(_c(c)), F.lower(F.lit(text)))


def safe_rate(numerator: str | Column, denominator: str | Column) -> Column:
    """``100 * num / den`` when ``den > 0``, else 0."""
    den = _c(denominator)
    return F.when(den > 0, F.lit(100.0) * _c(numerator).cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``num / den`` as a double, 0 when ``den`` is not above 0."""
    den = _c(denominator)
    return F.when(den > 0, _c(numerator).cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def preview(c: str | Column, n: int = 50, ellipsis: str = "...") -> Column:
    """The first ``n`` characters and ``ellipsis`` when longer than ``n``."""
    col = _c(c)
    return F.when(F.length(col) > n, F.concat(F.substring(col, 1, n), F.lit(ellipsis))).otherwise(col)


def label_part(c: str | Column) -> Column:
    """Text of a label part: NULL prints as ``None``."""
    return F.coalesce(_c(c).cast("string"), F.lit("None"))


def visit_label(url: str | Column = "url", ts: str | Column = "timestamp") -> Column:
    """``url - time`` as a visit is listed; a NULL part prints as ``None``."""
    return F.concat(label_part(url), F.lit(" - "), label_part(F.date_format(_c(ts), "yyyy-MM-dd HH:mm")))


def assembler_short(c: str | Column) -> Column:
    """Last whitespace-separated word of a picker name; '' for NULL or ''.

    A whitespace-only name is returned as it is.
    """
    col = _c(c)
    last = F.regexp_extract(col, r"(?U)(\S+)\s*$", 1)
    return (F.when(col.isNull() | (col == ""), F.lit(""))
            .when(col.rlike(r"(?U)^\s*$"), col)
            .otherwise(last))


# --- product images ---------------------------------------------------------

CDN_HOST = "cdn.example.com"
UPLOAD_SEGMENT = "/image/upload/"
THUMBNAIL_SEGMENT = "/image/upload/w_100,h_100,c_fill,q_auto,f_auto/"


def thumbnail_url(c: str | Column = "image_url", cdn_host: str = CDN_HOST) -> Column:
    """Resized thumbnail on the image CDN; NULL for a blank image."""
    col = _c(c)
    return (F.when(col.isNull() | (col == ""), F.lit(None).cast("string"))
            .when(F.contains(col, F.lit(cdn_host)),
                  F.replace(col, F.lit(UPLOAD_SEGMENT), F.lit(THUMBNAIL_SEGMENT)))
            .otherwise(col))


# --- request log -------------------------------------------------------------

_URL_PARTS = r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)"


def normalize_url(c: str | Column) -> Column:
    """Page address without query, fragment and the last segment's ``;params``.

    The scheme is lower-cased; host, port and a trailing slash are kept.
    """
    col = _c(c)
    scheme = F.lower(F.regexp_extract(col, _URL_PARTS, 1))
    netloc = F.regexp_extract(col, _URL_PARTS, 2)
    path = F.regexp_replace(F.regexp_extract(col, _URL_PARTS, 3), r";[^/]*$", "")
    absolute = F.concat(scheme, F.lit("://"), netloc, path)
    relative = F.regexp_replace(F.regexp_replace(col, r"[?#].*$", ""), r";[^/]*$", "")
    return F.when(col.rlike(_URL_PARTS), absolute).otherwise(relative)


def client_ip(forwarded: str | Column = "x_forwarded_for",
              remote: str | Column = "remote_addr") -> Column:
    """First entry of a non-empty ``X-Forwarded-For``, trimmed; else the peer."""
    f = _c(forwarded)
    first = F.regexp_replace(F.substring_index(f, ",", 1), r"^\s+|\s+$", "")
    return F.when(f.isNotNull() & (f != ""), first).otherwise(_c(remote))


# Requests that are not page views: asset and admin paths, and AJAX calls.
UNTRACKED_PREFIXES = ["/admin/", "/static/", "/media/", "/undefined",
                      "/favicon.ico", "/robots.txt", "/sitemap.xml"]
UNTRACKED_PATTERN = r"(?i)(^/static/|^/media/|^/admin/|\.(css|js|jpg|jpeg|png|gif|ico|svg|woff|woff2|ttf|eot)$)"


def is_tracked(path: str | Column = "path", requested_with: str | Column = "x_requested_with") -> Column:
    p = _c(path)
    untracked = F.lit(False)
    for prefix in UNTRACKED_PREFIXES:
        untracked = untracked | p.startswith(prefix)
    untracked = untracked | p.rlike(UNTRACKED_PATTERN)
    untracked = untracked | _c(requested_with).eqNullSafe(F.lit("XMLHttpRequest"))
    return ~untracked


# --- staff labels -----------------------------------------------------------

NOT_SET = "Не указано"


def display_name(first: str | Column = "first_name", last: str | Column = "last_name",
                 username: str | Column = "username") -> Column:
    fn, ln = _c(first), _c(last)
    return (F.when(non_blank(fn) & non_blank(ln), F.concat(ln, F.lit(" "), fn))
            .when(non_blank(fn), fn)
            .otherwise(_c(username)))


def location_label(city: str | Column, country: str | Column) -> Column:
    parts = F.concat_ws(", ", F.nullif(_c(city), F.lit("")), F.nullif(_c(country), F.lit("")))
    return or_default(parts, NOT_SET)


def work_label(role: str | Column, department: str | Column, store: str | Column) -> Column:
    parts = F.concat_ws(
        " | ",
        F.nullif(_c(role), F.lit("")),
        F.concat(F.lit("отдел: "), F.nullif(_c(department), F.lit(""))),
        F.concat(F.lit("магазин: "), F.nullif(_c(store), F.lit(""))),
    )
    return or_default(parts, NOT_SET)


# --- search -----------------------------------------------------------------


def search_terms(text: str) -> list[str]:
    """Split a search text on white space; a double-quoted phrase is one term."""
    terms: list[str] = []
    buf: list[str] = []
    quoted = False
    for ch in text or "":
        if ch == '"':
            if quoted:
                if buf:
                    terms.append("".join(buf))
                buf = []
                quoted = False
            else:
                if buf:
                    terms.append("".join(buf))
                buf = []
                quoted = True
        elif ch.isspace() and not quoted:
            if buf:
                terms.append("".join(buf))
            buf = []
        else:
            buf.append(ch)
    if buf:
        terms.append("".join(buf))
    return [t for t in terms if t]


def matches_all_terms(columns: list[str | Column], text: str) -> Column:
    """Every term occurs, ignoring case, in at least one column; NULL matches nothing."""
    cond = F.lit(True)
    for term in search_terms(text):
        any_col = F.lit(False)
        for c in columns:
            any_col = any_col | F.coalesce(contains_ci(c, term), F.lit(False))
        cond = cond & any_col
    return cond
