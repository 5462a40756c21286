"""Column expressions to parse URLs, resolve links and extract a page's declared aliases."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_TRACKING_PARAMETER = r"(?i)(?<=[?&])(?:utm_\w*|gclid|fbclid|msclkid)=[^&]*&?"

# Comments and scripts are matched only to skip them; they leave the capture group empty.
_ALIAS_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|(?:link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*?\shref"""
    r"""|meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*?\burl)"""
    r"""\s*=\s*["']?\s*([^"'\s<>]+))"""
)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``, or empty."""
    return F.translate(
        _extract_or_empty(url, "://([^/?#]*)"), ascii_uppercase, ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path without the query or fragment, or an empty string if there is none."""
    return _extract_or_empty(url, "://[^/?#]*([^?#]*)")


def normalize_url(url: Column) -> Column:
    """Normalize a URL so that equivalent URLs compare equal; return null if it has no host.

    Strips the scheme, default port, trailing slash, tracking parameters and fragment.
    """
    query = F.regexp_replace(
        _extract_or_empty(url, r"://[^?#]*(\?[^#]*)?"), _TRACKING_PARAMETER, ""
    )
    return F.concat(
        F.nullif(F.regexp_replace(url_host(url), r":(80|443)\z", ""), F.lit("")),
        F.regexp_replace(url_path(url), r"/\z", ""),
        F.regexp_replace(query, r"[?&]\z", ""),
    )


def extract_aliases(url: Column, html: Column) -> Column:
    """Extract absolute URLs from a page's canonical links and meta refresh redirects."""
    links = F.array_remove(F.regexp_extract_all(html, F.lit(_ALIAS_TAG), 1), "")
    return F.transform(
        F.array_distinct(links),
        lambda link: resolve_url(url, F.replace(link, F.lit("&amp;"), F.lit("&"))),
    )


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against the ``base`` URL."""
    origin, link_path = _extract_or_empty(base, "^([^/]*//[^/?#]*)"), _extract_or_empty(
        link, "^([^?#]*)"
    )
    base_dir = F.regexp_replace(url_path(base), r"/[^/]*\z", "")
    path = (
        F.when(link_path == "", url_path(base))
        .when(link_path.startswith("/"), _remove_dot_segments(link_path))
        .otherwise(_remove_dot_segments(F.concat(base_dir, F.lit("/"), link_path)))
    )
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(
            link.startswith("//"), F.concat(_extract_or_empty(base, "^([^/]*)//"), link)
        )
        .otherwise(F.concat(origin, path, _extract_or_empty(link, "^[^?#]*(.*)")))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_replace(acc, r"/[^/]*\z", ""))
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    terminated_path = F.regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return F.aggregate(
        F.split(F.substr(terminated_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )


def _extract_or_empty(text: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(text, pattern, 1), F.lit(""))
