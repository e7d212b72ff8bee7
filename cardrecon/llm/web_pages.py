"""Column expressions for parsing web page URLs and HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*[^/?#:.])"
# A top-level domain, or a common second-level country-code suffix such as co.uk.
_SUFFIX = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]*)$"
# Elements with no main content. An unclosed element matches to the end of the input.
_BOILERPLATE = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)"
_TAG_OR_ENTITY = r"<[^<>]*+>|&#?\w{1,10};"
_HTML_LANG = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)"""
_META_LANG = (
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([\w-]+)"""
)


def host(url: Column) -> Column:
    """Return the lowercase hostname, or null if the URL has none."""
    return _extract_first_group(F.lower(F.trim(url)), _HOST)


def domain(url: Column) -> Column:
    """Return the registered domain, such as example.co.uk for www.example.co.uk."""
    return _extract_first_group(host(url), rf"(?:^|\.)([^.]+\.{_SUFFIX})")


def suffix(url: Column) -> Column:
    """Return the domain suffix, such as de or co.uk."""
    return _extract_first_group(host(url), rf"\.({_SUFFIX})")


def section(url: Column) -> Column:
    """Return the first directory in the URL path, or null for a top-level page."""
    return _extract_first_group(url, r"^[^/?#]*//[^/?#]*/([^/?#]+)/")


def declared_language(html: Column) -> Column:
    """Return the `html` language tag, falling back to a Content-Language `meta` tag, then null."""
    return F.coalesce(
        _extract_first_group(html, _HTML_LANG), _extract_first_group(html, _META_LANG)
    )


def extract_text(html: Column) -> Column:
    """Strip tags, entities, comments, scripts, styles, navigation and footers from HTML."""
    return F.regexp_replace(
        F.regexp_replace(html, _BOILERPLATE, " "), _TAG_OR_ENTITY, " "
    )


def _extract_first_group(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
