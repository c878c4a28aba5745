"""Resolve links against a base URL, following RFC 3986 section 5.2."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    when,
)

# Scheme, authority, path, query and fragment, each with its delimiter and empty if absent.
_URL_PARTS = r"(?s)\A((?:[A-Za-z][A-Za-z0-9+.-]*+:)?)((?://[^/?#]*+)?)([^?#]*+)((?:\?[^#]*+)?)(.*+)"
_DOT_SEGMENT = r"(?:\A|/)\.\.?(?:/|\z)"
_PLAIN_ABSOLUTE_PATH = r"(?s)\A(?!.*/\.)/[^/]"


def _split_url(url: Column) -> list[Column]:
    return [regexp_extract(url, _URL_PARTS, group) for group in range(1, 6)]


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        # The first element is the empty string before the leading slash, which '..' never removes.
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    terminated_path = regexp_replace(path, r"(/\.\.?)\z", "$1/")
    segments = aggregate(
        split(terminated_path, "/"), array().cast("array<string>"), apply_segment
    )
    return when(path.rlike(_DOT_SEGMENT), array_join(segments, "/")).otherwise(path)


def resolve_link(base_url: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base_url`` to an absolute URL; null for a null link."""
    base_scheme, base_host, base_path, base_query, _ = _split_url(base_url)
    scheme, host, path, query, fragment = _split_url(link)

    has_origin = (scheme != "") | (host != "")
    base_dir = concat(lit("/"), regexp_extract(base_path, r"(?s)\A/(.*/)", 1))
    full_path = (
        when(has_origin | path.startswith("/"), path)
        .when(path == "", base_path)
        .otherwise(concat(base_dir, path))
    )
    resolved = concat(
        when(scheme != "", scheme).otherwise(base_scheme),
        when(has_origin, host).otherwise(base_host),
        _remove_dot_segments(full_path),
        when(has_origin | (path != "") | (query != ""), query).otherwise(base_query),
        fragment,
    )
    # Fast path: nearly all links are plain root-relative paths, which need none of the above.
    fast_path_url = concat(base_scheme, base_host, link)
    return when(link.rlike(_PLAIN_ABSOLUTE_PATH), fast_path_url).otherwise(resolved)
