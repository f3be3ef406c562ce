"""URL validation and manipulation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.text import SPACE, ColumnOrName, as_column, is_empty

# Matches a username and password at the start of a URL's authority.
CREDENTIALS = rf"[^/{SPACE}:@]++:[^/{SPACE}@]++@"


def is_bad_url(url: ColumnOrName) -> Column:
    """Return true for non-empty text that isn't an http(s) URL or that contains credentials."""
    url = as_column(url)
    is_trivially_valid = (url.startswith("https://") & ~url.contains("@")) | is_empty(
        url
    )
    return ~is_trivially_valid & ~url.rlike(
        rf"\A[{SPACE}]*+(?i:https?)://(?!{CREDENTIALS})"
    )


def with_query_parameter(url: Column, name: str, value: ColumnOrName) -> Column:
    """Append ``name=value`` to the query string, before any fragment. A null value leaves the URL unchanged."""
    base_url = F.substring_index(url, "#", 1)
    fragment = F.substr(url, F.length(base_url) + 1)
    param_prefix = F.when(base_url.contains("?"), f"&{name}=").otherwise(f"?{name}=")
    return F.coalesce(F.concat(base_url, param_prefix, value, fragment), url)
