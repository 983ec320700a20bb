"""Normalisation of routes, hostnames, user agents and paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    ltrim,
    regexp_replace,
    substr,
    substring_index,
    trim,
    when,
)

# Placeholders that gateways log for missing values.
PLACEHOLDERS = ("", "-")

UUID_PATTERN = "[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
_ID_SEGMENT = f"/(?:[0-9]++|{UUID_PATTERN})(?![^/])"


def _null_if_placeholder(column: Column) -> Column:
    return when(~column.isin(*PLACEHOLDERS), column)


def canonical_route(route: Column | str = "http_route") -> Column:
    """Trim and lowercase the route. Empty and placeholder results become null."""
    return _null_if_placeholder(lower(trim(route)))


def canonical_host(hostname: Column | str = "hostname") -> Column:
    """Lowercase the hostname and strip its port and trailing dot. Empty and placeholder results become null."""
    without_port = regexp_replace(lower(hostname), r":[0-9]+\z", "")
    return _null_if_placeholder(regexp_replace(without_port, r"\.\z", ""))


def agent_product(user_agent: Column | str = "user_agent") -> Column:
    """Extract the user agent's first product name, lowercased and without its version. Defaults to `unknown`."""
    first_token = substring_index(ltrim(user_agent), " ", 1)
    product = lower(substring_index(first_token, "/", 1))
    return coalesce(_null_if_placeholder(product), lit("unknown"))


def strip_query_and_fragment(path: Column | str = "path") -> Column:
    """Remove the query string and fragment from the path."""
    return substring_index(substring_index(path, "?", 1), "#", 1)


def endpoint(path: Column | str = "path") -> Column:
    """Strip the query string and fragment, and replace numeric and UUID path segments with `{id}`."""
    # Prepend a slash so that every segment follows one and the regex only needs to match at slashes.
    prefixed_path = concat(lit("/"), strip_query_and_fragment(path))
    return substr(regexp_replace(prefixed_path, _ID_SEGMENT, "/{id}"), lit(2))
