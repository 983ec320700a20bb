"""Idempotent PII masking for access logs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_repeat,
    concat,
    concat_ws,
    conv,
    lit,
    lower,
    rlike,
    size,
    split,
    split_part,
    substring_index,
    transform,
    when,
)

from tollbook.functions.text import strip_query_and_fragment

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_HEXTET = "[0-9a-fA-F]{1,4}"
_OPTIONAL_HEXTETS = f"(?:{_HEXTET}(?::{_HEXTET}){{0,6}})?"
_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"
_FULL_IPV6 = rf"\A{_HEXTET}(?::{_HEXTET}){{7}}\z"
_COMPRESSED_IPV6 = rf"\A{_OPTIONAL_HEXTETS}::{_OPTIONAL_HEXTETS}\z"
_IPV6_HEXTETS = 8
_PREFIX_HEXTETS = 3


def network_prefix(address: Column | str = "remote_addr") -> Column:
    """Return the /24 network of an IPv4 address, the /48 network of an IPv6 address, or null otherwise."""
    is_ipv4, is_full_ipv6, is_compressed_ipv6 = (
        rlike(address, lit(pattern))
        for pattern in (_IPV4, _FULL_IPV6, _COMPRESSED_IPV6)
    )
    head, tail = (
        array_remove(split(split_part(address, lit("::"), lit(part)), ":"), "")
        for part in (1, 2)
    )
    num_omitted = _IPV6_HEXTETS - size(head) - size(tail)
    hextets = concat(head, array_repeat(lit("0"), num_omitted), tail)
    prefix = transform(
        F.slice(hextets, 1, _PREFIX_HEXTETS), lambda hextet: lower(conv(hextet, 16, 16))
    )
    ipv4 = concat(substring_index(address, ".", 3), lit(".0"))
    ipv6 = concat_ws(":", prefix, lit(":"))
    return when(is_ipv4, ipv4).when(
        is_full_ipv6 | (is_compressed_ipv6 & (num_omitted > 0)), ipv6
    )


def masked_pii_columns() -> dict[str, Column]:
    """Return masking expressions for the log's PII columns, keyed by column name."""
    return {
        "path": strip_query_and_fragment(),
        "user_agent": lit(None).cast("string"),
        "remote_addr": network_prefix(),
    }
