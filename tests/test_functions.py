"""Test column expressions against hand-computed expected values."""

from datetime import date

import pytest

from tests.awkward import UUID
from tests.compare import assert_same_rows
from tests.rows import at, create_dataframe
from tollbook.functions import clock
from tollbook.functions.text import (
    agent_product,
    canonical_host,
    canonical_route,
    endpoint,
)

NORMALIZATION_CASES = {
    endpoint: {
        "/users/12/posts/7?page=/3": "/users/{id}/posts/{id}",
        f"/files/{UUID}#top": "/files/{id}",
        "1/2//3/": "{id}/{id}//{id}/",
        "/v2/1a/-1/１": "/v2/1a/-1/１",
        "?only=query": "",
        None: None,
    },
    canonical_host: {
        "Shop.TEST.:8443": "shop.test",
        "a.test..": "a.test.",
        "a.test:": "a.test:",
        "-:80": None,
    },
    canonical_route: {
        " Sign-In ": "sign-in",
        "two words": "two words",
        "- ": None,
        None: None,
    },
    agent_product: {
        "  Tool/1.2 (x)": "tool",
        "LÄUFER 3/4": "läufer",
        "/1": "unknown",
        "-": "unknown",
        None: "unknown",
    },
}


@pytest.mark.parametrize("normalise", NORMALIZATION_CASES)
def test_text_normalization(spark, normalise):
    expected = NORMALIZATION_CASES[normalise]
    texts_df = create_dataframe(
        spark, ({"text": text} for text in expected), {"text": "string"}
    )
    assert_same_rows(texts_df.select("text", normalise("text")), expected.items())


def test_calendar_functions_use_utc_before_epoch_and_at_dst_start(spark):
    timestamps_df = create_dataframe(
        spark,
        [{"at": at("1969-12-31 23:59:59.9")}, {"at": at("2024-03-10 05:29")}],
        {"at": "timestamp"},
    )
    actual_df = timestamps_df.select(
        clock.utc_day("at"),
        clock.hour_label("at"),
        clock.shift_timestamp(clock.window_start("at"), clock.DAY),
    )
    expected = [
        (date(1969, 12, 31), "1969-12-31T23", at("1970-01-01 23:55")),
        (date(2024, 3, 10), "2024-03-10T05", at("2024-03-11 05:25")),
    ]
    assert_same_rows(actual_df, expected)
