"""Tests for the price API client. All credentials, tokens and URLs are fake."""

import base64
import io
import json
import urllib.error
import urllib.request
from datetime import datetime

import pytest
from pyspark import TaskContext

from forecourt.sources.feed_api import (
    KEY_VARIABLE,
    SECRET_VARIABLE,
    Credentials,
    FeedClient,
    HttpTransport,
    RecordedTransport,
    credentials_for_replay,
    credentials_from_environment,
    fetch,
    request_timestamp,
)
from tests.support import make_df, response, collect_sorted_rows

CREDENTIALS = Credentials("made-up-key", "made-up-secret")
REQUEST = {
    "poll_id": 12,
    "feed_id": 1,
    "kind": "delta",
    "url": "https://feed.example",
    "requested_at": datetime(2025, 4, 3),
}


@pytest.fixture
def service(monkeypatch):
    """Mock ``urlopen`` to return or raise ``service.replies`` in order and record requests in ``service.calls``."""

    def urlopen(request, timeout):
        urlopen.calls.append(
            (
                request.full_url,
                {name.lower(): value for name, value in request.header_items()},
            )
        )
        reply = urlopen.replies.pop(0)
        if isinstance(reply, Exception):
            raise reply
        stream = io.BytesIO(reply.encode())
        stream.status = 200
        return stream

    urlopen.calls = []
    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    return urlopen


def make_client():
    return FeedClient(HttpTransport("https://auth.example/token"), CREDENTIALS)


def make_token_response(token):
    return json.dumps({"access_token": token})


def make_http_error(status):
    return urllib.error.HTTPError("https://feed.example", status, "Refused", {}, None)


def test_token_is_reused_across_requests(service):
    service.replies = [make_token_response("t1"), "first", "second"]
    client = make_client()
    responses = [client.call(REQUEST), client.call({**REQUEST, "kind": "snapshot"})]
    assert [row["body"] for row in responses] == ["first", "second"]
    urls, (auth_headers, delta_headers, _) = zip(*service.calls)
    assert urls == (
        "https://auth.example/token?grant_type=client_credentials",
        "https://feed.example/prices/new",
        "https://feed.example/prices",
    )
    assert (
        base64.b64decode(auth_headers["authorization"].removeprefix("Basic "))
        == b"made-up-key:made-up-secret"
    )
    header_values = [
        delta_headers[name]
        for name in ("authorization", "apikey", "transactionid", "requesttimestamp")
    ]
    assert header_values == ["Bearer t1", "made-up-key", "12", "03/04/2025 12:00:00 AM"]


def test_expired_token_is_refreshed_once(service):
    service.replies = [
        make_token_response("t1"),
        "first",
        make_http_error(401),
        make_token_response("t2"),
        "second",
    ]
    client = make_client()
    assert [client.call(REQUEST)["body"] for _ in range(2)] == ["first", "second"]
    assert service.calls[-1][1]["authorization"] == "Bearer t2"


def test_failures_return_error_rows_without_leaking_credentials(service):
    service.replies = [
        make_http_error(403),
        "[]",
        make_token_response("t1"),
        TimeoutError("timed out"),
        make_http_error(503),
        ValueError("made-up-key"),
    ]
    client = make_client()
    responses = [client.call(REQUEST) for _ in range(5)]
    assert [row["http_status"] for row in responses] == [None, None, None, 503, None]
    assert all(row["error_text"] for row in responses)
    assert "made-up" not in repr([responses, CREDENTIALS])


def test_credentials_are_read_from_environment(monkeypatch):
    monkeypatch.setenv(KEY_VARIABLE, "made-up-key")
    monkeypatch.delenv(SECRET_VARIABLE, raising=False)
    with pytest.raises(LookupError, match=SECRET_VARIABLE):
        credentials_from_environment()
    monkeypatch.setenv(SECRET_VARIABLE, "made-up-secret")
    assert credentials_from_environment() == CREDENTIALS


def test_recorded_transport_rejects_unknown_token():
    assert (
        RecordedTransport()
        .ask_prices(REQUEST, "prices", {"authorization": "Bearer None"})
        .http_status
        == 401
    )


def test_request_timestamp_formats_noon_as_pm():
    assert request_timestamp(datetime(2025, 4, 3, 12, 5, 9)) == "03/04/2025 12:05:09 PM"


def test_retried_task_falls_back_to_snapshot_when_delta_is_not_replayable(spark):
    class FailOnceTransport(RecordedTransport):
        repeatable = False

        def ask_prices(self, request, endpoint, headers):
            if TaskContext.get().attemptNumber() == 0:
                raise MemoryError
            return super().ask_prices(request, endpoint, headers)

    fetched_df = fetch(
        make_df(spark, "feed_responses", [response(1, "delta")]),
        FailOnceTransport(),
        credentials_for_replay,
    )
    assert collect_sorted_rows(fetched_df, "kind", "endpoint", "http_status") == [
        ("snapshot", "prices", 200)
    ]
