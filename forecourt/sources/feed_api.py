"""The price service as a source: a DataFrame of requests goes in and a DataFrame of responses comes out.

Requests are sent from the executors, each task with its own bearer token. A failure of any kind becomes
a row, so one bad call never stops the others. Credentials are read where they are used; they appear in
no plan, row or log.
"""

import base64
import json
import os
import secrets
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPException
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.schemas import SNAPSHOT, TABLE_SCHEMAS
from forecourt.shipping import register_module_by_value

register_module_by_value(__name__)

KEY_VARIABLE = "FORECOURT_API_KEY"
SECRET_VARIABLE = "FORECOURT_API_SECRET"

# The service's endpoints for all prices, and for those that changed since the previous call.
SNAPSHOT_ENDPOINT = "prices"
DELTA_ENDPOINT = "prices/new"

FETCHED_SCHEMA = (
    f"{TABLE_SCHEMAS['feed_responses']}, endpoint STRING, request_timestamp STRING"
)

_RESPONSES_PER_BATCH = 256


@dataclass(frozen=True)
class Credentials:
    api_key: str = field(repr=False)
    api_secret: str = field(repr=False)


def credentials_from_environment() -> Credentials:
    missing = [
        name for name in (KEY_VARIABLE, SECRET_VARIABLE) if not os.environ.get(name)
    ]
    if missing:
        raise LookupError(f"Set {' and '.join(missing)} in the executors' environment.")
    return Credentials(os.environ[KEY_VARIABLE], os.environ[SECRET_VARIABLE])


def credentials_for_replay() -> Credentials:
    """The environment's credentials if it has any, else random ones; a recording accepts either."""
    try:
        return credentials_from_environment()
    except LookupError:
        return Credentials(secrets.token_hex(), secrets.token_hex())


class FeedResponse(NamedTuple):
    http_status: int | None
    body: str | None = None
    error_text: str | None = None


class Transport(Protocol):
    """Carries calls to the service. ``repeatable`` says whether asking for a delta twice gives it twice."""

    repeatable: bool

    def ask_token(self, headers: Mapping[str, str]) -> FeedResponse: ...

    def ask_prices(
        self, request: Mapping, endpoint: str, headers: Mapping[str, str]
    ) -> FeedResponse: ...


@dataclass(frozen=True)
class HttpTransport:
    """The live service. Each request names its feed's base address in a ``url`` column."""

    token_url: str
    timeout_seconds: float = 30.0
    repeatable = False

    def ask_token(self, headers: Mapping[str, str]) -> FeedResponse:
        return self._get(f"{self.token_url}?grant_type=client_credentials", headers)

    def ask_prices(
        self, request: Mapping, endpoint: str, headers: Mapping[str, str]
    ) -> FeedResponse:
        return self._get(f"{request['url']}/{endpoint}", headers)

    def _get(self, url: str, headers: Mapping[str, str]) -> FeedResponse:
        try:
            call = urllib.request.Request(url)
            for name, value in headers.items():
                call.add_unredirected_header(name, value)
            with urllib.request.urlopen(call, timeout=self.timeout_seconds) as reply:
                return FeedResponse(reply.status, reply.read().decode(errors="replace"))
        except urllib.error.HTTPError as refusal:
            return FeedResponse(
                refusal.code, error_text=f"HTTP {refusal.code} {refusal.reason}"
            )
        except (OSError, HTTPException) as failure:
            return FeedResponse(None, error_text=f"{type(failure).__name__}: {failure}")
        except ValueError:
            # The exception's own text would quote the offending header, which may be a credential.
            return FeedResponse(None, error_text="Invalid address or header")


class RecordedTransport:
    """A stand-in that answers each request from its own ``http_status``, ``body`` and ``error_text`` columns.

    Like the service, it refuses a call that lacks a header or carries a token that it did not issue.
    """

    repeatable = True

    def __init__(self):
        self._token = None

    def ask_token(self, headers: Mapping[str, str]) -> FeedResponse:
        if not headers.get("authorization", "").startswith("Basic "):
            return FeedResponse(401, error_text="No client credentials")
        self._token = secrets.token_hex()
        return FeedResponse(200, json.dumps({"access_token": self._token}))

    def ask_prices(
        self, request: Mapping, endpoint: str, headers: Mapping[str, str]
    ) -> FeedResponse:
        if (
            self._token is None
            or headers.get("authorization") != f"Bearer {self._token}"
        ):
            return FeedResponse(401, error_text="Unknown token")
        if not all(
            headers.get(name)
            for name in ("apikey", "transactionid", "requesttimestamp")
        ):
            return FeedResponse(400, error_text="Missing header")
        return FeedResponse(*(request[name] for name in FeedResponse._fields))


def request_timestamp(time: datetime) -> str:
    """A time as the service wants it, ``dd/MM/yyyy hh:mm:ss AM``, whatever the locale."""
    return f"{time:%d/%m}/{time.year:04d} {time:%I:%M:%S} {'AM' if time.hour < 12 else 'PM'}"


class FeedClient:
    """One authenticated conversation with the service. The token is kept until the service refuses it."""

    def __init__(self, transport: Transport, credentials: Credentials):
        self._transport = transport
        self._credentials = credentials
        self._token = None

    def call(self, request: Mapping) -> dict:
        """Send a request, and return it with the columns of ``FETCHED_SCHEMA`` filled in."""
        requested_at = request.get("requested_at") or datetime.now(
            timezone.utc
        ).replace(tzinfo=None)
        sent = {
            "endpoint": (
                SNAPSHOT_ENDPOINT if request["kind"] == SNAPSHOT else DELTA_ENDPOINT
            ),
            **request,
            "requested_at": requested_at,
            "request_timestamp": request_timestamp(requested_at),
        }
        may_have_expired = self._token is not None
        answer = self._send(sent)
        if answer.http_status == 401 and may_have_expired:
            self._token = None
            answer = self._send(sent)
        return {**sent, **answer._asdict()}

    def _send(self, request: Mapping) -> FeedResponse:
        refusal = None if self._token else self._sign_in()
        if refusal:
            return refusal
        # The headers that the service requires on every call.
        headers = {
            "content-type": "application/json; charset=utf-8",
            "authorization": f"Bearer {self._token}",
            "apikey": self._credentials.api_key,
            "transactionid": str(request["poll_id"]),
            "requesttimestamp": request["request_timestamp"],
        }
        return self._transport.ask_prices(request, request["endpoint"], headers)

    def _sign_in(self) -> FeedResponse | None:
        """Trade the credentials for a token. Returns the failure, if there is one, without its body."""
        pair = f"{self._credentials.api_key}:{self._credentials.api_secret}".encode()
        answer = self._transport.ask_token(
            {"authorization": f"Basic {base64.b64encode(pair).decode()}"}
        )
        try:
            self._token = json.loads(answer.body)["access_token"]
        except (KeyError, TypeError, ValueError):
            return FeedResponse(
                None,
                error_text=f"Sign-in failed: {answer.error_text or 'no token in the answer'}",
            )
        return None


def fetch(
    requests: DataFrame,
    transport: Transport,
    credentials: Callable[[], Credentials] = credentials_from_environment,
) -> DataFrame:
    """Send requests with ``poll_id``, ``feed_id``, ``kind`` and optionally ``endpoint`` and ``requested_at``.

    Write the result before using it, since every action on it calls the service again. Asking the live
    service for a delta moves its cursor, so a task that is retried asks for snapshots instead.
    """
    schema = StructType.fromDDL(FETCHED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def send_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = FeedClient(transport, credentials())
        must_resync = TaskContext.get().attemptNumber() > 0 and not transport.repeatable
        override = (
            {"kind": SNAPSHOT, "endpoint": SNAPSHOT_ENDPOINT} if must_resync else {}
        )
        for batch in batches:
            for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                pending = batch.slice(start, _RESPONSES_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [client.call(request | override) for request in pending],
                    arrow_schema,
                )

    return requests.mapInArrow(send_all, schema)


def fetch_recorded(recording: DataFrame) -> DataFrame:
    """Replay a table or stream of recorded responses through the client, without any network."""
    return fetch(recording, RecordedTransport(), credentials_for_replay)
