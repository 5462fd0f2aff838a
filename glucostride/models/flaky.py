"""A fake in-process model service that simulates token expiry and transient failures."""

import json
import uuid
from collections import Counter
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.request import Request

from glucostride.models.hosted import (
    REQUEST_ID,
    HostedModel,
    parse_prompt_measures,
    build_response_body,
)

CALLS_PER_TOKEN = 20


class FlakyService:
    """Fails the first `abs(steps) % 3` attempts at a request, then replies '<steps>#<attempt>'.

    Returns a refusal if the glucose level is unknown. Calls with an expired token are rejected and
    do not count as attempts. Each task gets its own copy of the service.
    """

    def __init__(self):
        self._calls_left: Counter[str] = Counter()
        self._attempts: Counter[str] = Counter()

    def issue_token(self) -> str:
        token = uuid.uuid4().hex
        self._calls_left = Counter({f"Bearer {token}": CALLS_PER_TOKEN})
        return token

    def answer(self, request: Request) -> bytes:
        authorization, request_id = map(
            request.get_header, ("Authorization", REQUEST_ID)
        )
        if self._calls_left[authorization] <= 0:
            raise _http_error(request, HTTPStatus.UNAUTHORIZED)
        self._calls_left[authorization] -= 1
        self._attempts[request_id] += 1
        steps, glucose = parse_prompt_measures(request)
        if self._attempts[request_id] <= abs(steps) % 3:
            raise _http_error(request, HTTPStatus.SERVICE_UNAVAILABLE)
        attempt = self._attempts.pop(request_id)
        return json.dumps(
            build_response_body(None if glucose is None else f"{steps}#{attempt}")
        ).encode()


def flaky_model(max_calls: int) -> HostedModel:
    """Create a `HostedModel` backed by a `FlakyService`, with no retry backoff."""
    service = FlakyService()
    return HostedModel(
        "https://model.invalid/flaky",
        service.answer,
        service.issue_token,
        max_calls=max_calls,
        first_pause=0.0,
    )


def _http_error(request: Request, status: HTTPStatus) -> HTTPError:
    return HTTPError(request.full_url, status, status.phrase, {}, None)
