"""Client for a text model hosted at an HTTPS `generateContent` endpoint."""

import json
import os
import random
import re
import time
import urllib.request
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from http import HTTPStatus
from pathlib import Path
from threading import Lock
from urllib.error import HTTPError

from pyspark.sql import SparkSession

from glucostride.functions.prompts import UNKNOWN_LEVEL
from glucostride.models.text import RuleModel, TextModel

URL_SETTING = "spark.glucostride.modelUrl"
MAX_CALLS_SETTING = "spark.glucostride.maxModelCalls"
TOKEN_VARIABLE = "GLUCOSTRIDE_MODEL_TOKEN"
TOKEN_FILE_VARIABLE = "GLUCOSTRIDE_MODEL_TOKEN_FILE"
DEFAULT_MAX_CALLS = 32

# Request ID header. Its value stays the same across retries.
REQUEST_ID = "X-request-id"

SYSTEM_INSTRUCTION = (
    "You advise on health in a course for medical students. From a patient's recent glucose "
    "level and step count, recommend changes of lifestyle."
)

# Decoding parameters, and the harm categories that block a reply only at high severity.
DECODING = {
    "temperature": 0.4,
    "topP": 1.0,
    "topK": 10,
    "candidateCount": 1,
    "maxOutputTokens": 8192,
}
HARM_CATEGORIES = (
    "HARM_CATEGORY_HARASSMENT",
    "HARM_CATEGORY_HATE_SPEECH",
    "HARM_CATEGORY_SEXUALLY_EXPLICIT",
    "HARM_CATEGORY_DANGEROUS_CONTENT",
)
HARM_THRESHOLD = "BLOCK_ONLY_HIGH"

_TIMEOUT_SECONDS = 60
_MAX_TOKEN_REFRESHES_PER_ATTEMPT = 5
_PROMPT_MEASURES_PATTERN = r"glucose level:(\S+) mg/dL.* mins:(\S+) steps"

Transport = Callable[[urllib.request.Request], bytes]
# Returns a currently valid bearer token. Called on the executors on connect and after a 401.
TokenProvider = Callable[[], str | None]


def token_from_environment() -> str | None:
    """Read the externally refreshed token file if configured, otherwise return the static token."""
    token_file = os.environ.get(TOKEN_FILE_VARIABLE)
    return (
        Path(token_file).read_text().strip()
        if token_file
        else os.environ.get(TOKEN_VARIABLE)
    )


def over_network(request: urllib.request.Request) -> bytes:
    """Send a request and return the response body."""
    with urllib.request.urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
        return response.read()


def dry_run(request: urllib.request.Request) -> bytes:
    """Respond in-process with a `RuleModel` label, to test a job without consuming quota."""
    return json.dumps(
        build_response_body(RuleModel().reply(*parse_prompt_measures(request)))
    ).encode()


@dataclass(frozen=True)
class HostedModel(TextModel):
    """The model that answers at `<url>:generateContent`. The URL ends in the model's name.

    Throttled and broken calls are repeated with growing, jittered pauses. A call whose token is
    rejected is sent again with a new one, and is no attempt. A reply without text, such as a
    blocked one, is a refusal. Tokens are fetched on the executors, so that none ever stands in a
    plan, a checkpoint or an event log.
    """

    url: str
    transport: Transport = over_network
    token_provider: TokenProvider = token_from_environment
    max_calls: int | None = DEFAULT_MAX_CALLS
    attempts: int = 4
    first_pause: float = 1.0

    @property
    def name(self) -> str:
        return self.url.rsplit("/", 1)[-1]

    def connect(self) -> Callable[[str], str | None]:
        generate = self.connect_counting()
        return lambda prompt: generate(prompt)[0]

    def connect_counting(self) -> Callable[[str], tuple[str | None, int]]:
        return _Client(self).ask


class _Client:
    """Per-task HTTP client. The task's threads share one bearer token."""

    def __init__(self, model: HostedModel):
        self._model = model
        self._token = model.token_provider()
        self._renewing = Lock()

    def ask(self, prompt: str) -> tuple[str | None, int]:
        body = json.dumps(build_request_body(prompt)).encode()
        request_id = uuid.uuid4().hex
        attempt = 1
        while True:
            try:
                return (
                    extract_reply_text(json.loads(self._attempt(body, request_id))),
                    attempt,
                )
            except OSError as error:
                if attempt >= self._model.attempts or not _is_retryable(error):
                    raise
            time.sleep(
                self._model.first_pause * 2 ** (attempt - 1) * random.uniform(0.5, 1.5)
            )
            attempt += 1

    def _attempt(self, body: bytes, request_id: str) -> bytes:
        for _ in range(_MAX_TOKEN_REFRESHES_PER_ATTEMPT):
            token = self._token
            try:
                return self._send(body, request_id, token)
            except HTTPError as error:
                if (
                    error.code != HTTPStatus.UNAUTHORIZED
                    or self._renewed(token) == token
                ):
                    raise
        return self._send(body, request_id, self._token)

    def _renewed(self, rejected_token: str | None) -> str | None:
        with self._renewing:
            if self._token == rejected_token:
                self._token = self._model.token_provider()
            return self._token

    def _send(self, body: bytes, request_id: str, token: str | None) -> bytes:
        headers = {"Content-Type": "application/json", REQUEST_ID: request_id}
        request = urllib.request.Request(
            f"{self._model.url}:generateContent", body, headers
        )
        if token:
            # Avoid leaking the token to another host on a redirect.
            request.add_unredirected_header("Authorization", f"Bearer {token}")
        return self._model.transport(request)


DRY_RUN_MODEL = HostedModel(
    "https://model.invalid/dry-run", transport=dry_run, max_calls=None
)


def configured_model(spark: SparkSession) -> HostedModel:
    """Return a model with the session's URL and concurrency limit, or a dry run if no URL is set."""
    url = spark.conf.get(URL_SETTING, None)
    max_calls = int(spark.conf.get(MAX_CALLS_SETTING, str(DEFAULT_MAX_CALLS)))
    return HostedModel(url, max_calls=max_calls) if url else DRY_RUN_MODEL


def open_model(address: str) -> TextModel:
    """Return the hosted model at an HTTPS URL, or the 'rules' or 'dry-run' stub."""
    stubs = {"rules": RuleModel(), "dry-run": DRY_RUN_MODEL}
    if address in stubs:
        return stubs[address]
    if not address.startswith("https://"):
        raise ValueError(
            f"{address!r} is neither an HTTPS URL nor one of {list(stubs)}"
        )
    return HostedModel(address)


def build_request_body(prompt: str) -> dict:
    """Build a prompt's request body, with the system instruction, decoding and safety settings."""
    return {
        "systemInstruction": {"parts": [{"text": SYSTEM_INSTRUCTION}]},
        "contents": [{"role": "user", "parts": [{"text": prompt}]}],
        "generationConfig": DECODING,
        "safetySettings": [
            {"category": category, "threshold": HARM_THRESHOLD}
            for category in HARM_CATEGORIES
        ],
    }


def parse_prompt_measures(request: urllib.request.Request) -> tuple[int, float | None]:
    """Parse the prompt's step count and glucose level (None if unknown), for fake services."""
    prompt = json.loads(request.data)["contents"][0]["parts"][0]["text"]
    glucose, steps = re.search(_PROMPT_MEASURES_PATTERN, prompt).groups()
    return int(steps), None if glucose == UNKNOWN_LEVEL else float(glucose)


def build_response_body(text: str | None) -> dict:
    """Build a fake service's response body containing `text`, or a refusal if it is None."""
    return {"candidates": [{"content": {"parts": [{"text": text}]}}] if text else []}


def extract_reply_text(response: dict) -> str | None:
    """Return the text of the response's first candidate, or None if there is no text."""
    candidate = (response.get("candidates") or [{}])[0]
    parts = candidate.get("content", {}).get("parts", [])
    return "".join(part.get("text", "") for part in parts) or None


def _is_retryable(error: OSError) -> bool:
    """Return True for transport errors, throttling (429) and server errors (5xx)."""
    if not isinstance(error, HTTPError):
        return True
    return error.code == HTTPStatus.TOO_MANY_REQUESTS or error.code >= 500
