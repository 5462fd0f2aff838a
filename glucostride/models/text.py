"""The text model interface and two deterministic stub implementations."""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from glucostride.functions.measures import ADVICE_HIGH, LOW


class TextModel(ABC):
    """Base class for models that generate recommendations. Pickled and sent to the executors.

    `inputs` lists the model's input columns, from 'prompt', 'total_steps' and 'avg_glucose'.
    `max_calls` limits concurrent requests across the whole job, regardless of cluster size.
    It is None for a model that runs in-process.
    """

    inputs: tuple[str, ...] = ("prompt",)
    max_calls: int | None = None

    @abstractmethod
    def connect(self) -> Callable[..., str | None]:
        """Create a client, once per task, and return a function that runs inference on one row.

        That function returns None if the model refuses, and may raise if the call fails.
        """

    def connect_counting(self) -> Callable[..., tuple[str | None, int]]:
        """Like `connect`, but the function also returns the number of attempts."""
        generate = self.connect()
        return lambda *inputs: (generate(*inputs), 1)


@dataclass(frozen=True)
class RuleModel(TextModel):
    """Returns a label like 'in_range_active', or refuses if the glucose level is unknown.

    The labels are placeholders, not medical advice. With `strict`, a negative step total raises
    an error, mimicking a service that validates its input.
    """

    strict: bool = False
    inputs = ("total_steps", "avg_glucose")

    def connect(self) -> Callable[..., str | None]:
        return self.reply

    def reply(self, total_steps: int | None, avg_glucose: float | None) -> str | None:
        steps = total_steps or 0
        if self.strict and steps < 0:
            raise ValueError("a step total can't be negative")
        if not avg_glucose or not math.isfinite(avg_glucose):
            return None
        band = (
            "low"
            if avg_glucose < LOW
            else "high" if avg_glucose > ADVICE_HIGH else "in_range"
        )
        return f"{band}_active" if steps > 0 else f"{band}_idle"


class EchoModel(TextModel):
    """Echoes its inputs, e.g. '35@101', so each reply can be traced to its input row."""

    inputs = ("total_steps", "avg_glucose")

    def connect(self) -> Callable[..., str | None]:
        return (
            lambda total_steps, avg_glucose: f"{total_steps}@{math.floor(avg_glucose)}"
        )
