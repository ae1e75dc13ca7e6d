"""A circuit breaker that distinguishes model outages from rejected requests.

Exception types are unreliable: an out-of-memory model and an oversized input may raise the same
error. After a failure, the breaker sends known-good trial requests as a health check. If one
succeeds, the batch contains bad requests. Otherwise the circuit opens for the rest of the task.
"""

import time
from collections.abc import Callable, Hashable, Sequence
from itertools import batched, cycle
from typing import Any
from urllib.error import HTTPError

# Backoff in seconds before the second and third attempts.
RETRY_WAITS = (0.25, 1.0)
# HTTP status codes indicating that the service rejected the request itself.
REJECTION_STATUS_CODES = (400, 413, 422)

Outcome = dict[str, Any]
"""Either an ``answer`` or a ``failure`` with a ``cause``, ``detail`` and ``outage`` flag."""


def _failure_outcome(error: Exception, outage: bool) -> Outcome:
    return {
        "failure": {
            "cause": type(error).__name__,
            "detail": str(error),
            "outage": outage,
        }
    }


def _is_connection_error(error: Exception) -> bool:
    is_rejected = isinstance(error, HTTPError) and error.code in REJECTION_STATUS_CODES
    return isinstance(error, OSError) and not is_rejected


class CircuitBreaker:
    """Sends a single task's requests to a model in batches of ``size``."""

    def __init__(
        self,
        model: Callable[[Sequence], Sequence],
        trials: Sequence[Hashable],
        size: int,
        wait: Callable[[float], None] = time.sleep,
    ):
        self._model = model
        self._trials = trials
        self._size = size
        self._wait = wait
        self._outage: Outcome | None = None

    def ask(self, requests: Sequence[Hashable]) -> list[Outcome]:
        """Return the outcome of each request. Duplicates within the list are sent only once."""
        outcomes = {}
        for batch in batched(dict.fromkeys(requests), self._size):
            outcomes.update(zip(batch, self._settle(batch, is_whole=True), strict=True))
        return [outcomes[request] for request in requests]

    def _settle(self, batch: tuple, is_whole: bool = False) -> list[Outcome]:
        """Send a batch, bisecting it on failure to isolate the bad requests.

        A request is marked as rejected only if it fails both before and after a successful health
        check, so an outage that starts or ends midway is not mistaken for a rejection.
        """
        check_health = is_whole or len(batch) == 1
        if not self._outage:
            try:
                return self._call(batch, RETRY_WAITS if check_health else ())
            except Exception:
                if check_health:
                    self._test()
        if self._outage:
            return [self._outage] * len(batch)
        if mid := len(batch) // 2:
            return self._settle(batch[:mid]) + self._settle(batch[mid:])
        try:
            return self._call(batch)
        except Exception as error:
            return [_failure_outcome(error, outage=False)]

    def _test(self) -> None:
        for delay, trial in zip((0, *RETRY_WAITS), cycle(self._trials)):
            self._wait(delay)
            try:
                self._call((trial,))
                return
            except Exception as error:
                outage = _failure_outcome(error, outage=True)
        self._outage = outage

    def _call(self, batch: tuple, retry_delays: Sequence[float] = ()) -> list[Outcome]:
        """Return one answer per request, retrying connection errors after each delay."""
        try:
            return [
                {"answer": answer}
                for _, answer in zip(batch, self._model(batch), strict=True)
            ]
        except Exception as error:
            if not retry_delays or not _is_connection_error(error):
                raise
        self._wait(retry_delays[0])
        return self._call(batch, retry_delays[1:])
