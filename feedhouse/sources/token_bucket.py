"""Per-task rate limiting for calls to external services."""

from collections.abc import Callable


class TokenBucket:
    """Rate limiter allowing ``rate`` calls per second, with a capacity of ``burst`` tokens.

    The bucket starts empty, so consecutive tasks cannot collectively exceed the rate limit.
    """

    def __init__(
        self,
        rate: float,
        clock: Callable[[], float],
        wait: Callable[[float], None],
        burst: int = 1,
    ):
        self._interval = 1 / rate
        self._clock = clock
        self._wait = wait
        self._burst = burst
        self._empty_at = clock()

    def take(self) -> None:
        """Block until a token is available, then consume it."""
        now = self._clock()
        self._empty_at = (
            max(self._empty_at, now - self._burst * self._interval) + self._interval
        )
        if self._empty_at > now:
            self._wait(self._empty_at - now)
