"""The two models that enrichment calls. Both are plain functions over batches, run in tasks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Prompt(NamedTuple):
    """What the label model is asked about one post, and the reply that came with it, if any.

    ``choices`` repeats the ids of the body's three lists, for models that can be held to them.
    """

    instruction: str
    body: str
    choices: tuple[tuple[int, ...], ...]
    recorded_reply: str | None = None


Embedder = Callable[[Sequence[str]], Sequence[Sequence[float]]]
"""Takes texts and returns one vector for each."""

Completer = Callable[[Sequence[Prompt], float], Sequence[str | None]]
"""Takes prompts and a temperature and returns one reply for each."""


@dataclass(frozen=True)
class Models:
    """The models of a load. Without ``embed``, posts must bring an ``embedding`` of their own.

    Without ``exact_context``, the similar posts that the label model is shown for a very large
    account are found approximately. The answers of a model that has a name are kept from run to
    run, so the name must change whenever the model does.
    """

    complete: Completer
    embedding_size: int
    embed: Embedder | None = None
    exact_context: bool = True
    embedder_name: str | None = None
    labeller_name: str | None = None
