"""Models served by Ollama. With a server on every executor, use ``http://localhost:11434``."""

import json
import urllib.request
from collections.abc import Callable, Sequence

from feedhouse import schemas
from feedhouse.models import Models, Prompt

TIMEOUT_SECONDS = 300


def post_json(url: str, payload: dict) -> dict:
    """POST ``payload`` as JSON and return the parsed response."""
    headers = {"Content-Type": "application/json"}
    request = urllib.request.Request(url, json.dumps(payload).encode(), headers)
    with urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS) as response:
        return json.load(response)


def _reply_schema(prompt: Prompt) -> dict:
    """Build a JSON schema that restricts the reply to the ids allowed for the post's account."""
    allowed_ids = zip(schemas.LABEL_IDS, prompt.choices, strict=True)
    properties = {name: {"enum": list(ids) or [None]} for name, ids in allowed_ids}
    return {"type": "object", "properties": properties, "required": list(properties)}


def ollama_models(
    server_url: str,
    embedding_model: str,
    chat_model: str,
    post: Callable[[str, dict], dict] = post_json,
    embedding_size: int | None = None,
) -> Models:
    """Create Ollama-backed models. If omitted, ``embedding_size`` is inferred with one request."""
    api = f"{server_url.rstrip('/')}/api"

    def embed(texts: Sequence[str]) -> list[list[float]]:
        return post(f"{api}/embed", {"model": embedding_model, "input": list(texts)})[
            "embeddings"
        ]

    def generate_reply(prompt: Prompt, temperature: float) -> str:
        request = {
            "model": chat_model,
            "system": prompt.instruction,
            "prompt": prompt.body,
            "format": _reply_schema(prompt),
            "stream": False,
            "options": {"temperature": temperature},
        }
        return post(f"{api}/generate", request)["response"]

    def complete(prompts: Sequence[Prompt], temperature: float) -> list[str]:
        return [generate_reply(prompt, temperature) for prompt in prompts]

    size = embedding_size or len(embed(["size"])[0])
    return Models(
        complete, size, embed, embedder_name=embedding_model, labeller_name=chat_model
    )
