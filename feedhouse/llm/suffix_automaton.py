"""Suffix automaton over a shard of word sequences (Blumer et al., 1985)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedhouse.functions.arrays import to_list_array
from feedhouse.llm.words import TextUnits


def build_automaton(texts: TextUnits, text_ids: np.ndarray) -> bytes:
    """Build a serialized :class:`SuffixAutomaton`. ``texts`` must be sorted by ascending id."""
    separator = len(texts.distinct)
    transitions, links, lengths, first_ends = _build_states(
        np.insert(texts.ids, texts.firsts, separator).tolist()
    )
    arrays = {
        "words": texts.distinct,
        "degrees": np.array([len(edges) for edges in transitions], np.int32),
        "symbols": np.array(
            [symbol for edges in transitions for symbol in edges], np.int32
        ),
        "targets": np.array(
            [target for edges in transitions for target in edges.values()], np.int32
        ),
        "links": np.array(links, np.int32),
        "lengths": np.array(lengths, np.int32),
        "earliest": np.repeat(text_ids, texts.counts + 1)[first_ends],
    }
    table = pa.table(
        {name: to_list_array(array, [len(array)]) for name, array in arrays.items()}
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


class SuffixAutomaton:
    """Accepts every word-level substring of a shard's texts and tracks the first text containing it.

    The alphabet consists of the shard's word indices, then a text separator, then an
    out-of-vocabulary symbol that has no transitions. All substrings in a state have the same end
    positions, so one ``earliest`` text id per state is enough.
    """

    def __init__(self, packed: bytes):
        table = pa.ipc.open_stream(packed).read_all()
        self._words, *int_arrays = (column[0].values for column in table.columns)
        degrees, symbols, targets, *state_arrays = (
            array.to_numpy() for array in int_arrays
        )
        self._width = len(self._words) + 2
        edge_keys = np.repeat(np.arange(len(degrees)), degrees) * self._width + symbols
        self._moves = dict(zip(edge_keys.tolist(), targets.tolist(), strict=True))
        self._links, self._lengths, self._earliest = (
            array.tolist() for array in state_arrays
        )

    def matching_statistics(self, texts: TextUnits, text_ids: np.ndarray) -> np.ndarray:
        """Return the length of the longest match ending at each word, among texts with a lower id.

        States reached only by later texts are treated as absent. Each word extends the match by at
        most one and each suffix link shortens it, so this runs in linear time.
        """
        get_transition = self._moves.get
        alphabet_size = self._width
        links = self._links
        lengths = self._lengths
        earliest = self._earliest
        vocab_ids = pc.index_in(texts.distinct, self._words.cast(texts.distinct.type))
        symbols = vocab_ids.fill_null(alphabet_size - 1).to_numpy()[texts.ids].tolist()

        match_lengths = []
        bounds = zip(
            text_ids.tolist(), texts.firsts.tolist(), texts.counts.tolist(), strict=True
        )
        for text_id, start, count in bounds:
            state = length = 0
            for symbol in symbols[start : start + count]:
                while True:
                    target = get_transition(state * alphabet_size + symbol)
                    if target and earliest[target] < text_id:
                        state, length = target, length + 1
                        break
                    if not state:
                        break
                    state = links[state]
                    length = lengths[state]
                match_lengths.append(length)
        return np.array(match_lengths, np.int64)


def _build_states(
    symbols: list[int],
) -> tuple[list[dict[int, int]], list[int], list[int], list[int]]:
    """Return the transitions, suffix link, length and first end position of each state."""
    transitions = [{}]
    links = [-1]
    lengths = [0]
    first_ends = [0]
    last = 0
    for position, symbol in enumerate(symbols):
        state, last = last, len(transitions)
        transitions.append({})
        links.append(0)
        lengths.append(position + 1)
        first_ends.append(position)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = links[state]
        if state < 0:
            continue
        target = links[last] = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            first_ends.append(first_ends[target])
            links[target] = links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = links[state]
    return transitions, links, lengths, first_ends
