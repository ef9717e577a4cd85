"""Compile a BPE vocabulary into a deterministic transducer that emits token counts.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). A nondeterministic automaton can
therefore read a word by hypothesizing token boundaries, and exactly one hypothesis is accepted.
Weighted subset construction (Mohri, 1997) determinizes it: a state is the set of active hypotheses,
each with a residual token count, and a transition emits the count common to all of them. The full
automaton has millions of states, so they are built lazily, as in regular expression engines.

A symbol is a byte value, plus ``WORD_END`` if it is the last byte of a word.
"""

from dataclasses import dataclass

import numpy as np

WORD_END = 256
SYMBOL_BITS = 9
START = 0
ROOT = 0
NO_TOKEN = -1
CACHE_BITS = 21
# Above this many states (about 300 bytes each), a task discards and rebuilds its transducer.
MAX_STATES = 250_000

# (trie node within the current token, previous token, count of tokens not yet emitted)
Hypothesis = tuple[int, int, int]


@dataclass(frozen=True)
class MergeRules:
    """BPE merge rules and a trie of the tokens they can produce.

    Token ids are assigned in creation order: base symbols first, then one per merge.
    """

    merged: dict[tuple[int, int], int]
    parts: list[tuple[int, int] | None]
    children: list[dict[int, int]]
    token_at: list[int]

    @classmethod
    def compile(cls, model: dict) -> "MergeRules":
        """Compile the ``model`` section of a tokenizer file."""
        alphabet = _bytes_to_unicode()
        base_pieces = alphabet + [
            char + model["end_of_word_suffix"] for char in alphabet
        ]
        if not all(piece in model["vocab"] for piece in base_pieces):
            raise ValueError(
                "The vocabulary must hold every byte, within a word and at its end"
            )
        token_ids = {piece: symbol for symbol, piece in enumerate(base_pieces)}
        token_symbols = {symbol: (symbol,) for symbol in token_ids.values()}
        rules = cls({}, [None] * len(base_pieces), [{}], [NO_TOKEN])
        for left, right in model["merges"]:
            if (
                left not in token_ids
                or right not in token_ids
                or left + right in token_ids
            ):
                raise ValueError("Each merge must make a new token from earlier ones")
            a, b = pair = token_ids[left], token_ids[right]
            token = token_ids[left + right] = len(rules.parts)
            if a in token_symbols and b in token_symbols and rules.may_follow(a, b):
                token_symbols[token] = token_symbols[a] + token_symbols[b]
            rules.merged[pair] = token
            rules.parts.append(pair)
        for token, symbols in token_symbols.items():
            rules._insert(token, symbols)
        return rules

    def may_follow(self, left: int, right: int) -> bool:
        """Return True if no merge would join the two tokens, or their parts, across the boundary.

        Merges are undone in reverse order. Ties between equal merges go to the leftmost.
        """
        rank_limit = len(self.parts)
        while self.merged.get((left, right), rank_limit) >= rank_limit:
            if left > right and (parts := self.parts[left]):
                rank_limit, left = left, parts[1]
            elif parts := self.parts[right]:
                rank_limit, right = right + 1, parts[0]
            else:
                return True
        return False

    def advance(
        self, hypotheses: tuple[Hypothesis, ...], symbol: int
    ) -> tuple[tuple[Hypothesis, ...], int]:
        """Consume ``symbol`` and return the active hypotheses and the emitted token count."""
        active, completed = [], None
        for node, prev_token, pending in hypotheses:
            if (child := self.children[node].get(symbol)) is None:
                continue
            if self.children[child]:
                active.append((child, prev_token, pending))
            token = self.token_at[child]
            if (
                not completed
                and token != NO_TOKEN
                and self.may_follow(prev_token, token)
            ):
                completed = ROOT, token if symbol < WORD_END else NO_TOKEN, pending + 1
        active.append(completed)
        if emitted := min([pending for _, _, pending in active]):
            active = [
                (node, last_token, pending - emitted)
                for node, last_token, pending in active
            ]
        return tuple(active), emitted

    def _insert(self, token: int, symbols: tuple[int, ...]) -> None:
        node = ROOT
        for symbol in symbols:
            node = self.children[node].setdefault(symbol, len(self.children))
            if node == len(self.children):
                self.children.append({})
                self.token_at.append(NO_TOKEN)
        self.token_at[node] = token


class Transducer:
    """A per-task transducer with lazily built states and a fixed-size transition cache."""

    def __init__(self, rules: MergeRules):
        self._rules = rules
        self._states: list[tuple[Hypothesis, ...]] = [((ROOT, NO_TOKEN, 0),)]
        self._numbers = {self._states[START]: START}
        self._keys = np.full(1 << CACHE_BITS, -1)
        self._moves = np.zeros(1 << CACHE_BITS, np.int64)

    def is_full(self) -> bool:
        """Return True if the transducer should be replaced to bound memory usage."""
        return len(self._states) > MAX_STATES

    def run(
        self,
        symbols: np.ndarray,
        states: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process spans of ``symbols`` in lockstep and return their final states and token counts."""
        order = np.argsort(starts - ends)
        offsets = starts[order]
        states = states[order]
        token_counts = np.zeros(len(order), np.int64)
        neg_lengths = (starts - ends)[order]
        for step in range(-neg_lengths.min(initial=0)):
            active = slice(np.searchsorted(neg_lengths, -step))
            transitions = self._look_up(
                states[active] << SYMBOL_BITS | symbols[offsets[active] + step]
            )
            states[active] = transitions >> 16
            token_counts[active] += transitions & 0xFFFF
        inverse_order = np.argsort(order)
        return states[inverse_order], token_counts[inverse_order]

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        slots = _cache_slots(keys)
        transitions = self._moves[slots]
        cache_misses = np.flatnonzero(self._keys[slots] != keys)
        if len(cache_misses):
            new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
            new_transitions = np.array([self._build(key) for key in new_keys.tolist()])
            transitions[cache_misses] = new_transitions[inverse]
            slots, first_idx = np.unique(_cache_slots(new_keys), return_index=True)
            self._keys[slots], self._moves[slots] = (
                new_keys[first_idx],
                new_transitions[first_idx],
            )
        return transitions

    def _build(self, key: int) -> int:
        """Build a transition, packed as ``next_state << 16 | emitted``."""
        state, symbol = divmod(key, 1 << SYMBOL_BITS)
        hypotheses, emitted = self._rules.advance(self._states[state], symbol)
        next_state = self._numbers.setdefault(hypotheses, len(self._states))
        if next_state == len(self._states):
            self._states.append(hypotheses)
        return next_state << 16 | emitted


def _cache_slots(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) * 0x9E3779B97F4A7C15 >> 64 - CACHE_BITS).view(np.int64)


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level BPE alphabet. Space and non-printable bytes map to U+0100 onwards."""
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]
