"""Encoding whole texts with a tokenizer file, by the fastest way that gives exactly the library's ids.

* Byte-level vocabularies whose ids follow the order of their merges are encoded by rank, which takes about a
  third of the time.
* Where the tokenizer's own splitting rule never merges across the start of a spaced word, texts are cut there and
  each distinct piece is encoded once per Python worker.
* Other tokenizers, and texts that hold special tokens, get the library's own encoder.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

#: How byte-level tokenizers cut a text before they merge bytes.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pieces remembered per worker. The memory is emptied when full; results do not depend on it.
REMEMBERED = 1_200_000

#: Cutting before the middle space here could split one run of white space into other tokens than the whole has.
_WIDE_GAP = re.compile(r"\s \s")
#: Runs of white space this long exhaust the stack of the encoder by rank.
_LONG_GAP = re.compile(r"\s{2000}")
_GPT_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class Encoder:
    """Token ids, or their number, of whole texts, without added begin or end tokens."""

    def __init__(self, path: str):
        self._special: list[str] = []
        self._splits = False
        self._by_rank = None
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._encode = lambda texts: model.encode(texts, add_bos=False, add_eos=False)
        else:
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(path)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            spec = json.loads(tokenizer.to_str())
            self._special = [token["content"] for token in spec["added_tokens"]]
            self._splits = _cuts_before_words(spec)
            self._by_rank = _rank_encoder(spec)
            self._encode = lambda texts: [
                e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ]
        self._known: dict[Callable, dict] = {}

    def ids(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        return self._each(texts, _as_bytes, b"".join)

    def counts(self, texts: list[str]) -> list[int]:
        """Each text's number of tokens."""
        return self._each(texts, len, sum)

    def _each(self, texts: list[str], value: Callable, total: Callable) -> list:
        if self._by_rank:
            return [value(self._ranked(text)) for text in texts]
        known = self._known.setdefault(value, {})
        cut = [self._pieces(text) for text in texts]
        missing = list({piece for pieces in cut for piece in pieces if piece not in known})
        if len(known) + len(missing) > REMEMBERED:
            known.clear()
            missing = list({piece for pieces in cut for piece in pieces})
        known.update(zip(missing, map(value, self._encode(missing))) if missing else ())
        return [total(map(known.__getitem__, pieces)) for pieces in cut]

    def _ranked(self, text: str) -> list[int]:
        if self._has_special(text) or _LONG_GAP.search(text):
            return self._encode([text])[0]
        return self._by_rank(text)

    def _has_special(self, text: str) -> bool:
        return any(token in text for token in self._special)

    def _pieces(self, text: str) -> list[str]:
        if not self._splits or _WIDE_GAP.search(text) or self._has_special(text):
            return [text]
        return text.replace(" ", "\0 ").split("\0") if "\0" not in text else [text]


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    return Encoder(path)


def _as_bytes(ids: list[int]) -> bytes:
    return np.asarray(ids, "<u4").tobytes()


def _cuts_before_words(spec: dict) -> bool:
    """Whether the tokenizer always starts a new piece at a space that begins a word."""
    if spec["model"].get("dropout"):
        return False
    first = spec["pre_tokenizer"] or {}
    steps = first.get("pretokenizers") or [{}]
    pattern = (steps[0].get("pattern") or {}).get("Regex")
    return steps[0].get("type") == "Split" and pattern == _GPT_WORDS and steps[0]["invert"]


def _rank_encoder(spec: dict) -> Callable[[str], list[int]] | None:
    """An encoder that merges the neighbours whose joint bytes have the lowest id, if that equals the merge list."""
    model, first = spec["model"], spec["pre_tokenizer"] or {}
    plain = first.get("type") == "ByteLevel" and first["use_regex"] and not first["add_prefix_space"]
    if not plain or spec["normalizer"] or model["type"] != "BPE" or model.get("dropout") or model.get("ignore_merges"):
        return None
    special = {token["content"] for token in spec["added_tokens"]}
    letters = _byte_letters()
    if not all(letters.keys() >= set(token) for token in model["vocab"] if token not in special):
        return None
    as_bytes = lambda token: bytes(letters[letter] for letter in token)
    ranks = {as_bytes(token): number for token, number in model["vocab"].items() if token not in special}
    merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
    if not merges_follow_ranks([(as_bytes(left), as_bytes(right)) for left, right in merges], ranks):
        return None
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def merges_follow_ranks(merges: list[tuple[bytes, bytes]], ranks: dict[bytes, int]) -> bool:
    """Whether merging by rank never joins a pair that the merge list lacks.

    No merge crosses the ends of a token before the token is made, so it is enough that the bytes of every token,
    alone, come down to the two parts of its own merge.
    """
    numbers = [ranks.get(left + right, -1) for left, right in merges]
    if len(ranks) != len(merges) + 256 or any(a >= b for a, b in zip(numbers, numbers[1:])):
        return False
    for (left, right), number in zip(merges, numbers):
        whole = left + right
        parts = [whole[i : i + 1] for i in range(len(whole))]
        while len(parts) > 2:
            joint = [ranks.get(a + b, number) for a, b in zip(parts, parts[1:])]
            at = joint.index(min(joint))
            if joint[at] >= number:
                return False
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        if parts != [left, right]:
            return False
    return True


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + place): byte for place, byte in enumerate(hidden)}
