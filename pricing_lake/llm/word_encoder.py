"""Build a fast single-word encoder from a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
from pathlib import Path

from tiktoken import Encoding
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

_BYTE_LEVEL_PRETOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}


def load_word_encoder(path: str) -> Encoding:
    """Load an encoder that maps each pre-token to the same ids as the tokenizer at ``path``.

    Using token ids as merge ranks is several times faster than applying a merge list. The two are
    equivalent if ids increase along the list and every token encodes to itself. Raises
    ``ValueError`` if that does not hold, or if the file normalizes or pre-tokenizes differently.
    """
    tokenizer = Tokenizer.from_str(Path(path).read_text("utf-8"))
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        config["normalizer"]
        or not pre_tokenizer.items() >= _BYTE_LEVEL_PRETOKENIZER.items()
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")

    merged_ids = {
        left + right: model["vocab"][left + right] for left, right in model["merges"]
    }
    is_sorted = list(merged_ids.values()) == sorted(merged_ids.values())
    if not is_sorted or any(
        len(tokenizer.model.tokenize(token)) > 1 for token in merged_ids
    ):
        raise ValueError(f"the ids of {path} are not the ranks of its merges")

    char_to_byte = _bytes_by_character()
    token_ids = {
        character: model["vocab"][character] for character in char_to_byte
    } | merged_ids
    ranks = {
        bytes(map(char_to_byte.get, token)): rank for token, rank in token_ids.items()
    }
    return Encoding(
        "words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}
    )


def _bytes_by_character() -> dict[str, int]:
    """Map each character of the byte-level BPE alphabet to its byte value.

    Printable bytes represent themselves; the rest use consecutive code points from U+0100.
    """
    characters = sorted(ByteLevel.alphabet())
    printable = [ord(character) for character in characters if ord(character) < 256]
    return dict(zip(characters, printable + sorted(set(range(256)) - set(printable))))
