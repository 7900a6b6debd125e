"""Token ids of whole texts for a stored tokenizer.

Byte-level BPE files of the ``tokenizers`` library are loaded into
``tiktoken``, which gives the same ids several times faster; other files are
run by ``tokenizers`` itself. Special strings that a text spells out become
their special ids, as is the default of ``tokenizers``.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np

BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_model(path: str) -> tuple[dict[bytes, int], dict[str, int]] | None:
    """Token bytes with their ids, and special strings with theirs.

    None unless the file is a plain byte-level BPE whose ids follow the order
    of its merges, which is what makes an id usable as a merge rank.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    model, split = stored["model"], stored.get("pre_tokenizer") or {}
    if (model.get("type") != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space")
            or not split.get("use_regex", True) or stored.get("normalizer")):
        return None
    alphabet = byte_alphabet()
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    ids = {bytes(alphabet[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    merged = [model["vocab"]["".join(pair)] for pair in pairs]
    plain = all(bytes([b]) in ids for b in range(256)) and merged == sorted(set(merged))
    return (ids, special) if plain else None


@lru_cache(maxsize=4)
def encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, without begin or end tokens."""
    model = byte_level_model(path)
    if model:
        import tiktoken

        encoding = tiktoken.Encoding(path, pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=model[0],
                                     special_tokens=model[1])

        def encode(text: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # it gives up on about a million white-space characters in a row
                return plain_encoder(path)(text)
        return encode
    return plain_encoder(path)


@lru_cache(maxsize=4)
def plain_encoder(path: str) -> Callable[[str], np.ndarray]:
    """The same for any file, run by ``tokenizers``."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
