"""Token ids of Arrow text batches under a byte-level BPE tokenizer file.

Most words of a corpus repeat, and a token never reaches across the space in
front of a word.  So texts are cut there, every distinct piece is encoded
once, and the ids are laid out for all occurrences.  Texts with white space
that does not part words one by one are encoded whole.

The pieces are merged by tiktoken, which takes the vocabulary's ids as merge
ranks; a tokenizer file whose merges are in another order is refused.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SPACE = r"[\s\x0B\x1C-\x1F\x{85}\pZ]"
# A space between white space, or white space after which a text ends: where a cut could fall inside a token.
_UNEVEN = rf"{_SPACE} ({_SPACE}|$)"
_PIECES_PER_CALL = 2000


def _byte_of_symbol() -> dict[str, int]:
    """The byte that every symbol of a byte-level vocabulary stands for."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def load_encoder(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a tokenizer file and the length in bytes of every token."""
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    special = {t["content"]: t["id"] for t in described["added_tokens"]}
    vocabulary = described["model"]["vocab"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in described["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"the merges of {path} are not in the order of their ids")
    symbols = _byte_of_symbol()
    ranks = {bytes(symbols[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    lengths = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
    for token, i in ranks.items():
        lengths[i] = len(token)
    for token, i in special.items():
        lengths[i] = len(token.encode())
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special), lengths


def _encode_each(encoder: tiktoken.Encoding, texts: list[str]) -> list[np.ndarray]:
    return [np.array(encoder.encode(t, allowed_special="all", disallowed_special=()), np.int32) for t in texts]


def _encode_joined(encoder: tiktoken.Encoding, lengths: np.ndarray, pieces: list[str]) -> list[np.ndarray]:
    """Ids of pieces that each start with a space and another character, encoded many at a time."""
    out: list[np.ndarray] = []
    for at in range(0, len(pieces), _PIECES_PER_CALL):
        group = pieces[at:at + _PIECES_PER_CALL]
        (ids,) = _encode_each(encoder, ["".join(group)])
        ends = np.cumsum([len(p.encode()) for p in group])
        out += np.split(ids, np.searchsorted(np.cumsum(lengths[ids]), ends)[:-1] + 1)
    return out


def token_ids(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and ids of all texts; a NULL or empty text has no token."""
    encoder, lengths = load_encoder(path)
    texts = pc.fill_null(texts, "")
    uneven = pc.match_substring_regex(texts, _UNEVEN).to_numpy(zero_copy_only=False)
    whole = _encode_each(encoder, texts.filter(pa.array(uneven)).to_pylist())
    parts = pc.split_pattern(pc.if_else(pa.array(uneven), "", texts), " ")
    offsets = parts.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    flat = parts.flatten().dictionary_encode()
    pieces = flat.dictionary.to_pylist()
    codes = flat.indices.to_numpy().astype(np.int64)
    heads = offsets[:-1]

    # A text's first piece has no space in front; a piece that is blank at its start is encoded alone.
    plain = [i for i, p in enumerate(pieces) if p and not p[0].isspace()]
    blank = [i for i, p in enumerate(pieces) if not p or p[0].isspace()]
    first, head_codes = np.unique(codes[heads], return_inverse=True)
    encoded = _encode_joined(encoder, lengths, [" " + pieces[i] for i in plain])
    encoded += _encode_each(encoder, [" " + pieces[i] for i in blank])
    encoded += _encode_each(encoder, [pieces[i] for i in first])
    place = np.empty(len(pieces), np.int64)
    place[plain + blank] = np.arange(len(pieces))
    rows = place[codes]
    rows[heads] = len(pieces) + head_codes
    encoded += whole
    rows[heads[uneven]] = len(encoded) - len(whole) + np.arange(len(whole))

    sizes = np.array([len(e) for e in encoded], np.int64)
    starts = np.cumsum(sizes) - sizes
    counts = sizes[rows]
    ends = np.concatenate([[0], np.cumsum(counts)])
    source = np.arange(ends[-1]) + np.repeat(starts[rows] - ends[:-1], counts)
    return ends[offsets], np.concatenate(encoded)[source] if len(encoded) else np.empty(0, np.int32)
