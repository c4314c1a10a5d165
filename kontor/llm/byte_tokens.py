"""A byte-level vocabulary file as a fast encoder that works on plain ranks.

The vocabulary's merges are numbered in the order of their tokens, so merging by the rank of the
joined bytes gives the ids that the file's own library gives.
"""

from __future__ import annotations

import json
from functools import lru_cache

from tiktoken import Encoding

from kontor.llm.token_counts import byte_symbols

# How a byte-level vocabulary cuts text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=1)
def byte_encoding(vocabulary: str) -> Encoding:
    """vocabulary: text of the JSON file. Special strings are plain text to encode_ordinary()."""
    spec = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in spec["model"]["vocab"].items()
             if token not in special}
    return Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
