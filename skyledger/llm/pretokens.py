"""Splitting text for byte-level BPE vocabularies.

The vocabularies split text by a pattern before merging bytes. No match of
that pattern reaches across white space, apart from the one space that leads a
word, so text is first cut at white space with a plain pattern. The resulting
chunks repeat often and can be cached whole; the full pattern only runs on
chunks not seen before.
"""

from __future__ import annotations

import re

import regex

# Code points with the Unicode property White_Space.
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

CHUNK = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")

# The split pattern published with the vocabularies, its white space spelled out.
PRETOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+".replace(
        r"[^\s", f"[^{WHITE_SPACE}"
    )
    .replace(r"\s", f"[{WHITE_SPACE}]")
    .replace(r"\S", f"[^{WHITE_SPACE}]")
)
