"""Regex patterns whose letter, digit and whitespace classes match the Unicode version tiktoken was built with.

Regex engines use different Unicode versions and disagree on thousands of characters. Token ids are only comparable
if texts are split identically, so the three classes are extracted from tiktoken's engine as explicit ranges.
"""

import re
import sys

import numpy as np
import tiktoken

_CLASS_PATTERN = r"\\p\{\w+\}|\\s"
_SURROGATES = range(0xD800, 0xE000)


def compile_expanded_pattern(pattern: str) -> re.Pattern:
    r"""Compile a pattern, expanding ``\p{...}``, ``\s`` and ``\S`` (alone or in brackets) to code point ranges."""
    pattern = pattern.replace(r"\S", r"[^\s]")
    all_chars = (
        np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
        .tobytes()
        .decode("utf-32-le")
    )
    ranges = {
        name: _get_class_ranges(name, all_chars)
        for name in set(re.findall(_CLASS_PATTERN, pattern))
    }
    bracketed = re.sub(
        rf"(\[.*?\])|{_CLASS_PATTERN}",
        lambda match: match[1] or f"[{match[0]}]",
        pattern,
    )
    return re.compile(re.sub(_CLASS_PATTERN, lambda match: ranges[match[0]], bracketed))


def _get_class_ranges(name: str, characters: str) -> str:
    """Return a class's code point ranges, using an encoding without merges that emits only the matched bytes."""
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        name, pat_str=name, mergeable_ranks=single_bytes, special_tokens={}
    )
    code_points = np.frombuffer(
        bytes(encoding.encode_ordinary(characters)).decode().encode("utf-32-le"), "<u4"
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
