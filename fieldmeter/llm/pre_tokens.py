"""Pre-tokenization: split texts into the pieces within which BPE merges are applied.

Letters and digits follow Unicode 16 to match tiktoken. The ``regex`` package uses newer Unicode
versions, which would split, and therefore encode, the same text differently.
"""

import pyarrow as pa
import pyarrow.compute as pc
import regex

from fieldmeter.llm.arrays import slice_by_bytes

# Pre-tokenization pattern used by the byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that are unassigned in Unicode 16 but are letters or numbers in newer versions.
NEWER_UNICODE_LETTERS = """
0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA
18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()
NEWER_UNICODE_NUMBERS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6".split()

_NEWER_UNICODE_RANGES = [
    "-".join(chr(int(bound, 16)) for bound in span.split("-"))
    for span in NEWER_UNICODE_LETTERS + NEWER_UNICODE_NUMBERS
]
_NEWER_UNICODE_PATTERN = f"[{''.join(_NEWER_UNICODE_RANGES)}]"
_NONCHARACTER = chr(0xFFFF)

# Split in small slices: as Python strings, pre-tokens use over ten times the memory of the source text.
_SLICE_BYTES = 64 << 10

_PRE_TOKENS_TYPE = pa.list_(pa.binary())


def split_texts(texts: pa.StringArray, pattern: regex.Pattern) -> pa.ListArray:
    """Return the matches of ``pattern`` in each text as UTF-8 bytes."""
    chunks = [
        _split_slice(text_slice, pattern)
        for text_slice in slice_by_bytes([texts], _SLICE_BYTES)
    ]
    return pa.chunked_array(chunks, _PRE_TOKENS_TYPE).combine_chunks()


def _split_slice(texts: pa.StringArray, pattern: regex.Pattern) -> pa.ListArray:
    newer_unicode_mask = pc.match_substring_regex(
        texts, _NEWER_UNICODE_PATTERN
    ).to_pylist()
    pre_tokens = [
        (
            _split_as_unassigned(text, pattern)
            if has_newer_unicode
            else pattern.findall(text, concurrent=False)
        )
        for text, has_newer_unicode in zip(
            texts.to_pylist(), newer_unicode_mask, strict=True
        )
    ]
    return pa.array(pre_tokens, _PRE_TOKENS_TYPE)


def _split_as_unassigned(text: str, pattern: regex.Pattern) -> list[str]:
    """Mask newer code points with a noncharacter before matching, then slice the original text at the match offsets."""
    return [
        text[match.start() : match.end()]
        for match in pattern.finditer(
            regex.sub(_NEWER_UNICODE_PATTERN, _NONCHARACTER, text)
        )
    ]
