"""Byte-level BPE token ids of whole texts.

The vocabulary comes from a `tokenizers` JSON file.  The merging itself runs in
`tiktoken`, which gives the same ids several times faster.
"""

from __future__ import annotations

import os
import re
from array import array

#: Split pattern of the byte-level vocabularies: words, numbers and other signs
#: with the space before them, then white space.
PIECES = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
SPLIT = PIECES + r"|\s+(?!\S)|\s+"
#: The same for texts without runs of white space; it needs no look-ahead, which
#: makes it a third faster.
SPLIT_SINGLE = PIECES + r"|\s"
RUN = re.compile(r"\s\s")


def _letter_bytes() -> dict[str, int]:
    """The byte behind each visible character of a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Encoder:
    """Token ids of a text as the `tokenizers` library gives them.

    Added tokens of the vocabulary, such as `<|endoftext|>`, are recognised where a
    text holds them; none are put around it."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        source = Tokenizer.from_file(path)
        added = {t.content: i for i, t in source.get_added_tokens_decoder().items()}
        self._added = added
        longest_first = sorted(added, key=len, reverse=True)
        self._split = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")").split
        letters = _letter_bytes()
        ranks = {
            bytes(letters[c] for c in token): i
            for token, i in source.get_vocab().items()
            if token not in added
        }
        self._encode, self._encode_single = (
            tiktoken.Encoding(
                os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            ).encode_ordinary
            for pattern in (SPLIT, SPLIT_SINGLE)
        )

    def __call__(self, text: str | None) -> array:
        """Ids of one text; a null has none."""
        ids = array("I")
        if text and any(token in text for token in self._added):
            for i, part in enumerate(self._split(text)):
                ids.extend([self._added[part]] if i % 2 else self._ordinary(part))
        elif text:
            ids.extend(self._ordinary(text))
        return ids

    def _ordinary(self, text: str) -> list[int]:
        return (self._encode if RUN.search(text) else self._encode_single)(text)


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def default_tokenizer() -> str:
    """`byte_bpe_50k.json` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
