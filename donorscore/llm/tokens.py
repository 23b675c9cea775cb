"""Token ids of whole texts, by the ``tokenizers`` library.

Encoding a corpus word by word as it comes repeats the same work: most words were seen before. A
``TextEncoder`` cuts a text where the tokenizer always cuts, encodes each new piece once with the
library, and joins remembered ids for the rest. The ids are those of encoding the text in one go.
Given many texts, it looks each different word up once for all of them.

The tokenizer file is read where the job starts and travels with it, so executors need no copy.
"""

from __future__ import annotations

import array
import codecs
import os
import re
import sys
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_BYTES = 4
# Pieces remembered per Python worker, about 200 bytes each; older ones make room.
REMEMBERED_PIECES = 1_000_000
# Of words behind a space, which are looked up for many texts at once, fewer will do.
REMEMBERED_WORDS = 600_000
# Texts are encoded together up to about so many characters, and new words up to so many.
CHARACTERS_AT_ONCE = 2_000_000
WORDS_AT_ONCE = 100

# Between characters that are not white space, a single space or newline.
_PIECE_STARTS = re.compile(r"(?<=\S)(?= \S)")
# White space other than single spaces and newlines between words, in the syntax of Arrow's functions.
_OTHER_SPACE = (
    r"(^|[ \n])([ \n]|$)|[\t\x0b\x0c\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
# A full stop or comma between a letter and a space is a piece of its own.
_WORD_END = r"([A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{24f}])([.,])( |$)"

# Byte-level vocabularies write each byte as a visible character: itself, or the next one from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_MARKED = {byte: 256 + k for k, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}
_BYTE_MARKS = "".join(chr(_MARKED.get(byte, byte)) for byte in range(256))
_SPACE_MARK = _BYTE_MARKS[ord(" ")]


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON text."""
    return Path(path).read_text(encoding="utf-8")


def id_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    packed = array.array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class _Remembered(dict):
    """Ids by piece of text: computed when missing, dropped when not asked for in a long time."""

    def __init__(self, compute, pieces: int = REMEMBERED_PIECES):
        self.compute, self.pieces, self.older = compute, pieces, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.pop(piece, None)
        if ids is None:
            ids = self.compute(piece)
        self.add(piece, ids)
        return ids

    def add(self, piece: str, ids: bytes) -> None:
        if len(self) >= self.pieces // 2:
            self.older = self.copy()
            self.clear()
        self[piece] = ids


class TextEncoder:
    """Encodes texts with a tokenizer that cuts at white space.

    Two kinds are told apart by a trial: tokenizers that drop spaces, and those that join a space to
    the word behind it. Special-token strings inside a text give the ids of these tokens, as the library
    has it by default; with ``special_as_text`` they are ordinary text.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = special_as_text
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.whole_tokens = [token.content for token in added if not (special_as_text and token.special)]
        self.plain = _Remembered(self._word)
        self.spaced = _Remembered(lambda word: self._word(word, " "), REMEMBERED_WORDS)
        self.drops_spaces = self._encode(" a") == self._encode("a")
        self.lowers_case = self._encode("A") == self._encode("a")
        vocabulary = self.tokenizer.get_vocab()
        self.starts_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.starts_word[[i for token, i in vocabulary.items() if token.startswith(_SPACE_MARK)]] = True

    def __call__(self, text: str) -> bytes:
        """The ids of ``text``, each as a little-endian unsigned 32-bit integer."""
        # Such a token may take white space along, so these few texts are encoded in one go.
        if any(token in text for token in self.whole_tokens):
            return self._encode(text)
        if self.drops_spaces:
            return b"".join(map(self.plain.__getitem__, text.replace("\n", " ").split(" ")))
        words = text.split()
        gaps = len(words) - 1
        single = gaps == text.count(" ") + text.count("\n") and gaps + sum(map(len, words)) == len(text)
        if not single:
            return b"".join(map(self.plain.__getitem__, _PIECE_STARTS.split(text)))
        lines = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            lines.append(self.plain[first] + b"".join(map(self.spaced.__getitem__, rest)))
        return self.plain["\n"].join(lines)

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text in turn, as a call with this text gives them."""
        if self.drops_spaces:
            yield from map(self, texts)
            return
        start = size = 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size >= CHARACTERS_AT_ONCE or end == len(texts):
                yield from self._encode_together(texts[start:end])
                start, size = end, 0

    def _encode_together(self, texts: list[str]) -> Iterator[bytes]:
        column = pa.array(texts, pa.large_string())
        apart = pc.match_substring_regex(column, _OTHER_SPACE)
        for token in self.whole_tokens:
            apart = pc.or_(apart, pc.match_substring(column, token))
        # A tab marks pieces without a space in front: the first of each line, and full stops and commas.
        lines = pc.replace_substring(pc.if_else(apart, "", column), "\n", " \n \t")
        lines = pc.replace_substring_regex(lines, _WORD_END, "\\1 \t\\2\\3")
        tab, nothing = pa.scalar("\t", pa.large_string()), pa.scalar("", pa.large_string())
        pieces = pc.split_pattern(pc.binary_join_element_wise(tab, lines, nothing), " ")
        words = pieces.flatten().dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = [self.plain[word.lstrip("\t")] if word[0] in "\t\n" else self.spaced.get(word) for word in different]
        self._learn([word for word, ids in zip(different, found, strict=True) if ids is None])
        found = [self.spaced[word] if ids is None else ids for word, ids in zip(different, found, strict=True)]
        ids = pa.array(found, pa.large_binary()).take(words.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(pieces.offsets, ids), pa.scalar(b"", pa.large_binary()))
        for text, alone, together in zip(texts, apart.to_pylist(), joined, strict=True):
            yield self(text) if alone else together.as_py()

    def _learn(self, words: list[str]) -> None:
        """Remember the new ones among these words without white space, many encoded in one call.

        Each has a space in front, whose mark begins an id: there the ids are cut again.
        """
        letters, others = [], []
        for word in words:
            if word not in self.spaced.older:
                seen = self._letters(word)
                (letters if seen else others).append((word, seen or word))
        for new, encode in ((letters, self._encode_letters), (others, self._encode)):
            for k in range(0, len(new), WORDS_AT_ONCE):
                part = new[k : k + WORDS_AT_ONCE]
                data = encode("".join([" " + seen for _, seen in part]))
                starts = (np.flatnonzero(self.starts_word[np.frombuffer(data, dtype="<u4")]) * ID_BYTES).tolist()
                # Were words joined by the tokenizer, there would be fewer starts; they are then encoded one by one.
                if len(starts) == len(part):
                    for (word, _), start, end in zip(part, starts, [*starts[1:], len(data)], strict=True):
                        self.spaced.add(word, data[start:end])

    def _encode_letters(self, text: str) -> bytes:
        """The ids of words of letters by the vocabulary alone, which spares most of the library's steps."""
        marked, _ = codecs.charmap_decode(text.encode(), "strict", _BYTE_MARKS)
        return id_bytes([token.id for token in self.tokenizer.model.tokenize(marked)])

    def _encode(self, text: str) -> bytes:
        return id_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _letters(self, word: str) -> str:
        """The word as the vocabulary sees it, or nothing unless it is all letters then."""
        if self.lowers_case:
            word = word.lower() if word.isascii() else self.tokenizer.normalizer.normalize_str(word)
        return word if word.isalpha() and max(word) < "\u0800" else ""

    def _word(self, word: str, space: str = "") -> bytes:
        # A full stop or comma behind letters is a piece of its own, so words share their ids.
        if word[-1:] in (".", ",") and self._letters(word[:-1]):
            return (self.spaced if space else self.plain)[word[:-1]] + self.plain[word[-1]]
        # Letters alone are one piece for the vocabulary.
        if letters := self._letters(word):
            return self._encode_letters(space + letters)
        return self._encode(space + word) if word else b""


@lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder per tokenizer and Python worker, so that its memory outlives a task."""
    return TextEncoder(tokenizer_json)
