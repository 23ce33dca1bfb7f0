"""A common interface for word-level encoding with tiktoken, Hugging Face tokenizers and SentencePiece.

A word is a span of text whose boundaries no token can cross, regardless of context: one pre-token, or
several when their boundaries cannot be detected from the bytes alone. The libraries split those further
internally, so a text's token ids are exactly the concatenated ids of its words. If a tokenizer
guarantees no such boundaries, the whole text is treated as one word.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable
from pathlib import Path
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from tillroll.llm.support.arrays import to_binary_array, flatten, is_whitespace

Value = TypeVar("Value")

# The pre-tokenization pattern for byte-level BPE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_UNICODE_WHITESPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

# SentencePiece represents a space with this character, and treats it as a space in the input.
_PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

# tiktoken's regex engine overflows its stack on very long runs of whitespace.
_LONG_WORD_CHARS = 100_000


class Tokenizer(Protocol):
    vocabulary_size: int

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of words, and return it with each text's offset into it."""

    def encode(self, word: bytes) -> list[int]:
        """Return the token ids of one word, without BOS or EOS tokens."""


class RankTokenizer:
    """Tokenizer for a ``.tiktoken`` file of merge ranks, using ``SPLIT_PATTERN`` and no special tokens."""

    def __init__(self, content: bytes):
        entries = (line.split() for line in content.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.vocabulary_size = max(self.ranks.values()) + 1
        self._encoding = self._with_pattern(SPLIT_PATTERN)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return _split_byte_level(texts)

    def encode(self, word: bytes) -> list[int]:
        text = word.decode()
        if len(text) < _LONG_WORD_CHARS:
            return self._encoding.encode_ordinary(text)
        no_split = self._with_pattern(r"[\s\S]+")
        return [
            token
            for piece in regex.findall(SPLIT_PATTERN, text)
            for token in no_split.encode_ordinary(piece)
        ]

    def _with_pattern(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )


class JsonTokenizer:
    """Tokenizer for a Hugging Face ``.json`` file. Special tokens in a text map to their ids (the library default)."""

    def __init__(self, content: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._model, self._letters = self._tokenizer.model, _ByteLevelLetterCache(
            self._tokenizer.pre_tokenizer
        )
        self._by_word = self._is_plain_byte_level(json.loads(content))

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return _split_byte_level(texts) if self._by_word else _no_split(texts)

    def encode(self, word: bytes) -> list[int]:
        """Encode a word. An alphabetic word is one pre-token and goes directly to the model, which is 4x as fast."""
        if self._by_word and (pre_token := self._letters.spell(word)):
            return [token.id for token in self._model.tokenize(pre_token)]
        return self._tokenizer.encode(word.decode(), add_special_tokens=False).ids

    def _is_plain_byte_level(self, config: dict) -> bool:
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        added_words, _ = _split_byte_level(
            pa.array([token["content"] for token in added_tokens], pa.string())
        )
        return (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and len(added_words) == len(added_tokens)
            and not any(
                token["rstrip"] or token["single_word"] for token in added_tokens
            )
            and not any(
                self._letters.spell(token["content"].encode()) for token in added_tokens
            )
        )


class _ByteLevelLetterCache(dict):
    """Lazy cache of the byte-level representation of each code point that the pre-tokenizer treats as a letter."""

    _SPACE, _NO_LETTER = "\N{LATIN CAPITAL LETTER G WITH DOT ABOVE}", " "

    def __init__(self, pre_tokenizer: tokenizers.pre_tokenizers.PreTokenizer):
        super().__init__()
        self._splitter = pre_tokenizer

    def __missing__(self, point: int) -> str:
        pre_tokens = self._splitter.pre_tokenize_str(f"a{chr(point)}")
        return self.setdefault(
            point, pre_tokens[0][0][1:] if len(pre_tokens) == 1 else self._NO_LETTER
        )

    def spell(self, word: bytes) -> str | None:
        """Return the byte-level representation of an alphabetic word with at most one leading space.

        Return None for any other word. ASCII letters map to themselves.
        """
        prefix, letters = (
            (self._SPACE, word[1:]) if word.startswith(b" ") else ("", word)
        )
        encoded = (
            letters.decode() if letters.isalpha() else letters.decode().translate(self)
        )
        return None if self._NO_LETTER in encoded else prefix + encoded


class PieceTokenizer:
    """Tokenizer for a SentencePiece ``.model`` file."""

    def __init__(self, content: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.vocabulary_size = self._processor.vocab_size()
        self.split = _split_at_spaces if self._starts_afresh_at_spaces() else _no_split

    def encode(self, word: bytes) -> list[int]:
        return self._processor.encode(word.decode())

    def _starts_afresh_at_spaces(self) -> bool:
        """Return whether splitting at spaces is safe: no piece has an inner space and texts get a prefix space."""
        pieces = map(self._processor.id_to_piece, range(self.vocabulary_size))
        has_inner_space = any(
            _PIECE_SPACE in piece.lstrip(_PIECE_SPACE) for piece in pieces
        )
        return not has_inner_space and self.encode(b"a  b") == self.encode(
            b"a"
        ) + self.encode(b" b")


_TOKENIZERS_BY_EXTENSION = {
    ".tiktoken": RankTokenizer,
    ".json": JsonTokenizer,
    ".model": PieceTokenizer,
}


class BroadcastTokenizer:
    """A tokenizer file that is broadcast, so executors need no local copy, and loaded once per Python worker."""

    def __init__(self, spark: SparkSession, path: str):
        self._kind = _TOKENIZERS_BY_EXTENSION.get(Path(path).suffix)
        if self._kind is None:
            raise ValueError(
                f"A tokenizer file ends in one of {', '.join(_TOKENIZERS_BY_EXTENSION)}: {path}"
            )
        self._state = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def open(self) -> Tokenizer:
        return self._once("tokenizer", lambda: self._kind(self._state.value["file"]))

    def cache(self, name: str, transform: Callable[[list[int]], Value]) -> WordCache:
        """Return this worker's cache of ``transform`` applied to each word's token ids. It persists across tasks."""
        encode = self.open().encode
        return self._once(name, lambda: WordCache(lambda word: transform(encode(word))))

    def _once(self, name: str, factory: Callable[[], Value]) -> Value:
        state = self._state.value
        if name not in state:
            state[name] = factory()
        return state[name]


class WordCache(dict):
    """Cache of computed values by word. When full it evicts the newer half, since frequent words appear early."""

    MAX_WORDS = 1_000_000
    MAX_WORD_BYTES = 64

    def __init__(self, compute: Callable[[bytes], object]):
        super().__init__()
        self._compute = compute

    def __missing__(self, word: bytes) -> object:
        value = self._compute(word)
        if len(self) >= self.MAX_WORDS:
            for _ in range(self.MAX_WORDS // 2):
                self.popitem()
        if len(word) <= self.MAX_WORD_BYTES:
            self[word] = value
        return value

    def look_up(self, words: pa.Array) -> list:
        return list(map(self.__getitem__, words.to_numpy(zero_copy_only=False)))


def _split_byte_level(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before whitespace, after a lone newline, and between a Latin letter and a digit or common punctuation."""
    data, offsets = flatten(texts)
    is_space = is_whitespace(data)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    after_multibyte = np.flatnonzero(is_boundary[2:-1] & (data[1:-1] >= 0x80))
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte], _UNICODE_WHITESPACE_BYTES)] + 2
    ] = False
    is_boundary[1:-1] |= (
        is_boundary[:-2]
        & (data[:-1] == ord("\n"))
        & (is_letter[1:] | (data[1:] == 0xC3))
    )
    # All characters with UTF-8 lead byte 0xC3 are letters, except the multiplication and division signs.
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    # The range excludes the brackets and pipes used in special tokens.
    is_boundary[1:-1] |= (
        is_letter[:-1] & (data[1:] >= ord("!")) & (data[1:] <= ord(";"))
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return to_binary_array(data, bounds), np.searchsorted(bounds, offsets)


def _split_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on the first space of each run within a text and drop it. The tokenizer restores it as a prefix space."""
    data, offsets = flatten(texts)
    is_sep = np.zeros(len(data) + 1, bool)
    is_sep[1:-1] = (
        (data[1:] == 0x20)
        & (data[:-1] != 0x20)
        & (data[:-1] != _PIECE_SPACE.encode()[-1])
    )
    is_sep[offsets] = is_sep[offsets - 1] = False
    is_boundary = is_sep.copy()
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return to_binary_array(
        data[~is_sep[:-1]], bounds - np.cumsum(is_sep[bounds]) + is_sep[bounds]
    ), np.searchsorted(bounds, offsets)


def _no_split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return texts.cast(pa.binary()), np.arange(len(texts) + 1)
