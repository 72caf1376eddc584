"""Computes token byte ranges for two tokenizers over batches of short texts.

Each tokenizer reports a character span per token, which gives coarse token boundaries. These are
imprecise when a token ends mid-character, as byte-level and byte-fallback tokens can. Such boundaries
are recovered by subtracting the decoded token byte lengths from the next exact boundary.
"""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from gapsmith.llm.words import sizes_to_offsets

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Lookup tables for UTF-8 bytes that can end a space or space marker, and those that can start whitespace.
_ENDS_SPACE = np.isin(np.arange(256), [0x20, 0x81])
_STARTS_WHITE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# Tokenizers are fastest on texts of about this many words.
_WORDS_PER_CALL = 64


class LoadedTokenizer(NamedTuple):
    """A loaded tokenizer.

    ``spans`` returns the token IDs and character spans of a text with a leading space. ``token_bytes`` maps each
    ID to its bytes. If ``keeps_words_apart`` is true, no token depends on text across an ``is_word_start`` boundary.
    """

    spans: Callable[[str], tuple[list[int], list[tuple[int, int]]]]
    token_bytes: pa.LargeBinaryArray
    keeps_words_apart: bool


def _load_byte_level_tokenizer(tokenizer_json: str) -> LoadedTokenizer:
    config = json.loads(tokenizer_json) | {
        "post_processor": None,
        "truncation": None,
        "padding": None,
    }
    pre_tokenizer = config["pre_tokenizer"] or {}
    tokenizer = tokenizers.Tokenizer.from_str(json.dumps(config))
    tokenizer.encode_special_tokens = True
    # Visible Latin-1 characters represent their own byte; the remaining bytes map to code points from U+0100.
    alphabet = set(map(ord, tokenizers.pre_tokenizers.ByteLevel.alphabet()))
    unicode_to_byte = dict(
        enumerate((byte for byte in range(256) if byte not in alphabet), 256)
    )
    vocab = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    token_bytes = [
        token.translate(unicode_to_byte).encode("latin-1", "replace") for token in vocab
    ]

    def encode_with_offsets(text: str) -> tuple[list[int], list[tuple[int, int]]]:
        encoding = tokenizer.encode(text, add_special_tokens=False)
        return encoding.ids, encoding.offsets

    has_no_preprocessing = not config["normalizer"] and all(
        token["special"] for token in config["added_tokens"]
    )
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return LoadedTokenizer(
        encode_with_offsets,
        pa.array(token_bytes, pa.large_binary()),
        has_no_preprocessing and splits_words,
    )


def _load_sentencepiece_tokenizer(model_proto: bytes) -> LoadedTokenizer:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)

    def decode_token(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )

    def encode_with_offsets(text: str) -> tuple[list[int], list[tuple[int, int]]]:
        encoding = processor.encode(text[1:], return_type="offset_mapping")
        return encoding["ids"], [
            (start + 1, end + 1) for start, end in encoding["offsets"]
        ]

    token_bytes = list(map(decode_token, range(processor.get_piece_size())))
    has_multiword_tokens = any(re.search(b"[^ ] ", token) for token in token_bytes)
    return LoadedTokenizer(
        encode_with_offsets,
        pa.array(token_bytes, pa.large_binary()),
        not has_multiword_tokens,
    )


@dataclass(frozen=True)
class TokenizerPair:
    """Serialized tokenizers A (byte-level, as JSON) and B (a SentencePiece model that prepends a space)."""

    byte_level: str
    piece_model: bytes

    @lru_cache(maxsize=1)
    def load(self) -> tuple[LoadedTokenizer, LoadedTokenizer]:
        """Load both tokenizers. Each process caches the most recent pair for reuse across tasks."""
        return _load_byte_level_tokenizer(
            self.byte_level
        ), _load_sentencepiece_tokenizer(self.piece_model)


def read_tokenizers(byte_level_path: str, piece_model_path: str) -> TokenizerPair:
    """Read two local tokenizer files. Their contents are serialized with the tasks, so executors need no copies."""
    return TokenizerPair(
        Path(byte_level_path).read_text(encoding="utf-8"),
        Path(piece_model_path).read_bytes(),
    )


def unpack_bytes(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from concatenated bytes and offsets. Inverse of ``unpack_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def is_word_start(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a per-byte mask of single spaces that are followed by non-whitespace in the same text."""
    mask = np.zeros(len(data), bool)
    mask[1:-1] = (
        (data[1:-1] == 0x20) & ~_ENDS_SPACE[data[:-2]] & ~_STARTS_WHITE_SPACE[data[2:]]
    )
    mask[offsets[1:] - 1] = False
    return mask


class Tokens(NamedTuple):
    """A tokenized batch of texts.

    ``ids``, ``ends`` and ``owners`` hold each token's ID, end byte offset within the batch, and text index.
    ``is_spelled`` flags the texts that round-trip through the tokenizer.
    """

    ids: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    is_spelled: np.ndarray

    def of_texts(self, text_mask: np.ndarray) -> "Tokens":
        token_mask = text_mask[self.owners]
        return Tokens(
            self.ids[token_mask],
            self.ends[token_mask],
            self.owners[token_mask],
            self.is_spelled,
        )


def _is_continuation(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) == 0x80


def _tokenize_coarse(
    tokenizer: LoadedTokenizer, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return token IDs and the end byte offset of each span, batching texts that tokenize independently."""
    can_merge = is_word_start(data, offsets)[offsets[:-1]] & tokenizer.keeps_words_apart
    can_merge[::_WORDS_PER_CALL] = False
    character_starts = np.append(np.flatnonzero(~_is_continuation(data)), len(data))
    chunk_offsets = np.searchsorted(
        character_starts, offsets[np.append(~can_merge, True)]
    )
    text, ids, ends = data.tobytes().decode(), [], []
    for chunk_start, chunk_end in pairwise(chunk_offsets.tolist()):
        chunk_ids, spans = tokenizer.spans(text[chunk_start:chunk_end])
        ids.append(np.array(chunk_ids, np.int32))
        ends.append(np.array([end for _, end in spans], np.int64) + chunk_start)
    return np.concatenate(ids), character_starts[np.concatenate(ends)]


def tokenize(tokenizer: LoadedTokenizer, texts: pa.LargeBinaryArray) -> Tokens:
    """Tokenize ``texts``, each of which must be valid UTF-8 and start with a space.

    ``is_spelled`` is true if a text round-trips, i.e. its concatenated token bytes equal the original bytes.
    End offsets are undefined for texts that do not.
    """
    data, offsets = unpack_bytes(texts)
    ids, coarse_ends = _tokenize_coarse(tokenizer, data, offsets)
    text_indices = np.searchsorted(offsets[1:], coarse_ends)
    decoded, decoded_offsets = unpack_bytes(tokenizer.token_bytes.take(ids))
    decoded_ends = decoded_offsets[1:]
    exact_idx = np.flatnonzero(
        ~_is_continuation(np.append(decoded, np.uint8(0))[decoded_ends])
    )
    next_exact_idx = np.repeat(exact_idx, np.diff(exact_idx, prepend=-1))
    ends = coarse_ends[next_exact_idx] - (decoded_ends[next_exact_idx] - decoded_ends)
    decoded_texts = pack_bytes(
        decoded,
        decoded_offsets[
            sizes_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        ],
    )
    return Tokens(
        ids,
        ends,
        text_indices,
        pc.equal(decoded_texts, texts).to_numpy(zero_copy_only=False),
    )
