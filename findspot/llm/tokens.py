"""Turn batches of texts into token ids with a ``tokenizers`` definition, encoding each distinct word once."""

from __future__ import annotations

import json
import os
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from findspot.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_text_bytes,
    concat_ranges,
    slice_by_size,
    hash_spans,
)

_PUNCTUATION = b".,;:!?"
_MAX_CACHE_BYTES = 24 << 20
_CACHE_SLOT_BITS = 22
_ENCODE_BATCH_SIZE = 1 << 16


def _byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


# A chunk may end after a byte of the first set of a pair if a byte of the second follows.
_BOUNDARY_RULES = (
    (_byte_mask(bytes(range(0x21, 0x7F))), _byte_mask(b" \n")),
    (
        _byte_mask(bytes(code for code in range(128) if chr(code).isalnum())),
        _byte_mask(_PUNCTUATION),
    ),
)
_ENDS, _BEGINS = (
    sum(members.astype(np.uint8) << bit for bit, members in enumerate(sets)).tobytes()
    for sets in zip(*_BOUNDARY_RULES)
)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The JSON definition of a tokenizer. The folder defaults to the environment variable ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _is_plain_byte_level(definition: dict) -> bool:
    """Whether this is a plain byte-level tokenizer, whose tokens spell out the text and never reach across a cut."""
    splitter = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    if (
        splitter.get("type") != "ByteLevel"
        or not splitter.get("use_regex", True)
        or splitter["add_prefix_space"]
    ):
        return False
    extras = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if definition.get("normalizer") or any(map(model.get, extras)):
        return False
    for token in definition.get("added_tokens", []):
        holds_cut = set(token["content"].encode()) & set(b" \n" + _PUNCTUATION)
        if holds_cut or any(map(token.get, ("lstrip", "rstrip", "single_word"))):
            return False
    return all(character in model["vocab"] for character in ByteLevel.alphabet())


def _token_boundary_mask(data: bytes) -> np.ndarray:
    """For each position, and the end, whether a plain byte-level tokenizer surely begins a token there."""
    is_cut = np.zeros(len(data) + 1, bool)
    ends, begins = (
        np.frombuffer(data.translate(table), np.uint8) for table in (_ENDS, _BEGINS)
    )
    is_cut[1:-1] = ends[:-1] & begins[1:]
    # No character from U+00C0 to U+07FF, which have these first bytes, is white space.
    first_bytes = np.frombuffer(data, np.uint8)[:-2]
    is_cut[2:-1] |= (first_bytes >= 0xC3) & (first_bytes <= 0xDF) & (begins[2:] == 1)
    return is_cut


class Encoder:
    """Gives the same ids as the tokenizer without special tokens, truncation or padding.

    A plain byte-level tokenizer never joins a visible character with the white space after it, nor a letter
    with the punctuation after it. Texts are cut into chunks there, and the ids of a bounded number of
    chunks are remembered. Any other tokenizer gets the texts whole.
    """

    def __init__(self, definition: str):
        # A task has one core, so the tokenizer's own threads would only cost time and memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._splits = _is_plain_byte_level(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        # A byte-level token is spelt with one character per byte, and an added token as it is.
        sizes = {
            number: len(token) for token, number in self._tokenizer.get_vocab().items()
        }
        added = self._tokenizer.get_added_tokens_decoder()
        sizes |= {
            number: len(token.content.encode()) for number, token in added.items()
        }
        self._token_bytes = np.bincount(list(sizes), list(sizes.values())).astype(
            np.int32
        )
        self._forget()

    def _forget(self) -> None:
        """Keep only entry 0, an empty chunk, to which all slots point."""
        self._chunks, self._entry_of_slot = pa.array([b""]), np.zeros(
            1 << _CACHE_SLOT_BITS, np.int32
        )
        self._ids, self._id_bounds = np.empty(0, np.uint32), np.zeros(2, np.int32)

    def _tokenize(
        self, data: bytes, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, np.uint32)], []
        for some in slice_by_size(np.diff(bounds), _ENCODE_BATCH_SIZE):
            texts = [
                data[start:end].decode()
                for start, end in pairwise(bounds[some.start : some.stop + 1].tolist())
            ]
            encoded = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            lengths += map(len, encoded)
        return np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))

    def _learn(self, chunks: pa.Array) -> None:
        """Tokenize new chunks as one text where they would be cut apart again, and part the ids by their bytes."""
        data, bounds = concat_text_bytes(chunks)
        joins = _token_boundary_mask(data)[bounds] & (
            np.diff(bounds // _ENCODE_BATCH_SIZE, prepend=0) == 0
        )
        ids, _ = self._tokenize(data, bounds[~joins])
        id_ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), bounds[1:]
        ) + len(self._ids)
        self._chunks = pa.concat_arrays([self._chunks, chunks])
        self._ids, self._id_bounds = np.append(self._ids, ids), np.append(
            self._id_bounds, id_ends.astype(np.int32)
        )

    def _entries(self, chunks: pa.Array) -> np.ndarray:
        """Where distinct chunks are remembered. A hash proposes the entry, and the bytes confirm it."""
        data, bounds = concat_text_bytes(chunks)
        slots = (
            hash_spans(data, bounds[:-1], np.diff(bounds))
            >> np.uint64(64 - _CACHE_SLOT_BITS)
        ).view(np.int64)
        entries = self._entry_of_slot[slots]
        new = np.flatnonzero(
            pc.not_equal(self._chunks.take(entries), chunks).to_numpy(
                zero_copy_only=False
            )
        )
        entries[new] = self._entry_of_slot[slots[new]] = len(self._chunks) + np.arange(
            len(new)
        )
        self._learn(chunks.take(new))
        return entries

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of non-null, valid UTF-8 texts end to end, and the bounds of each text in them."""
        data, text_bounds = concat_text_bytes(texts)
        if not self._splits:
            return self._tokenize(data, text_bounds)
        if self._chunks.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        is_cut = _token_boundary_mask(data)
        is_cut[text_bounds] = True
        cuts = np.flatnonzero(is_cut)
        chunks = to_binary_array(data, cuts).dictionary_encode()
        entries = self._entries(chunks.dictionary)
        which = chunks.indices.to_numpy()
        starts = self._id_bounds[entries]
        lengths = (self._id_bounds[entries + 1] - starts)[which]
        return (
            self._ids[concat_ranges(starts[which], lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(cuts, text_bounds)],
        )
