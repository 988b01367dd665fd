"""Encode texts as token ids using a ``tokenizers`` vocabulary file.

The library encodes about 1 MB/s, and most words in a text have been seen before. Texts are therefore
split into parts at guaranteed token boundaries, and each worker encodes only uncached parts.
"""

from __future__ import annotations

import itertools
import os
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from canopygrid.llm.texts import as_bytes, binary_array, sizes_to_bounds, flatten_bytes
from canopygrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

ID_TYPE = np.dtype("<u4")

# Preferred input size per encode call, which amortises the full cache scan that each call makes.
ENCODING_SLICE_BYTES = 4 << 20

# Size limit of each worker's cache of parts and their token ids.
_MEMORY_BYTES = 48 << 20

# ASCII and Latin-1 letters.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")

# Encoding in parts is enabled only if it matches whole-text encoding on this sample.
_PROBE_TEXT = (
    "It's 12.50, e.g. Café.  Two\n\nlines,\tthen   gaps.\nThe U.S. camelCase ,a.com \n"
)


def vocabulary_file(name: str, folder: str | os.PathLike | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encodes texts as token ids, appending ``end_id`` to each. Serialisable for use in tasks.

    The vocabulary file is read on the driver and broadcast, so executors need no local copy.
    """

    def __init__(self, spark: SparkSession, vocabulary: str | os.PathLike, end_id: int):
        definition = Path(vocabulary).read_text(encoding="utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        # Workers reuse broadcast values across tasks, so an encoder stored there keeps its cache.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = PartEncoder(worker_state["definition"])
        ids, bounds = worker_state["encoder"].encode(texts)
        return np.insert(ids, bounds[1:], self._end_id), bounds + np.arange(len(bounds))


class PartEncoder:
    """Caching encoder that returns the ids of ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = {ord(letter): self._spelled(letter) for letter in _LETTERS}
        self._spelling[ord(" ")] = self._spelled(" a").removesuffix("a")
        self._known = self._known_ids = pa.array([], pa.binary())
        expected = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False)
        self._may_cut = (
            self._encode_in_parts(pa.array([_PROBE_TEXT]))[0].tolist() == expected.ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        if self._may_cut:
            encoded = self._encode_in_parts(texts)
            # Otherwise Arrow's pool would retain freed memory for the lifetime of the worker.
            pa.default_memory_pool().release_unused()
            return encoded
        return _flatten_ids(
            [self._ids(text.decode(errors="replace")) for text in as_bytes(texts)]
        )

    def _encode_in_parts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[2:-1] = _token_boundaries(data)
        is_boundary[text_bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        parts = binary_array(data, split_offsets).dictionary_encode()
        ids, part_bounds = flatten_bytes(
            self._look_up(parts.dictionary).take(parts.indices)
        )
        return (
            ids.view(ID_TYPE),
            part_bounds[split_offsets.searchsorted(text_bounds)] // ID_TYPE.itemsize,
        )

    def _look_up(self, parts: pa.Array) -> pa.Array:
        """Return the token ids of distinct parts as bytes, encoding and caching any misses."""
        if self._known.nbytes + self._known_ids.nbytes > _MEMORY_BYTES:
            # Evict the newest half of the cache, since the parts added last are the rarest.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        part_indices = pc.index_in(self._known, value_set=parts)
        cache_indices = np.full(len(parts), -1)
        cache_indices[part_indices.drop_null().to_numpy()] = np.flatnonzero(
            part_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._known = pa.concat_arrays([self._known, parts.take(misses)])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_anew(parts.take(misses))]
        )
        return self._known_ids.take(cache_indices)

    def _encode_anew(self, parts: pa.Array) -> pa.Array:
        """Encode uncached parts. Plain words need no pre-tokenisation and go straight to the model."""
        tokenize = self._tokenizer.model.tokenize
        id_lists = [
            (
                [token.id for token in tokenize(text.translate(self._spelling))]
                if _PLAIN_WORD.fullmatch(text := part.decode(errors="replace"))
                else self._ids(text)
            )
            for part in as_bytes(parts)
        ]
        return binary_array(*_flatten_ids(id_lists))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _spelled(self, text: str) -> str:
        """Normalise and pre-tokenise a text into the form the tokeniser's model expects."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is not None:
            text = "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
        return text


def _flatten_ids(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids = np.fromiter(itertools.chain.from_iterable(id_lists), ID_TYPE)
    return ids, sizes_to_bounds(list(map(len, id_lists)))


def _token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return whether a token boundary must precede each UTF-8 byte in ``data[2:]``.

    Boundaries precede a space or newline after a visible character, and a full stop or comma
    after a lowercase letter. Two-byte characters from U+00C0 onwards are never whitespace.
    """
    lead = data[:-2]
    previous = data[1:-1]
    current = data[2:]
    after_visible = ((previous > 0x20) & (previous < 0x7F)) | (
        (lead >= 0xC3) & (lead < 0xE0)
    )
    after_lowercase = (previous >= ord("a")) & (previous <= ord("z"))
    is_whitespace = (current == ord(" ")) | (current == ord("\n"))
    is_punctuation = (current == ord(".")) | (current == ord(","))
    return (after_visible & is_whitespace) | (after_lowercase & is_punctuation)
