"""Tokenize words into subwords using a public byte-level BPE vocabulary."""

import base64
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from gridframe.llm.text import sizes_to_bounds

# The input has one word per line, and BPE merges apply to the whole word without further splitting.
_SPLIT_PATTERN = r"[^\n]+|\n"


class SubwordTokenizer:
    """BPE tokenizer using the merge ranks from a `.tiktoken` file, plus an end-of-text token id."""

    def __init__(self, path: str):
        self._content = Path(path).read_bytes()
        self.end_id = 1 + max(map(int, self._content.split()[1::2]))
        self.dtype = np.min_scalar_type(self.end_id)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._content.splitlines())
        }
        return tiktoken.Encoding(
            "subwords", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode each word, with a leading space, as packed token ids."""
        lines = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), b"\n "
        )[0].as_py()
        ids = self._encoding.encode_to_numpy(
            f" {lines.decode(errors='replace')}\n", disallowed_special=()
        )
        is_newline = ids == self._encoding.encode_single_token(b"\n")
        offsets = (
            sizes_to_bounds(np.diff(np.flatnonzero(is_newline), prepend=-1) - 1)
            * self.dtype.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(ids[~is_newline].astype(self.dtype)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def join(self, encoded_words: pa.Array, bounds: np.ndarray) -> pa.Array:
        """Concatenate the packed token ids of each text's words and append the end-of-text id."""
        encoded_texts = pc.binary_join(
            pa.ListArray.from_arrays(bounds, encoded_words), b""
        )
        return pc.binary_join_element_wise(
            encoded_texts, self.dtype.type(self.end_id).tobytes(), b""
        )
