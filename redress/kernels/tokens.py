"""Batch tokenization. A token is a run of letters, combining marks, digits and underscores."""

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from redress.kernels.linear import SparseRows

_TOKEN_SEPARATOR = r"[^\p{L}\p{M}\p{Nd}_]+"


class Tokens(NamedTuple):
    """The ordered tokens of ``n_rows`` texts, as row indices and indices into ``spellings``."""

    n_rows: int
    rows: np.ndarray
    codes: np.ndarray
    spellings: pa.Array

    @classmethod
    def of(
        cls, texts: pa.Array, lowercase: bool = False, min_length: int = 1
    ) -> "Tokens":
        """Tokenize the texts. Null texts produce no tokens."""
        # Splitting on spaces is cheap, and the expensive steps then run on distinct segments only.
        segments = pc.split_pattern(texts.fill_null(""), " ")
        encoded_segments = segments.flatten().dictionary_encode()
        distinct = encoded_segments.dictionary
        if lowercase:
            distinct = pa.array(
                [segment.lower() for segment in distinct.to_pylist()], distinct.type
            )
        token_lists = pc.split_pattern_regex(distinct, _TOKEN_SEPARATOR)
        encoded_tokens = token_lists.flatten().dictionary_encode()
        codes_per_segment = pa.ListArray.from_arrays(
            token_lists.offsets, encoded_tokens.indices
        ).take(encoded_segments.indices)

        rows = (
            segments.value_parent_indices()
            .take(codes_per_segment.value_parent_indices())
            .to_numpy()
        )
        codes = codes_per_segment.flatten().to_numpy()
        length_mask = (
            pc.utf8_length(encoded_tokens.dictionary).to_numpy() >= min_length
        )[codes]
        return cls(
            len(texts), rows[length_mask], codes[length_mask], encoded_tokens.dictionary
        )

    def within(self, vocabulary: pa.Array) -> "Tokens":
        """Drop out-of-vocabulary tokens and encode the rest by vocabulary index."""
        codes = (
            pc.index_in(self.spellings, vocabulary).fill_null(-1).to_numpy()[self.codes]
        )
        return Tokens(self.n_rows, self.rows[codes >= 0], codes[codes >= 0], vocabulary)

    def hashed(self, n_buckets: int) -> "Tokens":
        """Encode tokens with feature hashing, which needs no vocabulary."""
        hashes = [zlib.crc32(token.encode()) for token in self.spellings.to_pylist()]
        codes = (np.array(hashes, np.int64) % n_buckets)[self.codes]
        return Tokens(self.n_rows, self.rows, codes, pa.nulls(n_buckets))

    def lots(self, n_buckets: int) -> np.ndarray:
        """Bucket rows by their ``hashed`` codes, so rows with the same tokens share a bucket."""
        return (
            np.bincount(self.rows, self.codes, self.n_rows).astype(np.int64) % n_buckets
        )

    def counts(self) -> SparseRows:
        """Return the term frequencies of each row."""
        vocab_size = max(len(self.spellings), 1)
        flat_indices, counts = np.unique(
            self.rows * vocab_size + self.codes, return_counts=True
        )
        return SparseRows(
            self.n_rows, flat_indices // vocab_size, flat_indices % vocab_size, counts
        )

    def totals(self) -> pa.RecordBatch:
        """Return ``n_occurrences`` and ``n_documents`` (document frequency) for each ``token``."""
        vocab_size = len(self.spellings)
        columns = {
            "token": self.spellings,
            "n_occurrences": np.bincount(self.codes, minlength=vocab_size),
            "n_documents": np.bincount(self.counts().columns, minlength=vocab_size),
        }
        return pa.record_batch(columns).filter(columns["n_occurrences"] > 0)

    def leading(self, max_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's first ``max_length`` codes, padded with -1, and its original length."""
        lengths = np.bincount(self.rows, minlength=self.n_rows)
        positions = (
            np.arange(len(self.rows)) - (np.cumsum(lengths) - lengths)[self.rows]
        )
        in_range = positions < max_length
        matrix = np.full((self.n_rows, max_length), -1)
        matrix[self.rows[in_range], positions[in_range]] = self.codes[in_range]
        return matrix, lengths
