"""A compression-based document quality classifier.

One zstandard dictionary is trained on good text and one on bad. A document is compressed with each,
and its margin is the number of bytes saved by the good dictionary per byte of text. Texts are compressed
in short blocks, because on longer inputs the compressor relies on the preceding text instead of its
dictionary. This gives every part of a long text equal weight.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import compress

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from carryover.llm.labelled import Classifier, SampleLimit, fit_classifier

_COMPRESSION_LEVEL = 3
# Very short texts compress about equally well with any dictionary. Smooth the margin by adding this many
# bytes to every text's length; calibration learns the savings to attribute to them.
_PRIOR_BYTES = 64


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimit = SampleLimit(),
    dictionary_bytes: int = 1 << 20,
    block_bytes: int = 2 << 10,
) -> Classifier:
    """Train a quality classifier from `labels` (doc_id, label), where 1 is good and 0 is bad.

    `bound` limits the training sample. See `fit_classifier` for label edge cases and `Classifier.score`
    for row edge cases. A blank text has a margin of 0. The model consists of four dictionary pairs.
    """
    train = partial(
        CompressionModel.train,
        dictionary_bytes=dictionary_bytes,
        block_bytes=block_bytes,
    )
    return fit_classifier(docs, labels, train, bound)


@dataclass(frozen=True)
class CompressionModel:
    """An ensemble of (good, bad) compression dictionary pairs whose byte savings are averaged."""

    pairs: tuple[tuple[bytes, bytes], ...]
    block_bytes: int

    @classmethod
    def train(
        cls,
        texts: list[bytes],
        is_good: np.ndarray,
        dictionary_bytes: int,
        block_bytes: int,
    ) -> CompressionModel:
        good, bad = (
            _train_dictionary(compress(texts, mask), dictionary_bytes, block_bytes)
            for mask in (is_good, ~is_good)
        )
        return cls(((good, bad),), block_bytes)

    @classmethod
    def mean(cls, models: Sequence[CompressionModel]) -> CompressionModel:
        return cls(
            tuple(pair for model in models for pair in model.pairs),
            models[0].block_bytes,
        )

    def margins(self, texts: Sequence[bytes]) -> np.ndarray:
        blocks_per_text = [_split_into_blocks(text, self.block_bytes) for text in texts]

        def compressed_sizes(dictionary: bytes) -> np.ndarray:
            compress_block = _build_compressor(dictionary).compress
            return np.array(
                [
                    sum(len(compress_block(block)) for block in blocks)
                    for blocks in blocks_per_text
                ]
            )

        bytes_saved = np.mean(
            [
                compressed_sizes(bad) - compressed_sizes(good)
                for good, bad in self.pairs
            ],
            axis=0,
        )
        inverse_length = np.array(
            [bool(text.strip()) / (len(text) + _PRIOR_BYTES) for text in texts]
        )
        return np.column_stack(
            [bytes_saved * inverse_length, _PRIOR_BYTES * inverse_length]
        )


def _split_into_blocks(text: bytes, max_bytes: int) -> list[bytes]:
    """Split the text into the fewest roughly equal blocks of at most `max_bytes`."""
    n_blocks = -(-len(text) // max_bytes)
    return [
        text[len(text) * index // n_blocks : len(text) * (index + 1) // n_blocks]
        for index in range(n_blocks)
    ]


def _train_dictionary(texts: Iterable[bytes], n_bytes: int, block_bytes: int) -> bytes:
    blocks = [
        block for text in texts for block in _split_into_blocks(text, block_bytes)
    ]
    try:
        return zstandard.train_dictionary(
            n_bytes, blocks, k=200, d=8, split_point=1.0, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few blocks, so fall back to using them as a raw content dictionary.
        return b"\n".join([b"", *blocks])[:n_bytes]


@lru_cache(maxsize=8)
def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )
