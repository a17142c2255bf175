"""SentencePiece encoding with several distinct sampled segmentations per text, and decoding.

Training on sampled segmentations makes a model robust to spelling variation (Kudo, 2018). Samples are drawn without
replacement; weighting them by ``exp(log_probability - log_inclusion)`` gives an unbiased estimate over all segmentations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, inline, lit, xxhash64

from ridelens.llm.arrays import lengths_to_bounds, sequence_indices
from ridelens.llm.blocks import map_text_blocks, block_slices, share, temp_column_name
from ridelens.llm.gumbel import sample_top_k
from ridelens.llm.lattice import Lattice, PieceModel

_SAMPLE_FIELDS = {
    "sample_no": "int",
    "ids": "array<int>",
    "log_probability": "double",
    "perturbed_score": "double",
    "log_inclusion": "double",
    "round_trip": "boolean",
}


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for drawing ``samples`` segmentations per text. ``alpha`` 0 is uniform; 1 uses the model's probabilities."""

    samples: int = 2
    alpha: float = 0.5
    seed: int = 0


def sample_segmentations(
    docs: DataFrame,
    model: PieceModel,
    key: str = "doc_id",
    text: str = "text",
    sampling: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return one row per distinct sampled segmentation of each whole text, with a zero-based ``sample_no``.

    Adds ``ids``, ``log_probability``, ``perturbed_score``, ``log_inclusion`` and ``round_trip``, which is true if the
    ids decode back to the text. No Unicode normalization is applied. Sampling depends only on ``key``, the text and the
    settings, so reruns and duplicate rows get the same samples; null is a valid key. A text with too few segmentations
    returns all of them, each with inclusion probability 1; a null or empty text returns one sample with no ids.
    """
    if sampling.samples < 1 or not 0 <= sampling.alpha <= 1:
        raise ValueError("samples must be at least 1, and alpha between 0 and 1")
    shared_model = share(docs.sparkSession, model)
    samples_col = temp_column_name()

    def sample_block(texts: pa.Array, seeds: pa.Array) -> dict:
        return {
            samples_col: segment_block(
                texts, seeds.to_numpy().view(np.uint64), shared_model.value, sampling
            )
        }

    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in _SAMPLE_FIELDS.items()
    )
    seeds = xxhash64(col(key), lit(sampling.seed))
    sampled = map_text_blocks(
        docs, text, f"{samples_col} array<struct<{fields}>>", sample_block, seeds
    )
    return (
        sampled.drop(*_SAMPLE_FIELDS).select("*", inline(samples_col)).drop(samples_col)
    )


def decode_pieces(
    df: DataFrame,
    model: PieceModel,
    ids_column: str = "ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Decode each list of token ids into a text column; a null list gives null.

    Null, control, unknown and out-of-vocabulary ids are skipped. Invalid UTF-8 is replaced with U+FFFD.
    """
    shared_model = share(df.sparkSession, model)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in block_slices(batch.value_lengths().fill_null(0).to_numpy()):
                texts = [
                    raw.decode(errors="replace")
                    for raw in _decode_ids(batch[block], shared_model.value)
                ]
                yield pa.array(
                    texts,
                    pa.string(),
                    mask=batch[block].is_null().to_numpy(zero_copy_only=False),
                )

    return df.withColumn(output_column, arrow_udf(decode, "string")(col(ids_column)))


def segment_block(
    texts: pa.Array, seeds: np.ndarray, model: PieceModel, sampling: SamplingConfig
) -> pa.Array:
    """Return a list of samples per text. All texts share one lattice, so path completions are drawn in batches."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    prefixed = [raw and model.prefix + raw for raw in encoded]
    bounds = lengths_to_bounds([len(raw) for raw in prefixed])
    rngs = [np.random.default_rng(seed) for seed in seeds]
    lattice = Lattice(
        np.frombuffer(b"".join(prefixed), np.uint8), bounds, model, sampling.alpha
    )
    spans = [slice(*pair) for pair in pairwise(bounds.tolist())]
    uniforms = np.empty(bounds[-1])
    completions = []
    for _ in range(sampling.samples):
        for span, rng in zip(spans, rngs):
            rng.random(out=uniforms[span])
        completions.append(lattice.draw(uniforms))

    per_text = [
        sample_top_k(lattice, [completion[span] for completion in completions], rng)
        for span, rng in zip(spans, rngs)
    ]
    samples = [sample for group in per_text for sample in group]
    sample_bounds = lengths_to_bounds([len(group) for group in per_text])
    pieces = lattice.piece.take(np.concatenate([sample.edges for sample in samples]))
    ids = pa.ListArray.from_arrays(
        lengths_to_bounds([len(sample.edges) for sample in samples]), pieces
    )
    columns = [
        np.arange(len(samples)) - sample_bounds[sequence_indices(sample_bounds)],
        ids,
        [sample.log_probability for sample in samples],
        [sample.perturbed_score for sample in samples],
        [sample.log_inclusion for sample in samples],
        [
            raw == encoded[text_index]
            for raw, text_index in zip(
                _decode_ids(ids, model), sequence_indices(sample_bounds)
            )
        ],
    ]
    return pa.ListArray.from_arrays(
        sample_bounds, pa.StructArray.from_arrays(columns, list(_SAMPLE_FIELDS))
    )


def _decode_ids(id_lists: pa.Array, model: PieceModel) -> list[bytes]:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    pieces = model.spellings.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(model.spellings)))
    )
    _, offsets, data = pieces.buffers()
    text_bounds = np.frombuffer(offsets, np.int64)[
        lengths_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    text_bytes = data.to_pybytes()
    return [
        text_bytes[start:stop].removeprefix(model.prefix)
        for start, stop in pairwise(text_bounds.tolist())
    ]
