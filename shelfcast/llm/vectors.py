"""L2 normalisation and int8 quantization of embeddings.

Unlike cosine similarity, Euclidean distance between unit vectors satisfies the triangle inequality.
The resulting bounds let many pairs be accepted or pruned without computing their exact cosine.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.batches import get_byte_buffers

# Well above the floating-point error of a distance between unit vectors.
DISTANCE_TOLERANCE = 1e-6


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Normalise rows to unit length, scaling by the maximum magnitude first to avoid overflow."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-zero vectors of equal dimension to a float64 matrix of unit-length rows."""
    return _l2_normalise(pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1))


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def quantize_vectors(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantize unit vectors to int8, returning codes and per-vector reconstruction error bounds."""
    codes = np.rint(
        unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True) * 127
    ).astype(np.int8)
    return (
        codes,
        np.linalg.norm(unit_vectors - _l2_normalise(codes), axis=1)
        + DISTANCE_TOLERANCE,
    )


def dequantize_vectors(codes: pa.Array) -> np.ndarray:
    """Decode a binary array of equal-length int8 codes into unit vectors."""
    return _l2_normalise(
        get_byte_buffers(codes)[0].view(np.int8).reshape(len(codes), -1)
    )
