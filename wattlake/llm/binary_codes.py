"""Binary quantization of unit vectors for unbiased inner product estimation.

See Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error Bound for
Approximate Nearest Neighbor Search" (SIGMOD 2024). A code stores the sign bits of a randomly rotated
vector. Dividing it by its correction factor (the cosine similarity between code and vector) gives
that vector plus an error of known magnitude in a random orthogonal direction. Each vector is encoded
under two independent rotations, so the inner product of one vector's first code and another's second
code is also unbiased, and a pair can be scored without either original vector.
"""

import numpy as np

from wattlake.session import register_module_by_value

register_module_by_value(__name__)

MIN_BITS = 128


class Quantizer:
    """Quantizes fixed-dimension vectors using two seeded rotations, padding to whole 64-bit words."""

    def __init__(self, dimensions: int, seed: int):
        self.dimensions = dimensions
        self.bits = max(MIN_BITS, -(-dimensions // 64) * 64)
        rng = np.random.default_rng([seed, dimensions])
        q, r = np.linalg.qr(rng.normal(size=(2, self.bits, dimensions)))
        self.rotations = q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None, :]
        self.layout = np.dtype(
            [("signs", np.uint8, (2, self.bits // 8)), ("factors", np.float32, 2)]
        )

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of bytes containing its two codes and their correction factors."""
        rotated = (unit_vectors @ self.rotations.mT).swapaxes(0, 1)
        codes = np.empty(len(unit_vectors), self.layout)
        codes["signs"] = np.packbits(rotated > 0, axis=2)
        codes["factors"] = np.abs(rotated).sum(axis=2) / np.sqrt(self.bits)
        return codes.view(np.uint8).reshape(len(unit_vectors), -1)

    def signs(self, codes: np.ndarray) -> np.ndarray:
        """Unpack the sign bits for each row and rotation."""
        return np.unpackbits(codes.view(self.layout)[:, 0]["signs"], axis=2)

    def _decoded(
        self, codes: np.ndarray, rotation: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return unbiased estimates of the vectors and their error variance per orthogonal direction."""
        factors = codes.view(self.layout)[:, 0]["factors"][:, rotation]
        quantized = (
            2 * self.signs(codes)[:, rotation].astype(np.float32) - 1
        ) / np.float32(np.sqrt(self.bits))
        estimates = (
            quantized @ self.rotations[rotation].astype(np.float32) / factors[:, None]
        )
        return estimates, np.maximum(factors**-2 - 1, 0) / (self.bits - 1)

    def estimate(
        self, left_codes: np.ndarray, right_codes: np.ndarray, cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate all pairwise inner products, with standard errors that assume a true value of ``cosine``."""
        (left, left_variance), (right, right_variance) = self._decoded(
            left_codes, 0
        ), self._decoded(right_codes, 1)
        variance = (1 - cosine**2) * np.add.outer(left_variance, right_variance)
        variance += (self.dimensions - 1) * np.outer(left_variance, right_variance)
        return left @ right.T, np.sqrt(variance)
