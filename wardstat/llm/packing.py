"""Arrays of whole numbers as short byte strings, for what tasks send to each other in bulk."""

from __future__ import annotations

import numpy as np
import zstandard


def packed(values: np.ndarray) -> bytes:
    """Integers as compressed planes of their first, second, ... bytes."""
    values = values.astype(np.int32 if not len(values) or -(1 << 31) <= values.min() and values.max() < 1 << 31 else np.int64)
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return bytes([values.itemsize]) + zstandard.compress(planes, 1)


def unpacked(data: bytes) -> np.ndarray:
    """Undo ``packed``."""
    planes = np.frombuffer(zstandard.decompress(data[1:]), dtype=np.uint8).reshape(data[0], -1)
    return np.ascontiguousarray(planes.T).view(f"i{data[0]}").ravel()
