"""Stream VByte codec (Lemire, Kurz and Rupp, 2017): one to four bytes per 32-bit integer.

Lengths are stored separately from the data. Each control byte holds the lengths of four values, two
bits each, starting from the least significant bits. The final group is zero-padded.
"""

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)

# For each control byte, a mask of which of its four values' 16 little-endian bytes are stored.
_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` into control bytes and data bytes."""
    groups = np.pad(values.astype("<u4"), (0, -len(values) % 4)).reshape(-1, 4)
    extra_bytes = (
        (groups > 0xFF).astype(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
    )
    control = np.zeros(len(groups), np.uint8)
    for i, shift in enumerate(_SHIFTS):
        control |= extra_bytes[:, i] << shift
    return control, groups.view(np.uint8).compress(
        _BYTE_MASKS.take(control, axis=0).ravel()
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` values, using one mask lookup per control byte."""
    decoded_bytes = np.zeros(16 * len(control), np.uint8)
    decoded_bytes[np.flatnonzero(_BYTE_MASKS.take(control, axis=0))] = data
    return decoded_bytes.view("<u4")[:count]
