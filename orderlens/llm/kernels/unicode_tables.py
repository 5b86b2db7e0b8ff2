"""Unicode property lookup tables indexed by code point.

The tables are built from Arrow's character database, which tracks Unicode more closely than older Python versions do.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlens.llm.kernels.arrays import binary_array, binary_contents
from orderlens.llm.kernels.text_blocks import CODE_POINTS, REPLACEMENT_CHARACTER

# The code points with Unicode's White_Space property.
WHITE_SPACE = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
SURROGATES = slice(0xD800, 0xE000)


def _all_characters() -> pa.StringArray:
    points = np.arange(CODE_POINTS, dtype="<u4")
    points[SURROGATES] = REPLACEMENT_CHARACTER
    data = np.frombuffer(points.tobytes().decode("utf-32-le").encode(), np.uint8)
    return binary_array(
        data, np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    ).cast(pa.string())


def letter_mask() -> np.ndarray:
    """Return a boolean mask of the code points in general category L (letters)."""
    return pc.utf8_is_alpha(_all_characters()).to_numpy(zero_copy_only=False)


def numbers() -> np.ndarray:
    """Return a boolean mask of the code points in general category N (numbers)."""
    return pc.utf8_is_numeric(_all_characters()).to_numpy(zero_copy_only=False)


def lowercase_mapping() -> np.ndarray:
    """Return the simple lowercase mapping, which maps each code point to a single code point."""
    data, _ = binary_contents(pc.utf8_lower(_all_characters()))
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
