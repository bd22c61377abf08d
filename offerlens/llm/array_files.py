"""File format for named NumPy arrays, which tasks write to shared storage and read zero-copy.

A file is a JSON header line with each array's dtype and shape, followed by the arrays' little-endian
bytes. Each section is padded to a multiple of 8 bytes.
"""

import json
import math
from collections.abc import Mapping
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs

_MAX_HEADER_BYTES = 4096


def is_mounted(uri: str) -> bool:
    """Return whether a fully qualified path is on a local or mounted filesystem."""
    return uri.startswith(("file:", "/"))


def write_arrays(
    directory: str, stem: str, suffix: str, arrays: Mapping[str, np.ndarray]
) -> str:
    """Write the arrays to a new file and return its name.

    Each task attempt uses a unique file name, and readers only open files reported by completed
    tasks, so failed or retried attempts cannot corrupt the output.
    """
    layout = {name: (array.dtype.str, array.shape) for name, array in arrays.items()}
    filesystem, path = _resolve_filesystem(directory)
    filesystem.create_dir(path)
    name = f"{stem}-{uuid4().hex}{suffix}"
    with filesystem.open_output_stream(f"{path}/{name}", compression=None) as stream:
        header = np.frombuffer(f"{json.dumps(layout)}\n".encode(), np.uint8)
        for array in (header, *arrays.values()):
            stream.write(array.tobytes())
            stream.write(bytes(-array.nbytes % 8))
    return name


def read_arrays(directory: str, name: str) -> dict[str, np.ndarray]:
    """Read a file's arrays: memory-mapped if the directory is mounted, downloaded otherwise."""
    filesystem, path = _resolve_filesystem(f"{directory}/{name}")
    with (
        pa.memory_map(path)
        if is_mounted(directory)
        else filesystem.open_input_file(path)
    ) as file:
        content = file.read_buffer()
    header = content[:_MAX_HEADER_BYTES].to_pybytes().partition(b"\n")[0]
    arrays, end = {}, len(header) + 1
    for field, (dtype, shape) in json.loads(header).items():
        start = end + -end % 8
        arrays[field] = np.frombuffer(content, dtype, math.prod(shape), start).reshape(
            shape
        )
        end = start + arrays[field].nbytes
    return arrays


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if is_mounted(uri):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
