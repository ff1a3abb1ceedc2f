"""Store named arrays in files on shared storage, which tasks memory-map instead of loading."""

import tempfile
import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def write_arrays(path: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write the arrays to an Arrow file atomically, so that a task can be retried safely."""
    filesystem, target_path = _locate(path)
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(data)], data)
            for name, data in arrays.items()
        }
    )
    filesystem.create_dir(target_path.rpartition("/")[0])
    temp_path = f"{target_path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(temp_path, target_path)


def memory_map_arrays(path: str) -> dict[str, np.ndarray]:
    """Return read-only views of a file's arrays. A remote file is mapped via a local copy that lives as long as the views."""
    filesystem, source_path = _locate(path)
    if isinstance(filesystem, fs.LocalFileSystem):
        mapped_file = pa.memory_map(source_path)
    else:
        with tempfile.NamedTemporaryFile() as local_copy:
            fs.copy_files(source_path, local_copy.name, source_filesystem=filesystem)
            mapped_file = pa.memory_map(local_copy.name)
    batch = pa.ipc.open_file(mapped_file).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}
