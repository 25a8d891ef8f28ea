"""Reading Parquet files on the executors: footers (column names and row counts), and whole files as a trial.

The module registers itself to be pickled by value, so executors need not have
the package installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _local_or_uri(path: str):
    """A pyarrow file system and the path inside it, for a local path or a URI."""
    from urllib.parse import unquote, urlparse

    import pyarrow.fs as pafs

    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return pafs.LocalFileSystem(), unquote(parsed.path)
    return pafs.FileSystem.from_uri(path)


def read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.parquet as pq

    for pdf in batches:
        cols, rows = [], []
        for path in pdf["path"]:
            try:
                fs, local = _local_or_uri(path)
                with fs.open_input_file(local) as fh:
                    meta = pq.ParquetFile(fh).metadata
                cols.append(list(meta.schema.to_arrow_schema().names))
                rows.append(int(meta.num_rows))
            except Exception:
                cols.append(None)
                rows.append(None)
        yield pd.DataFrame(
            {
                "path": pdf["path"],
                "modification_time": pdf["modification_time"],
                "length": pdf["length"],
                "footer_columns": cols,
                "footer_rows": pd.array(rows, dtype="Int64"),
            }
        )


def try_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decode each file and say what went wrong, if anything did.

    A file's bytes are fetched first. If storage fails there, so does the task,
    and Spark repeats it; what can't be decoded afterwards is the file's own fault.
    """
    import pyarrow as pa
    import pyarrow.parquet as pq

    for pdf in batches:
        errors = []
        for path in pdf["path"]:
            fs, local = _local_or_uri(path)
            with fs.open_input_file(local) as fh:
                content = fh.read_buffer()
            try:
                for _ in pq.ParquetFile(pa.BufferReader(content)).iter_batches():
                    pass
                errors.append(None)
            except (pa.ArrowException, OSError) as exc:
                errors.append(f"unreadable file: {exc}")
        yield pd.DataFrame({"file_name": pdf["file_name"], "error_message": errors})
