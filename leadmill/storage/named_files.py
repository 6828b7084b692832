"""Write one file per row with a custom file name, which Spark's writers do not support."""

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator
from functools import cached_property
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

MAX_NAME_BYTES = 240

_UNSAFE_CHARS = re.compile(r"[\x00-\x1f%/\\:]|^\.")


class AccountFolders:
    """Executor-side writer for the per-account folders `<folder>/<account id>/`."""

    def __init__(self, folder_uri: str):
        self._uri = folder_uri

    @cached_property
    def _connection(self) -> tuple[fs.FileSystem, str]:
        scheme, _, rest = self._uri.partition(":")
        return fs.FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
        )

    def write(self, account_id: int, file_name: str, content: bytes | pa.Buffer) -> str:
        """Write a file and return its path relative to the root folder.

        Content goes to a temporary file that is moved into place once complete, overwriting any existing file of
        that name. Task retries are therefore idempotent.
        """
        filesystem, root = self._connection
        folder = posixpath.join(root, str(account_id))
        temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}.draft")
        safe_name = sanitize_file_name(file_name)
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(content)
        filesystem.move(temp_path, posixpath.join(folder, safe_name))
        return f"{account_id}/{safe_name}"


def write_account_files(files: DataFrame, folder_uri: str) -> DataFrame:
    """Return `(account_id, file_name, path)` rows that, when evaluated, write each `content` from its own task.

    Input rows must be unique on `(account_id, file_name)`.
    """

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folders = AccountFolders(folder_uri)
        for batch in batches:
            paths = [
                folders.write(account_id.as_py(), name.as_py(), data.as_buffer())
                for account_id, name, data in zip(*batch)
            ]
            yield batch.drop_columns(["content"]).append_column(
                "path", pa.array(paths, pa.string())
            )

    projected = files.select("account_id", "file_name", "content")
    return projected.mapInArrow(
        write_batches, "account_id bigint, file_name string, path string"
    )


def sanitize_file_name(name: str) -> str:
    """Percent-encode unsafe characters to prevent path traversal, and shorten overlong names using a hash."""
    escaped = _UNSAFE_CHARS.sub(lambda match: f"%{ord(match.group()):02X}", name)
    if len(escaped.encode()) <= MAX_NAME_BYTES:
        return escaped
    return f"{escaped[:24]}~{hashlib.sha256(name.encode()).hexdigest()[:32]}~{escaped[-24:]}"
