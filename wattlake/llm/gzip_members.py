"""Files of separately compressed gzip members, written by tasks and read back by byte range.

Tasks reach the files through Arrow's file systems: a mounted disk, HDFS, S3, GCS or Azure.
"""

import uuid
import zlib
from contextlib import ExitStack
from urllib.parse import quote

from pyarrow import fs

from wattlake.session import register_module_by_value

register_module_by_value(__name__)

GZIP_WINDOW = 16 + zlib.MAX_WBITS
GZIP_LEVEL = 4


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder's absolute Hadoop address."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://", 1), safe=":/@")
    )


class MemberWriter(ExitStack):
    """Appends members to a new file. Its name is unique, so a repeated task never touches another's file."""

    def __init__(self, folder: str, suffix: str):
        super().__init__()
        system, path = _resolve_filesystem(folder)
        system.create_dir(path)
        self.name = uuid.uuid4().hex + suffix
        self.size = 0
        self._stream = self.enter_context(
            system.open_output_stream(f"{path}/{self.name}", None, 1 << 20)
        )

    def write(self, content: bytes) -> dict:
        """Add a member and return its ``file``, ``offset`` and ``length``."""
        length = self._stream.write(zlib.compress(content, GZIP_LEVEL, GZIP_WINDOW))
        self.size += length
        return {"file": self.name, "offset": self.size - length, "length": length}


class MemberReader(ExitStack):
    """Reads members from the files of a folder. It keeps the last file open and the last member at hand."""

    def __init__(self, folder: str):
        super().__init__()
        self._system, self._path = _resolve_filesystem(folder)
        self._name = self._file = self._offset = self._content = None

    def read(self, file: str, offset: int, length: int) -> bytes:
        if file != self._name:
            self.close()
            self._file = self.enter_context(
                self._system.open_input_file(f"{self._path}/{file}")
            )
            self._name, self._offset = file, None
        if offset != self._offset:
            self._offset, self._content = offset, zlib.decompress(
                self._file.read_at(length, offset), GZIP_WINDOW
            )
        return self._content
