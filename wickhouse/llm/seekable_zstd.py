"""Reader and writer for the Zstandard seekable format: independent frames followed by a seek table.

The table is stored in a skippable frame, so any Zstandard reader can read the file sequentially.
"""

import os
import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_ENTRY_BYTES = struct.calcsize(_ENTRY)
_FOOTER_BYTES = struct.calcsize(_FOOTER)


class FrameWriter:
    """Buffers whole records and writes them in frames of about ``frame_bytes`` uncompressed bytes."""

    def __init__(self, sink: BinaryIO, frame_bytes: int):
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and uncompressed offset within that frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        location = len(self._entries), len(self._pending)
        self._pending += record
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join([*self._entries, footer])
        self._sink.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._pending:
            frame = self._compressor.compress(self._pending)
            self._sink.write(frame)
            self._entries.append(struct.pack(_ENTRY, len(frame), len(self._pending)))
            self._pending.clear()


class FrameReader:
    """Provides random access to a file's frames using its seek table."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        source.seek(-_FOOTER_BYTES, os.SEEK_END)
        n_frames, flags, magic = struct.unpack(_FOOTER, source.read(_FOOTER_BYTES))
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError("the file does not end in a plain seek table")
        source.seek(-_FOOTER_BYTES - n_frames * _ENTRY_BYTES, os.SEEK_END)
        entries = struct.iter_unpack(_ENTRY, source.read(n_frames * _ENTRY_BYTES))
        self._offsets = list(accumulate((size for size, _ in entries), initial=0))

    def frame(self, index: int) -> bytes:
        """Read and decompress one frame, verifying its checksum."""
        start, end = self._offsets[index : index + 2]
        self._source.seek(start)
        return self._decompressor.decompress(self._source.read(end - start))
