"""Read and write seekable Zstandard: independent frames, then a seek table in a skippable frame.

Any Zstandard decoder can read such a file sequentially. The trailing seek table also allows random
access to individual frames.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and little-endian layouts from the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_FRAME_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_HAS_CHECKSUMS = 0x80


class BundleWriter:
    """Buffers records into frames, flushing at ``frame_bytes``. No record spans two frames."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int = 3):
        self.n_bytes = 0
        self._sink = sink
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._frame = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the decompressed frame."""
        position = len(self._entries), len(self._frame)
        self._frame += record
        self.n_bytes += len(record)
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()
        return position

    def finish(self) -> None:
        if self._frame:
            self._end_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._sink.write(
            _FRAME_HEADER.pack(SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._sink.write(compressed)
        self._entries.append(_ENTRY.pack(len(compressed), len(self._frame)))
        self._frame.clear()


class BundleReader:
    """Decompresses individual frames from a seekable file."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = source.seek(0, 2) - _FOOTER.size
        footer = self._read(max(table_end, 0), _FOOTER.size).rjust(_FOOTER.size)
        self.n_frames, flags, magic = _FOOTER.unpack(footer)
        entry_size = _ENTRY.size + (4 if flags & _HAS_CHECKSUMS else 0)
        if magic != SEEKABLE_MAGIC or self.n_frames * entry_size > table_end:
            raise ValueError(
                "the file does not end with a seek table; it may have been cut short"
            )
        table = self._read(
            table_end - self.n_frames * entry_size, self.n_frames * entry_size
        )
        sizes = (
            _ENTRY.unpack_from(table, offset)[0]
            for offset in range(0, len(table), entry_size)
        )
        self._starts = list(accumulate(sizes, initial=0))

    def frame(self, index: int) -> bytes:
        start, end = self._starts[index : index + 2]
        return self._decompressor.decompress(self._read(start, end - start))

    def _read(self, start: int, length: int) -> bytes:
        self._source.seek(start)
        return self._source.read(length)
