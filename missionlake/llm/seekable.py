"""The Zstandard seekable format: independent frames, followed by a seek table of their sizes in a skippable frame.

Any Zstandard tool can decompress the whole file. The seek table allows random access to individual frames.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from missionlake.llm import arrays

# Magic numbers for the skippable frame and the seek table footer, and the checksum flag.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

# Magic number, payload size.
_FRAME_HEADER = struct.Struct("<II")
# Compressed frame size, decompressed frame size, content checksum.
_ENTRY = struct.Struct("<III")
# Frame count, flags, magic number.
_FOOTER = struct.Struct("<IBI")


class SeekableWriter:
    """Build a seekable file in memory, one frame at a time."""

    def __init__(self, level: int = 3) -> None:
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._frames: list[bytes] = []
        self._entries: list[bytes] = []
        self.size = 0

    def add_frame(self, content: bytes) -> int:
        """Compress ``content`` into a new frame and return the frame index."""
        frame = self._compressor.compress(content)
        self._frames.append(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(content), _checksum(content)))
        self.size += len(frame)
        return len(self._frames) - 1

    def parts(self) -> list[bytes]:
        """Return the frames followed by the seek table, in write order."""
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        return [
            *self._frames,
            _FRAME_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table,
        ]


class SeekableReader:
    """Read decompressed frames from a seekable file by index. Corrupt data raises ``ValueError``."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = stream.size() - _FOOTER.size
        frame_count, flags, magic = (
            _FOOTER.unpack(stream.read_at(_FOOTER.size, footer_offset))
            if footer_offset >= 0
            else (0, 0, 0)
        )
        if (magic, flags) != (_SEEKABLE_MAGIC, _HAS_CHECKSUMS):
            raise ValueError("The file does not end in a seek table with checksums.")
        seek_table = stream.read_at(
            frame_count * _ENTRY.size, footer_offset - frame_count * _ENTRY.size
        )
        compressed_sizes, _, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(frame_count, 3).T
        )
        self._offsets = arrays.lengths_to_offsets(compressed_sizes)

    def __len__(self) -> int:
        return len(self._checksums)

    def __getitem__(self, frame_index: int) -> bytes:
        start = self._offsets[frame_index]
        end = self._offsets[frame_index + 1]
        try:
            content = self._decompressor.decompress(
                self._stream.read_at(end - start, start)
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"Frame {frame_index} is damaged.") from error
        if _checksum(content) != self._checksums[frame_index]:
            raise ValueError(
                f"Frame {frame_index} is not the one that the seek table lists."
            )
        return content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
