"""Serialise and parse WARC 1.1 records, and archives that follow "Zstandard Compression for WARC Files 1.0"."""

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain

import zstandard

# A skippable frame header holds a magic number and the content length. One magic number identifies the dictionary.
_FRAME_HEADER = struct.Struct("<II")
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D

_MIN_TRAINING_SAMPLES = 16
_SAMPLE_BYTES_PER_DICTIONARY_BYTE = 32
_MIN_DICTIONARY_BYTES = 1024
_READ_CHUNK_BYTES = 8192
_BLANK_LINE = b"\r\n\r\n"


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or is not in WARC format."""


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def compose_message(
    start_line: str, fields: Mapping[str, object], body: bytes
) -> bytes:
    """Serialise a WARC or HTTP message, omitting header fields whose value is None."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP message into its header fields, keyed by lowercase name, and its body."""
    header, _, body = message.partition(_BLANK_LINE)
    pairs = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}, body


def compose_record(fields: Mapping[str, object], block: bytes) -> bytes:
    all_fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    return compose_message("WARC/1.1", all_fields, block + _BLANK_LINE)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    fields, body = parse_message(record)
    block = body.removesuffix(_BLANK_LINE)
    if not record.startswith(b"WARC/") or fields.get("content-length") != str(
        len(block)
    ):
        raise ArchiveError("a frame does not hold one whole WARC record")
    return fields, block


def build_archives(
    records: Iterable[bytes], archive_bytes: int, dictionary_bytes: int, level: int
) -> Iterator[bytes]:
    """Yield compressed archives, rolling over to a new one on reaching ``archive_bytes``.

    Each archive starts with a dictionary trained on its own first records.
    """
    records = iter(records)
    while samples := _take_until_size(
        records, _SAMPLE_BYTES_PER_DICTIONARY_BYTE * dictionary_bytes
    ):
        dictionary = _train_dictionary(samples, dictionary_bytes, level)
        compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
            dictionary.as_bytes()
        )
        compress = zstandard.ZstdCompressor(
            level, dictionary, write_checksum=True
        ).compress
        frames = [
            _FRAME_HEADER.pack(_DICTIONARY_MAGIC, len(compressed_dict)),
            compressed_dict,
            *map(compress, samples),
        ]
        yield b"".join(
            chain(
                frames,
                _take_until_size(
                    map(compress, records), archive_bytes - sum(map(len, frames))
                ),
            )
        )


def build_padding_header(length: int) -> bytes:
    """Build an extension frame header that makes readers skip the next ``length`` bytes."""
    return _FRAME_HEADER.pack(_SKIPPABLE_MAGICS[0], length)


def read_records(archive: memoryview) -> Iterator[tuple[int, bytes]]:
    """Yield (frame offset, record) pairs. Random access to a record needs only its offset and the dictionary."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        if offset + _FRAME_HEADER.size > len(archive):
            raise ArchiveError("the archive ends inside a frame")
        magic, length = _FRAME_HEADER.unpack_from(archive, offset)
        if magic not in _SKIPPABLE_MAGICS:
            record, end = _decompress_frame(decompressor, archive, offset)
            yield offset, record
            offset = end
            continue
        offset += _FRAME_HEADER.size + length
        if magic == _DICTIONARY_MAGIC:
            content = bytes(archive[offset - length : offset])
            content = (
                zstandard.decompress(content)
                if content.startswith(zstandard.FRAME_HEADER)
                else content
            )
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(content)
            )


def _take_until_size(items: Iterator[bytes], size: int) -> list[bytes]:
    """Take items until they total at least ``size`` bytes or the iterator is exhausted."""
    batch = []
    while size > 0 and (item := next(items, None)) is not None:
        batch.append(item)
        size -= len(item)
    return batch


def _train_dictionary(
    samples: list[bytes], max_bytes: int, level: int
) -> zstandard.ZstdCompressionDict:
    """Train a compression dictionary, repeating the samples if there are too few for the trainer to accept."""
    size = min(max_bytes, sum(map(len, samples)) // _SAMPLE_BYTES_PER_DICTIONARY_BYTE)
    training_samples = [sample[:max_bytes] for sample in samples] * -(
        -_MIN_TRAINING_SAMPLES // len(samples)
    )
    return zstandard.train_dictionary(
        max(size, _MIN_DICTIONARY_BYTES), training_samples, k=256, d=8, level=level
    )


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, archive: memoryview, offset: int
) -> tuple[bytes, int]:
    stream, parts = decompressor.decompressobj(), []
    while not stream.eof:
        if not (chunk := archive[offset : offset + _READ_CHUNK_BYTES]):
            raise ArchiveError("the archive ends inside a frame")
        try:
            parts.append(stream.decompress(chunk))
        except zstandard.ZstdError as error:
            raise ArchiveError(f"the frame near byte {offset} is damaged") from error
        offset += len(chunk)
    return b"".join(parts), offset - len(stream.unused_data)
