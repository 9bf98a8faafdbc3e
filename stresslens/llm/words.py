"""Splitting long UTF-8 texts into words, in parts of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

PART = 4 << 20  # bytes split at a time


def byte_table(separators: bytes, to: bytes = b" ") -> bytes:
    """A translation table that lower-cases A-Z and turns every one of ``separators`` into ``to``."""
    table = bytearray(range(256))
    table[65:91] = range(97, 123)
    for sign in separators:
        table[sign] = to[0]
    return bytes(table)


def words_in_parts(text: bytes, mark: bytes = b"") -> Iterator[list[bytes]]:
    """The words of a text between ASCII white space, a part of the text at a time; every ``mark`` is a word of its own."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + PART) if at + PART < len(text) else -1
        part = text[at : end if end >= 0 else len(text)]
        yield (part.replace(mark, b" " + mark + b" ") if mark else part).split()
        at += len(part)
