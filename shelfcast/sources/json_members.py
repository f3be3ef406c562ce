"""Streaming parser that reads a JSON object member by member, so it doesn't have to fit in a task's memory."""

import json
import re
from collections.abc import Iterator
from typing import TextIO

_READ_CHARACTERS = 1 << 16
_WHITESPACE = re.compile(r"[ \t\n\r]*")
_END_OF_VALUE = re.compile(r"[ \t\n\r]*[,:}]")


class JsonCursor:
    """A cursor over a JSON text stream. Malformed input raises ``ValueError``."""

    def __init__(self, stream: TextIO):
        self._stream = stream
        self._text = ""
        self._position = 0
        self._decoder = json.JSONDecoder()

    def keys(self) -> Iterator[str]:
        """Yield the keys of the next object. After each key, consume its value with ``value`` or ``keys``."""
        self._take("{")
        if self.peek() == "}":
            self._take("}")
            return
        while True:
            if self.peek() != '"':
                raise ValueError("expected a key")
            key = self.value()
            self._take(":")
            yield key
            if self._take(",}") == "}":
                return

    def value(self) -> object:
        """Parse and return the next complete value inside an object."""
        self.peek()
        while True:
            try:
                value, end = self._decoder.raw_decode(self._text, self._position)
            except json.JSONDecodeError:
                end = None
            if end and _END_OF_VALUE.match(self._text, end):
                self._position = end
                return value
            if not self._read_more():
                raise ValueError("expected a value")

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or an empty string at EOF."""
        while True:
            self._position = _WHITESPACE.match(self._text, self._position).end()
            if self._position < len(self._text) or not self._read_more():
                return self._text[self._position : self._position + 1]

    def _take(self, expected: str) -> str:
        character = self.peek()
        if not character or character not in expected:
            raise ValueError(f"expected one of {expected}")
        self._position += 1
        return character

    def _read_more(self) -> bool:
        unread = self._text[self._position :]
        self._text, self._position = (
            unread + self._stream.read(max(_READ_CHARACTERS, len(unread))),
            0,
        )
        return len(self._text) > len(unread)
