"""Incremental UTF-8 decoding that buffers incomplete multi-byte sequences between chunks."""

REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# Well-formed UTF-8 sequences per the Unicode standard: (lead bytes, allowed values of each continuation byte).
_VALID_SEQUENCES = (
    (range(0x00, 0x80), ()),
    (range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    ((0xE0,), (range(0xA0, 0xC0), _CONTINUATION_BYTES)),
    ((*range(0xE1, 0xED), 0xEE, 0xEF), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    ((0xED,), (range(0x80, 0xA0), _CONTINUATION_BYTES)),
    ((0xF0,), (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    ((0xF4,), (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
)
_CONTINUATIONS_BY_LEAD_BYTE = {
    byte: expected for lead_bytes, expected in _VALID_SEQUENCES for byte in lead_bytes
}


class IncrementalUtf8Decoder:
    """Incremental decoder that tracks the incomplete sequence and the continuation bytes it still expects.

    Each maximal ill-formed subpart becomes one replacement character, as the Unicode standard recommends, so
    the output does not depend on chunk boundaries.
    """

    def __init__(self) -> None:
        self._open, self._expected = bytearray(), ()

    def feed(self, data: bytes) -> str:
        """Decode the next chunk and return the characters it completes."""
        # Any non-continuation byte resets the state machine, so only the head and tail of ``data`` need it.
        first_lead = len(data) - len(data.lstrip(_CONTINUATION_BYTES))
        last_lead = len(data.rstrip(_CONTINUATION_BYTES)) - 1
        if last_lead <= first_lead:
            return self._steps(data)
        head = self._steps(data[:first_lead]) + self.finish()
        return (
            head
            + data[first_lead:last_lead].decode(errors="replace")
            + self._steps(data[last_lead:])
        )

    def finish(self) -> str:
        """Reset the decoder for reuse, returning a replacement character if the stream ended mid-sequence."""
        was_incomplete, self._expected = bool(self._open), ()
        self._open.clear()
        return REPLACEMENT_CHAR * was_incomplete

    def _steps(self, data: bytes) -> str:
        return "".join(map(self._step, data))

    def _step(self, byte: int) -> str:
        if self._expected and byte in self._expected[0]:
            text, self._expected = "", self._expected[1:]
        elif byte in _CONTINUATIONS_BY_LEAD_BYTE:
            text, self._expected = self.finish(), _CONTINUATIONS_BY_LEAD_BYTE[byte]
        else:
            return self.finish() + REPLACEMENT_CHAR
        self._open.append(byte)
        if not self._expected:
            text += self._open.decode()
            self._open.clear()
        return text
