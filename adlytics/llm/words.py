"""Words of letters and digits."""

from __future__ import annotations

# Each byte as it counts in a word: A-Z as a-z, digits and all bytes of characters beyond ASCII
# as they are, and everything else as a space.
IN_WORDS = bytes(ord(" ") if byte < 128 and not chr(byte).isalnum() else ord(chr(byte).lower())
                 if byte < 128 else byte for byte in range(256))


def word_list(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, in order: runs of letters, digits and non-ASCII characters."""
    return text.translate(IN_WORDS).split()
