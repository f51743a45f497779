"""Reading of ``tokenizers`` JSON files: how a text is split before merges are applied."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import regex

# The split rule that byte-level tokenizers use when their file states none.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                      r"|\s+(?!\S)|\s+")


class TextSplitter:
    """Splits texts into the units inside which a tokenizer merges symbols."""

    def __init__(self, spec: dict) -> None:
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = sorted(self.special, key=len, reverse=True)
        self._cut = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        normalizer = spec["normalizer"] or {"type": "Sequence", "normalizers": []}
        steps = [n["type"] for n in normalizer.get("normalizers", [normalizer])]
        if unknown := set(steps) - {"NFC", "Replace", "Lowercase"}:
            raise ValueError(f"unsupported normalizers: {sorted(unknown)}")
        self._nfc, self._lower = "NFC" in steps, "Lowercase" in steps
        before = spec["pre_tokenizer"]
        splits = [p["pattern"]["Regex"] for p in before.get("pretokenizers", [before])
                  if p["type"] == "Split"]
        self._units = regex.compile(splits[0] if splits else BYTE_LEVEL_PATTERN).findall

    def segments(self, text: str) -> Iterator[tuple[str | None, list[str]]]:
        """Pairs of a special string (or None) and the units of the ordinary text after it."""
        parts = self._cut.split(text) if self._cut and "<" in text else [text]
        yield None, self.units(parts[0])
        for name, rest in zip(parts[1::2], parts[2::2]):
            yield name, self.units(rest)

    def units(self, text: str) -> list[str]:
        if self._nfc and not text.isascii():
            text = unicodedata.normalize("NFC", text)
        if self._lower:
            # A capital sigma becomes the same small letter everywhere, also at a word's end.
            text = text.replace("Σ", "σ").lower()
        return self._units(text)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]
