"""Splitting whole texts into words, as bytes."""

from __future__ import annotations

# A-Z become lower case; of ASCII only letters and digits belong to words, and every byte of
# a character beyond ASCII does.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def folded_words(text: bytes | None) -> list[bytes]:
    """Lower-case words of letters, digits and characters beyond ASCII; null has none."""
    return text.translate(FOLD).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case; null has none."""
    return text.lower().split() if text else []
