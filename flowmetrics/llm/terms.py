"""Terms of a text: runs of ASCII letters, digits and everything beyond ASCII."""

from __future__ import annotations


def _folded(code: int) -> int:
    char = chr(code)
    return code if code > 127 else ord(char.lower()) if char.isalnum() else ord(" ")


# A-Z to lower case; other ASCII characters than letters and digits to a space
_FOLD = bytes(map(_folded, range(256)))


def split_terms(text: str | None) -> list[bytes]:
    """The UTF-8 terms of a text, only A-Z in lower case; none for a null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()
