"""Normalize obfuscations used to evade word lists: homoglyphs, diacritics, leetspeak and invisible characters."""

import re
import sys
import unicodedata

import numpy as np

# Map Cyrillic, Greek and Latin homoglyphs to the ASCII letters they resemble.
_HOMOGLYPHS = str.maketrans(
    "АВЕКМНОРСТУХІЈЅавекмнорстухіјѕԁԛԝһӏΑΒΕΖΗΙΚΜΝΟΡΤΥΧαβεηικνορτυχωıɡøłđ",
    "abekmhopctyxijsabekmhopctyxijsdqwhlabezhikmnoptyxabenikvoptuxwigold",
)
# Leetspeak digits and symbols, paired by position with the letters they stand for.
_LEET_CHARS = b"01345789@$!"
_LEET_LETTERS = b"oieastbgasi"

_LEET_TO_LETTERS = bytes.maketrans(_LEET_CHARS, _LEET_LETTERS)
_SYMBOLS_TO_SPACES = bytes.maketrans(b"@$!", b"   ")
_LEET_RUN_PATTERN = re.compile(rb"[0-9@$!][0-9@$!]*")
_DROPPED, _NOT_YET_SEEN = 0, sys.maxunicode + 1

_code_point_cache = np.full(sys.maxunicode + 1, _NOT_YET_SEEN, np.uint32)


def normalize_text(text: str) -> str:
    """Normalize text to plain lowercase words, with a single space before, between and after them.

    Digits are decoded as leetspeak when adjacent to a letter, as are ``@``, ``$`` and ``!`` inside a word, and ``@``
    and ``$`` at the start of one. Standalone numbers are preserved, and any other punctuation separates words.
    """
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    normalized = _code_point_cache.take(code_points)
    if normalized.max() == _NOT_YET_SEEN:
        for code_point in np.unique(code_points[normalized == _NOT_YET_SEEN]).tolist():
            _code_point_cache[code_point] = _normalize_char(chr(code_point))
        normalized = _code_point_cache.take(code_points)
    data = (
        normalized.tobytes()
        .decode("utf-32-le")
        .encode()
        .replace(bytes([_DROPPED]), b"")
    )
    byte_values = np.frombuffer(
        _LEET_RUN_PATTERN.sub(_decode_leetspeak, data).translate(_SYMBOLS_TO_SPACES),
        np.uint8,
    )
    is_space = byte_values == ord(" ")
    return (
        " "
        + byte_values[1:].compress(~(is_space[1:] & is_space[:-1])).tobytes().decode()
    )


def _normalize_char(character: str) -> int:
    if unicodedata.category(character) in ("Mn", "Me", "Cf"):
        return _DROPPED
    letters = [
        part
        for part in unicodedata.normalize("NFKD", character)
        if not unicodedata.combining(part)
    ]
    base = (
        (letters[0] if len(letters) == 1 else character)
        .translate(_HOMOGLYPHS)
        .lower()
        .translate(_HOMOGLYPHS)[0]
    )
    is_word_char = base.isalnum() or base in "@$!" or unicodedata.category(base) == "Mc"
    return ord(base if is_word_char else " ")


def _decode_leetspeak(match: re.Match) -> bytes:
    run, data = match[0], match.string
    follows_letter, precedes_letter = (
        data[pos : pos + 1].isalpha() for pos in (match.start() - 1, match.end())
    )
    if not follows_letter and not precedes_letter:
        return run
    start = 0 if follows_letter else len(run) - len(run.lstrip(b"!"))
    end = len(run) if precedes_letter else len(run.rstrip(b"@$!"))
    return run[:start] + run[start:end].translate(_LEET_TO_LETTERS) + run[end:]
