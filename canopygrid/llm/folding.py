"""Text normalisation for matching obfuscated words against a word list."""

from __future__ import annotations

import re
import unicodedata

from canopygrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A term ending in this wildcard matches any word with that prefix.
SUFFIX_WILDCARD = "*"

# Maps Cyrillic and Greek homoglyphs to Latin letters.
_HOMOGLYPHS = (
    str.maketrans("АВЕКМНОРСТУХЅІЈ", "ABEKMHOPCTYXSIJ")
    | str.maketrans("авгекмнопрстухѕіјһӏԁԛԝ", "abrekmhonpctyxsijhldqw")
    | str.maketrans("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")
    | str.maketrans("αβγεηικνορτυχω", "abyenikvoptuxw")
)

# Maps leetspeak digits and symbols to letters.
_LEETSPEAK_TABLE = bytes.maketrans(b"0134578@$!", b"oieastbasi")

_NON_LATIN_PATTERN = re.compile(r"[^\x00-\x7f\xc0-ɏ]+")

# Symbols are decoded only before a letter or digit; "!" must also follow one.
_SYMBOL_PATTERN = re.compile(rb"[@$!]+")
_DIGIT_PATTERN = re.compile(rb"[0-9]+")
_WORD_BYTES = frozenset(
    byte for byte in range(256) if byte > 0x7F or chr(byte).isalnum()
)
_NON_WORD_TO_SPACE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
)


def normalise_text(text: str) -> str:
    """Normalise text to lowercase words, each delimited by a single space on both sides.

    Converts full-width letters, styled letters and homoglyphs to Latin, removes invisible
    characters and decodes leetspeak within words. Standalone numbers and accents are preserved.
    """
    if not text.isascii():
        text = _NON_LATIN_PATTERN.sub(_latinise, unicodedata.normalize("NFKC", text))
    data = _SYMBOL_PATTERN.sub(_decode_leet_symbols, f" {text.lower()} ".encode())
    words = (
        _DIGIT_PATTERN.sub(_decode_leet_digits, data)
        .translate(_NON_WORD_TO_SPACE)
        .split()
    )
    return b" ".join([b"", *words, b""]).decode()


def spelling_variants(term: str) -> set[str]:
    """Return a term's normalised spellings, allowing for "1" decoding to "i" when it meant "l"."""
    normalised = (
        normalise_text(term).rstrip()
        if term.endswith(SUFFIX_WILDCARD)
        else normalise_text(term)
    )
    return {normalised, normalised.replace("l", "i")} if normalised.strip() else set()


def _latinise(run: re.Match) -> str:
    def normalise_char(char: str) -> str:
        category = unicodedata.category(char)
        return "" if category in ("Cf", "Mn") else char if category[0] in "LNM" else " "

    return "".join(map(normalise_char, run[0].translate(_HOMOGLYPHS)))


def _decode_leet_symbols(run: re.Match) -> bytes:
    word_before, word_after = (
        run.string[i] in _WORD_BYTES for i in (run.start() - 1, run.end())
    )
    return (
        run[0].translate(_LEETSPEAK_TABLE)
        if word_after and (word_before or b"!" not in run[0])
        else b" "
    )


def _decode_leet_digits(run: re.Match) -> bytes:
    in_word = (
        run.string[run.start() - 1] in _WORD_BYTES
        or run.string[run.end()] in _WORD_BYTES
    )
    return run[0].translate(_LEETSPEAK_TABLE) if in_word else run[0]
