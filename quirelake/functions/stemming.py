"""Porter stemmer. See M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980."""

import re
from collections.abc import Mapping

_STEMMABLE = re.compile("[a-z]{3,}")

# Suffix rules for steps 1a, 2, 3 and 4, in the order given in the paper.
_PLURALS = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
_DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_DERIVATIONS = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_ENDINGS = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)


def stem(word: str) -> str:
    """Stem a word of three or more lowercase ASCII letters. Return other words unchanged."""
    if not _STEMMABLE.fullmatch(word):
        return word
    word = _strip_participle_suffix(_replace_suffix(word, _PLURALS, min_measure=0))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _replace_suffix(word, _DOUBLE_SUFFIXES, min_measure=1)
    word = _replace_suffix(word, _DERIVATIONS, min_measure=1)
    if not word.endswith("ion") or word.endswith(("sion", "tion")):
        word = _replace_suffix(word, _ENDINGS, min_measure=2)
    if word.endswith("e") and _measure(word[:-1]) > (
        1 if _ends_with_cvc(word[:-1]) else 0
    ):
        word = word[:-1]
    if word.endswith("ll") and _measure(word) > 1:
        word = word[:-1]
    return word


def _consonant_vowel_pattern(word: str) -> str:
    """Return a word's consonant/vowel pattern, e.g. 'toy' -> 'cvc', 'syzygy' -> 'cvcvcv'."""
    pattern = []
    for letter in word:
        is_vowel = letter in "aeiou" or (letter == "y" and pattern[-1:] == ["c"])
        pattern.append("v" if is_vowel else "c")
    return "".join(pattern)


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _ends_with_cvc(word: str) -> bool:
    return _consonant_vowel_pattern(word).endswith("cvc") and word[-1] not in "wxy"


def _replace_suffix(word: str, rules: Mapping[str, str], min_measure: int) -> str:
    """Replace the longest matching suffix if the stem's measure is at least `min_measure`."""
    if not word.endswith(tuple(rules)):
        return word
    suffix = max(filter(word.endswith, rules), key=len)
    base = word.removesuffix(suffix)
    return base + rules[suffix] if _measure(base) >= min_measure else word


def _strip_participle_suffix(word: str) -> str:
    if word.endswith("eed"):
        return _replace_suffix(word, {"eed": "ee"}, min_measure=1)
    base = word.removesuffix("ed" if word.endswith("ed") else "ing")
    if base == word or "v" not in _consonant_vowel_pattern(base):
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if base[-1] == base[-2:-1] and _consonant_vowel_pattern(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if _measure(base) == 1 and _ends_with_cvc(base) else base
