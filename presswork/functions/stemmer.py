"""Porter stemmer (M. F. Porter, "An algorithm for suffix stripping", 1980), with
the common extensions used by ROUGE scorers: irregular forms, short-word and
``-ies``/``-ied`` handling, ``y`` -> ``i`` only after a consonant, and the extra
step-2 suffixes ``-alli``, ``-bli``, ``-fulli`` and ``-logi``.

Plain Python on purpose: it runs once per distinct token of the vocabulary
seen in a batch, inside a vectorized UDF.
"""

from __future__ import annotations

from functools import lru_cache

_VOWELS = frozenset("aeiou")

# Irregular forms: stem -> surface forms that map to it.
_IRREGULAR = {
    "sky": ["sky", "skies"],
    "die": ["dying"],
    "lie": ["lying"],
    "tie": ["tying"],
    "news": ["news"],
    "inning": ["innings", "inning"],
    "outing": ["outings", "outing"],
    "canning": ["cannings", "canning"],
    "howe": ["howe"],
    "proceed": ["proceed"],
    "exceed": ["exceed"],
    "succeed": ["succeed"],
}
_POOL = {form: stem for stem, forms in _IRREGULAR.items() for form in forms}


def _cons(w: str, i: int) -> bool:
    if w[i] in _VOWELS:
        return False
    if w[i] == "y":
        return True if i == 0 else not _cons(w, i - 1)
    return True


def _measure(stem: str) -> int:
    seq = "".join("c" if _cons(stem, i) else "v" for i in range(len(stem)))
    return seq.count("vc")


def _has_vowel(stem: str) -> bool:
    return any(not _cons(stem, i) for i in range(len(stem)))


def _double_cons(w: str) -> bool:
    return len(w) >= 2 and w[-1] == w[-2] and _cons(w, len(w) - 1)


def _cvc(w: str) -> bool:
    n = len(w)
    if n >= 3 and _cons(w, n - 3) and not _cons(w, n - 2) and _cons(w, n - 1) and w[-1] not in "wxy":
        return True
    return n == 2 and not _cons(w, 0) and _cons(w, 1)


def _positive(stem: str) -> bool:
    return _measure(stem) > 0


def _rules(word: str, rules) -> str:
    """Apply the first rule whose suffix matches; if its condition fails the
    word is returned unchanged."""
    for suffix, repl, cond in rules:
        if suffix == "*d":
            if _double_cons(word):
                stem = word[:-2]
                return stem + repl if cond is None or cond(stem) else word
            continue
        if word.endswith(suffix):
            stem = word[: len(word) - len(suffix)] if suffix else word
            return stem + repl if cond is None or cond(stem) else word
    return word


def _step1a(w: str) -> str:
    if w.endswith("ies") and len(w) == 4:
        return w[:-3] + "ie"
    return _rules(w, [("sses", "ss", None), ("ies", "i", None), ("ss", "ss", None), ("s", "", None)])


def _step1b(w: str) -> str:
    if w.endswith("ied"):
        return w[:-3] + ("ie" if len(w) == 4 else "i")
    if w.endswith("eed"):
        stem = w[:-3]
        return stem + "ee" if _measure(stem) > 0 else w
    inter = None
    for suffix in ("ed", "ing"):
        if w.endswith(suffix):
            stem = w[: -len(suffix)]
            if _has_vowel(stem):
                inter = stem
                break
    if inter is None:
        return w
    return _rules(inter, [
        ("at", "ate", None),
        ("bl", "ble", None),
        ("iz", "ize", None),
        ("*d", inter[-1] if inter else "", lambda s: inter[-1] not in "lsz"),
        ("", "e", lambda s: _measure(s) == 1 and _cvc(s)),
    ])


def _step1c(w: str) -> str:
    return _rules(w, [("y", "i", lambda s: len(s) > 1 and _cons(s, len(s) - 1))])


def _step2(w: str) -> str:
    if w.endswith("alli") and _positive(w[:-4]):
        return _step2(w[:-4] + "al")
    rules = [
        ("ational", "ate", _positive), ("tional", "tion", _positive),
        ("enci", "ence", _positive), ("anci", "ance", _positive),
        ("izer", "ize", _positive), ("bli", "ble", _positive),
        ("alli", "al", _positive), ("entli", "ent", _positive),
        ("eli", "e", _positive), ("ousli", "ous", _positive),
        ("ization", "ize", _positive), ("ation", "ate", _positive),
        ("ator", "ate", _positive), ("alism", "al", _positive),
        ("iveness", "ive", _positive), ("fulness", "ful", _positive),
        ("ousness", "ous", _positive), ("aliti", "al", _positive),
        ("iviti", "ive", _positive), ("biliti", "ble", _positive),
        ("fulli", "ful", _positive),
        ("logi", "log", lambda s: _positive(w[:-3])),
    ]
    return _rules(w, rules)


def _step3(w: str) -> str:
    return _rules(w, [
        ("icate", "ic", _positive), ("ative", "", _positive), ("alize", "al", _positive),
        ("iciti", "ic", _positive), ("ical", "ic", _positive), ("ful", "", _positive),
        ("ness", "", _positive),
    ])


def _step4(w: str) -> str:
    def gt1(s):
        return _measure(s) > 1
    return _rules(w, [
        ("al", "", gt1), ("ance", "", gt1), ("ence", "", gt1), ("er", "", gt1),
        ("ic", "", gt1), ("able", "", gt1), ("ible", "", gt1), ("ant", "", gt1),
        ("ement", "", gt1), ("ment", "", gt1), ("ent", "", gt1),
        ("ion", "", lambda s: _measure(s) > 1 and s[-1:] in ("s", "t")),
        ("ou", "", gt1), ("ism", "", gt1), ("ate", "", gt1), ("iti", "", gt1),
        ("ous", "", gt1), ("ive", "", gt1), ("ize", "", gt1),
    ])


def _step5a(w: str) -> str:
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            return stem
    return w


def _step5b(w: str) -> str:
    return _rules(w, [("ll", "l", lambda s: _measure(w[:-1]) > 1)])


@lru_cache(maxsize=1 << 16)
def stem(word: str) -> str:
    """Porter stem of a lower-case word."""
    w = word.lower()
    if w in _POOL:
        return _POOL[w]
    if len(w) <= 2:
        return w
    for step in (_step1a, _step1b, _step1c, _step2, _step3, _step4, _step5a, _step5b):
        w = step(w)
    return w
