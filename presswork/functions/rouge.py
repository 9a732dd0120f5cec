"""ROUGE scoring pieces (Lin, 2004), as computed by the common ``rouge-score``
package with stemming on.

Scoring text is lower-cased and every character outside a-z and 0-9 separates
tokens, so accented letters split words. Tokens longer than three characters
are Porter-stemmed. Spark cleans the texts, and one Arrow UDF takes them row by row,
so that a worker holds the tokens of one pair at a time.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from presswork.functions.stemmer import stem


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Token separators: by default every character outside a-z and 0-9 (so an
# accented letter splits a word, as the common scorer does); with ``unicode``,
# every character that is not a letter, combining mark or digit.
ASCII_TOKENS = "a-z0-9"
UNICODE_TOKENS = r"\p{L}\p{M}\p{N}"


def scoring_text(text, unicode: bool = False) -> Column:
    """Lower-cased runs of [a-z0-9] (or of Unicode letters, marks and digits) with one
    space between them. Lines stay apart; a null text is empty."""
    kept = UNICODE_TOKENS if unicode else ASCII_TOKENS
    return F.regexp_replace(F.lower(F.coalesce(_col(text), F.lit(""))), rf"[^{kept}\n]+", " ")


def raw_tokens(text, unicode: bool = False) -> Column:
    """The tokens of a text before stemming."""
    return F.filter(F.split(scoring_text(text, unicode), "[ \n]+"), lambda t: t != "")


def _stems(line: str) -> list[str]:
    return [stem(t) if len(t) > 3 else t for t in line.split()]


def _lcs_rows(a: list[str], b: list[str]) -> list[int]:
    """The table of longest common subsequences, each row as the bits of one integer: up to ``n`` tokens of ``b``, a
    row has as many zeros as the first tokens of ``a`` and those of ``b`` have in common (Hyyro, 2004)."""
    places: dict[str, int] = {}
    for j, token in enumerate(b):
        places[token] = places.get(token, 0) | 1 << j
    every = (1 << len(b)) - 1
    row, rows = every, [every]
    for token in a:
        hits = row & places.get(token, 0)
        row = (row + hits | row - hits) & every
        rows.append(row)
    return rows


def lcs_length(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence."""
    return len(b) - _lcs_rows(a, b)[-1].bit_count()


def _lcs_indices(ref: list[str], can: list[str]) -> list[int]:
    """Indices into ``ref`` of one longest common subsequence with ``can``."""
    rows = _lcs_rows(ref, can)
    i, j, out = len(ref), len(can), []
    left = j - rows[-1].bit_count()
    while left:
        if ref[i - 1] == can[j - 1]:
            out.append(i - 1)
            i, j, left = i - 1, j - 1, left - 1
        elif j - (rows[i - 1] & (1 << j) - 1).bit_count() < left:
            j -= 1
        else:
            i -= 1
    return out


def union_lcs_hits(ref_sents: list[list[str]], can_sents: list[list[str]]) -> int:
    """Summary-level overlap: per reference sentence, the union of its tokens on
    an LCS with each candidate sentence, each token counted while both texts
    still have unused copies of it."""
    cnt_r = Counter(t for s in ref_sents for t in s)
    cnt_c = Counter(t for s in can_sents for t in s)
    hits = 0
    for r in ref_sents:
        for idx in sorted(set().union(*[_lcs_indices(r, c) for c in can_sents])):
            tok = r[idx]
            if cnt_c[tok] > 0 and cnt_r[tok] > 0:
                hits += 1
                cnt_c[tok] -= 1
                cnt_r[tok] -= 1
    return hits


def clipped_overlap(a: list, b: list) -> int:
    """Shared items of two lists, each counted at most as often as it occurs on either side."""
    return sum((Counter(a) & Counter(b)).values())


MEASURES = {
    "unigrams": lambda p, r, _: clipped_overlap(p, r),
    "bigrams": lambda p, r, _: clipped_overlap(list(zip(p, p[1:])), list(zip(r, r[1:]))),
    "lcs": lambda p, r, _: lcs_length(p, r),
    "union_lcs": lambda p, r, lines: union_lcs_hits(*lines()),
}


def overlaps(prediction, reference, measures: list[str]) -> Column:
    """What two scoring texts have in common: a struct of the asked ``MEASURES`` and both token counts (``p``, ``r``)."""
    names = [*measures, "p", "r"]

    @F.arrow_udf(", ".join(f"{n} int" for n in names))
    def count(predictions: pa.Array, references: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(predictions, references):
            x, y = x.as_py(), y.as_py()
            p, r = _stems(x), _stems(y)
            found.append([*(MEASURES[m](p, r, lambda: [[_stems(s) for s in t.split("\n")] for t in (y, x)]) for m in measures),
                          len(p), len(r)])
        return pa.StructArray.from_arrays([pa.array([row[i] for row in found], pa.int32()) for i in range(len(names))], names)

    return count(_col(prediction), _col(reference))


def f1(overlap: Column, pred_len: Column, ref_len: Column) -> Column:
    """F1 of precision overlap/pred_len and recall overlap/ref_len; 0 when there
    is no overlap or either side is empty."""
    p = overlap / pred_len
    r = overlap / ref_len
    ok = (overlap > 0) & (pred_len > 0) & (ref_len > 0)
    return F.when(ok, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
