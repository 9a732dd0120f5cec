"""Language of a text from a bidirectional gated recurrent network over its bytes.

The network labels every byte position; the mean of a document's position
probabilities decides. It is trained in numpy by backpropagation through time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.llm.sampling import sample_per_class
from presswork.session import ship_package

#: Units of each direction, bytes that the network reads at a stretch, and stretches at a time.
UNITS, STRETCH, TOGETHER = 8, 128, 1024
#: Documents of each language to learn from, stretches of each, their characters, and training steps.
PER_LANGUAGE, STRETCHES, SNIPPET, STEPS = 400, 32, 64, 250
LETTER = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    """Whether any character is a letter; signs such as ½ and ² are none."""
    return any(m[0].isalpha() for m in LETTER.finditer(text))


@dataclass
class Network:
    """``enter`` (2, 3 units, 256) holds what each byte adds to the gates, ``carry`` (2, 3 units, units) what
    the state adds, ``read`` (languages, 2 units + 1) turns both directions' states into scores."""

    languages: list[str]
    enter: np.ndarray
    carry: np.ndarray
    read: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.enter, self.carry, self.read]


def new_network(languages: list[str], seed: int = 1) -> Network:
    draw = np.random.default_rng(seed)
    shapes = (2, 3 * UNITS, 256), (2, 3 * UNITS, UNITS), (len(languages), 2 * UNITS + 1)
    return Network(languages, *(draw.normal(0, s, shape).astype(np.float32) for s, shape in zip((0.3, 0.3, 0.1), shapes)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def _states(net: Network, side: int, codes: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States (time, units, texts) after each byte of ``codes`` (time, texts); side 1 reads backwards."""
    h, out = np.zeros((UNITS, codes.shape[1]), np.float32), np.empty((len(codes), UNITS, codes.shape[1]), np.float32)
    places, enter = codes.astype(np.intp), net.enter[side]
    for t in range(len(codes)) if side == 0 else reversed(range(len(codes))):
        x, carried = enter.take(places[t], axis=1, mode="clip"), net.carry[side] @ h
        gates = _sigmoid(x[:2 * UNITS] + carried[:2 * UNITS])
        keep, reset = gates[:UNITS], gates[UNITS:]
        new = reset * carried[2 * UNITS:]
        new += x[2 * UNITS:]
        np.tanh(new, out=new)
        if trace is not None:
            trace.append((t, h, keep, reset, new, carried[2 * UNITS:]))
        h = new + keep * (h - new)
        out[t] = h
    return out


def _chances(net: Network, both: np.ndarray) -> np.ndarray:
    """Language probabilities (time, languages, texts) at every position."""
    scores = net.read[:, :-1] @ both + net.read[:, -1:]
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def gradients(net: Network, codes: np.ndarray, truth: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean cross-entropy over all positions of ``codes`` (time, texts), and its gradients."""
    traces: tuple[list, list] = ([], [])
    both = np.concatenate([_states(net, side, codes, traces[side]) for side in (0, 1)], axis=1)
    chances = _chances(net, both)
    texts, size = np.arange(codes.shape[1]), codes.size
    loss = -np.log(np.maximum(chances[:, truth, texts], 1e-9)).mean()
    chances[:, truth, texts] -= 1
    chances /= size
    up = [np.zeros_like(p) for p in net.parameters()]
    up[2][:, :-1], up[2][:, -1] = np.einsum("tlb,tub->lu", chances, both), chances.sum(axis=(0, 2))
    back = net.read[:, :-1].T @ chances
    for side in (0, 1):
        later = np.zeros((UNITS, codes.shape[1]), np.float32)
        for t, before, keep, reset, new, carried in reversed(traces[side]):
            down = back[t, side * UNITS:(side + 1) * UNITS] + later
            new_in = down * (1 - keep) * (1 - new * new)
            keep_in = down * (before - new) * keep * (1 - keep)
            reset_in = new_in * carried * reset * (1 - reset)
            gates = np.concatenate((keep_in, reset_in, new_in))
            through = np.concatenate((keep_in, reset_in, new_in * reset))
            np.add.at(up[0][side].T, codes[t], gates.T)
            up[1][side] += through @ before.T
            later = down * keep + net.carry[side].T @ through
    return float(loss), up


def train(samples: list[tuple[str, str]], steps: int = STEPS, stretch: int = 48, at_once: int = 192, seed: int = 1) -> Network:
    """A network from (language, text) samples; every language is drawn equally often."""
    languages = sorted({lang for lang, _ in samples})
    net, draw = new_network(languages, seed), np.random.default_rng(seed)
    pools = [[np.frombuffer(t.encode("utf-8", "replace").ljust(stretch), np.uint8) for lang, t in samples if lang == name] for name in languages]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()]
    for step in range(1, steps + 1 if len(languages) > 1 else 1):
        truth = draw.integers(len(languages), size=at_once)
        codes = np.empty((stretch, at_once), np.uint8)
        for i, k in enumerate(truth):
            text = pools[k][draw.integers(len(pools[k]))]
            begin = draw.integers(len(text) - stretch + 1)
            codes[:, i] = text[begin:begin + stretch]
        _, up = gradients(net, codes, truth)
        rate = 0.02 * (1 - step / (steps + 1))
        for p, g, (m, v) in zip(net.parameters(), up, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return net


def pooled(net: Network, texts: list[bytes]) -> np.ndarray:
    """Mean probabilities (texts, languages) over all positions of each text, read in stretches."""
    counts = np.array([-(-len(t) // STRETCH) for t in texts])
    owners, total = np.repeat(np.arange(len(texts)), counts), np.zeros((len(texts), len(net.languages)))
    codes = np.frombuffer(b"".join(t.ljust(n * STRETCH, b"\0") for t, n in zip(texts, counts.tolist())), np.uint8).reshape(-1, STRETCH)
    left = np.concatenate([len(t) - np.arange(n) * STRETCH for t, n in zip(texts, counts.tolist())] + [np.zeros(0, int)])
    for begin in range(0, len(codes), TOGETHER):
        part = np.ascontiguousarray(codes[begin:begin + TOGETHER].T)
        chances = _chances(net, np.concatenate([_states(net, side, part) for side in (0, 1)], axis=1))
        chances *= (np.arange(STRETCH)[:, None] < left[begin:begin + TOGETHER])[:, None]
        np.add.at(total, owners[begin:begin + TOGETHER], chances.sum(axis=0).T)
    return total / np.maximum([[len(t)] for t in texts], 1) if len(texts) else total


def fit(docs: DataFrame) -> Network:
    """``docs`` (doc_id, text, lang) -> a network trained on a bounded sample.

    It takes at most ``PER_LANGUAGE`` documents of each language. ``STRETCHES`` stretches,
    spread evenly over the whole text, stand for each; a text that is no longer than
    these together is taken as it is.
    """
    known = docs.where("lang IS NOT NULL AND length(trim(text)) > 0")
    chosen = sample_per_class(known.select("doc_id", F.col("lang").alias("label")), PER_LANGUAGE)
    last = F.length("text") - SNIPPET
    spread = F.transform(F.sequence(F.lit(0), F.lit(STRETCHES - 1)), lambda i: F.substring(
        "text", F.floor(last * i / (STRETCHES - 1)).cast("int") + 1, F.lit(SNIPPET)))
    parts = F.when(F.length("text") <= STRETCHES * SNIPPET, F.array("text")).otherwise(spread)
    rows = (known.join(F.broadcast(chosen.select("doc_id")), "doc_id")
            .select("lang", F.explode(parts).alias("text")).collect())
    return train(sorted((r.lang, r.text) for r in rows))


def identify(docs: DataFrame, net: Network) -> DataFrame:
    """``docs`` (doc_id, text) -> (doc_id, lang_pred, score), one row for each row.

    All bytes of a text are read. ``lang_pred`` is ``und`` and ``score`` 0 for null texts, texts
    without a letter, and networks that know no language.
    """
    ship_package(docs.sparkSession)
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang_pred string, score double")
    def languages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [t or "" for t in batch.to_pylist()]
            said = [i for i, t in enumerate(texts) if net.languages and has_letter(t)]
            out = [{"lang_pred": "und", "score": 0.0} for _ in texts]
            for begin in range(0, len(said), 500):
                some = said[begin:begin + 500]
                for i, chances in zip(some, pooled(net, [texts[i].encode("utf-8", "surrogatepass") for i in some])):
                    out[i] = {"lang_pred": net.languages[int(chances.argmax())], "score": float(min(1.0, chances.max()))}
            yield pa.array(out, kind)

    return docs.select("doc_id", languages("text").alias("found")).select("doc_id", "found.*")
