"""Language identification with a bidirectional gated recurrent network over bytes.

A text's UTF-8 bytes are cut into segments of fixed length. One recurrent
pass reads each segment forwards, one backwards, and a softmax over both
states gives language probabilities at every byte. The mean over all bytes
of the text are the document's probabilities. The network is small and is
trained here, in numpy, by backpropagation through time.

Segments of many texts advance together, one byte a step, so the work per
byte is a few vector operations, and memory is bounded by the block of
segments and not by a text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from tubelens.llm.common import held_out, labelled_texts, map_texts, read_documents

UNDETERMINED = "und"
HIDDEN = 8
SEGMENT = 64
BLOCK = 4096
PAD = 256
TEXTS_PER_LANGUAGE = 400
MAX_TRAINING_CHARS = 20_000
STEPS = 250
BATCH = 256
RATE = 0.02
_GATES = ("update", "reset", "candidate")


@dataclass
class LanguageModel:
    """Languages, and the parameters of the two directions and of the softmax.

    Each direction has an input table (one row per byte) and a recurrent
    matrix per gate; ``output`` has the softmax weights of both directions.
    """

    languages: list[str]
    forward: dict[str, np.ndarray] = field(default_factory=dict)
    backward: dict[str, np.ndarray] = field(default_factory=dict)
    output: dict[str, np.ndarray] = field(default_factory=dict)

    def parts(self) -> list[dict[str, np.ndarray]]:
        return [self.forward, self.backward, self.output]


def new_model(languages: list[str], rng: np.random.Generator) -> LanguageModel:
    def direction():
        return {f"{kind}_{gate}": rng.normal(0, 0.3, (rows, HIDDEN)).astype(np.float32)
                for gate in _GATES for kind, rows in (("byte", PAD + 1), ("state", HIDDEN))}

    return LanguageModel(languages, direction(), direction(), {
        "forward": rng.normal(0, 0.3, (HIDDEN, len(languages))).astype(np.float32),
        "backward": rng.normal(0, 0.3, (HIDDEN, len(languages))).astype(np.float32),
        "bias": np.zeros(len(languages), np.float32)})


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.tanh(x * np.float32(0.5), out=x)
    x += 1
    x *= np.float32(0.5)
    return x


def _read(weights: dict[str, np.ndarray], bytes_by_step: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after each step; ``bytes_by_step`` is (steps, segments). ``keep`` collects the gates."""
    state = np.zeros((bytes_by_step.shape[1], HIDDEN), np.float32)
    states = np.empty((len(bytes_by_step), *state.shape), np.float32)
    for t, now in enumerate(bytes_by_step):
        update = _sigmoid(weights["byte_update"].take(now, axis=0) + state @ weights["state_update"])
        reset = _sigmoid(weights["byte_reset"].take(now, axis=0) + state @ weights["state_reset"])
        candidate = np.tanh(weights["byte_candidate"].take(now, axis=0) + (reset * state) @ weights["state_candidate"])
        if keep is not None:
            keep.append((state, update, reset, candidate))
        state = state + update * (candidate - state)
        states[t] = state
    return states


def _learn_direction(weights: dict[str, np.ndarray], bytes_by_step: np.ndarray, kept: list,
                     wanted: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of one direction, from the last step to the first; ``wanted`` is the states' gradient."""
    grads = {name: np.zeros_like(w) for name, w in weights.items()}
    inputs = {gate: np.empty_like(wanted) for gate in _GATES}
    carried = np.zeros_like(wanted[0])
    for t in range(len(kept) - 1, -1, -1):
        state, update, reset, candidate = kept[t]
        ahead = carried + wanted[t]
        to_candidate = ahead * update * (1 - candidate * candidate)
        to_update = ahead * (candidate - state) * update * (1 - update)
        gated = to_candidate @ weights["state_candidate"].T
        to_reset = gated * state * reset * (1 - reset)
        grads["state_candidate"] += (reset * state).T @ to_candidate
        grads["state_update"] += state.T @ to_update
        grads["state_reset"] += state.T @ to_reset
        carried = (ahead * (1 - update) + gated * reset + to_update @ weights["state_update"].T
                   + to_reset @ weights["state_reset"].T)
        for gate, part in zip(_GATES, (to_update, to_reset, to_candidate)):
            inputs[gate][t] = part
    flat = bytes_by_step.ravel()
    for gate in _GATES:
        part = inputs[gate].reshape(-1, HIDDEN)
        grads[f"byte_{gate}"] = np.stack([np.bincount(flat, part[:, i], PAD + 1) for i in range(HIDDEN)], 1).astype(np.float32)
    return grads


def _position_probabilities(model: LanguageModel, ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
    scores = ahead @ model.output["forward"] + behind @ model.output["backward"] + model.output["bias"]
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=-1, keepdims=True)
    return scores


def segments_of(raw: bytes) -> np.ndarray:
    """A text's bytes as rows of ``SEGMENT``, the last one padded."""
    rows = -(-len(raw) // SEGMENT)
    out = np.full(rows * SEGMENT, PAD, np.int16)
    out[:len(raw)] = np.frombuffer(raw, np.uint8)
    return out.reshape(rows, SEGMENT)


def train(texts: list[str], labels: list[str], seed: int = 11) -> LanguageModel | None:
    """Fit the network so that every byte is labelled with its text's language; None without texts.

    Batches draw the same number of segments from each language, so rare
    languages are learned as well as common ones.
    """
    languages = sorted(set(labels))
    if not languages:
        return None
    rng = np.random.default_rng(seed)
    model = new_model(languages, rng)
    pools = [np.concatenate([segments_of(t.encode()) for t, l in zip(texts, labels) if l == name])
             for name in languages]
    moments = [{n: (np.zeros_like(w), np.zeros_like(w)) for n, w in part.items()} for part in model.parts()]
    truth = np.arange(BATCH) % len(languages)
    for step in range(1, STEPS + 1):
        batch = np.stack([pools[k][rng.integers(len(pools[k]))] for k in truth]).T
        kept_ahead, kept_behind = [], []
        ahead = _read(model.forward, batch, kept_ahead)
        behind = _read(model.backward, batch[::-1], kept_behind)
        error = _position_probabilities(model, ahead, behind[::-1])
        error[:, np.arange(BATCH), truth] -= 1
        error *= (batch != PAD)[:, :, None] / np.float32(max(1, (batch != PAD).sum()))
        flat = error.reshape(-1, len(languages))
        grads = [_learn_direction(model.forward, batch, kept_ahead, error @ model.output["forward"].T),
                 _learn_direction(model.backward, batch[::-1], kept_behind, (error @ model.output["backward"].T)[::-1]),
                 {"forward": ahead.reshape(-1, HIDDEN).T @ flat,
                  "backward": behind[::-1].reshape(-1, HIDDEN).T @ flat, "bias": flat.sum(axis=0)}]
        for part, grad, moment in zip(model.parts(), grads, moments):
            for name, w in part.items():
                m, v = moment[name]
                m += 0.1 * (grad[name] - m)
                v += 0.01 * (grad[name] ** 2 - v)
                w -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def _blocks(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All segments of the texts in blocks of ``BLOCK``, with the text each one belongs to."""
    held, owners, size = [], [], 0
    for i, text in enumerate(texts):
        rows = segments_of((text or "").encode())
        for start in range(0, len(rows), BLOCK):
            part = rows[start:start + BLOCK]
            held.append(part)
            owners.append(np.full(len(part), i))
            size += len(part)
            if size >= BLOCK:
                yield np.concatenate(held), np.concatenate(owners)
                held, owners, size = [], [], 0
    if held:
        yield np.concatenate(held), np.concatenate(owners)


def document_probabilities(model: LanguageModel, texts: list[str | None]) -> np.ndarray:
    """Mean language probabilities over all bytes of each text; zeros for a text without bytes."""
    total = np.zeros((len(texts), len(model.languages)))
    count = np.zeros(len(texts))
    for rows, owner in _blocks(texts):
        steps = np.ascontiguousarray(rows.T)
        at_byte = _position_probabilities(model, _read(model.forward, steps), _read(model.backward, steps[::-1])[::-1])
        real = steps != PAD
        at_byte[~real] = 0
        sums = at_byte.sum(axis=0)
        for k in range(len(model.languages)):
            total[:, k] += np.bincount(owner, sums[:, k], len(texts))
        count += np.bincount(owner, real.sum(axis=0), len(texts))
    return total / np.maximum(count, 1)[:, None]


def identify_language(df: DataFrame, model: LanguageModel | None, text: str = "text", keep=None) -> DataFrame:
    """Predict the language of every text.

    Returns ``row`` (the ``keep`` columns, by default all), ``lang_pred``
    and ``score``, the document probability of that language. A text that
    is null or has no letter is ``und`` with score 0, and so is every text
    if there was nothing to learn from.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)  # a few thousand numbers

    def predict(batches):
        fitted = shared.value
        for texts in batches:
            known = [i for i, t in enumerate(texts) if t is not None] if fitted else []
            labels, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
            if known:
                probabilities = document_probabilities(fitted, [texts[i] for i in known])
                for i, best, top in zip(known, probabilities.argmax(axis=1), probabilities.max(axis=1)):
                    labels[i], scores[i] = fitted.languages[best], min(1.0, float(top))
            yield [labels, scores]

    column = F.col(f"`{text}`")
    lettered = F.when(column.rlike(r"\p{L}"), column)
    return map_texts(df, lettered, keep or df.columns,
                     [StructField("lang_pred", StringType()), StructField("score", DoubleType())], predict)


def learn_languages(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE,
                    max_chars: int = MAX_TRAINING_CHARS) -> LanguageModel | None:
    """Train on rows of (text, lang); the sample is bounded by the two parameters."""
    rows, _ = labelled_texts(docs, "text", "lang", texts_per_language, max_chars)
    return train([r["text"] for r in rows], [r["label"] for r in rows])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those outside the held-out fold."""
    docs = read_documents(spark, data_dir)
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify_language(docs, model, keep=["doc_id"])
    return found.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score")
