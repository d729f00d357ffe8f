"""Search for credentials in text: known forms by pattern, others by a character network.

Assignments to password-like names, cloud access keys and long hexadecimal
strings are found by their form and always reported. Every other long run of
key characters is a candidate: a convolutional network reads its characters
and the text around it, and a calibrated threshold that keeps the wanted
recall on held-out findings decides. The network is small and trained in numpy
on labelled findings.
"""

from __future__ import annotations

import hashlib
import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.llm.wordhash import small_batches

# Known forms in reporting order, with the least length of what must be secret.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
FORMS = (
    ("assign", ASSIGN, 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    # A run of 24 digits is found exactly where a run of any length would be.
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
OTHER = "model"
KINDS = [*(name for name, *_ in FORMS), OTHER]
LEAST = 16
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST},}}")
BEFORE, INSIDE, AFTER = 20, 40, 8
WIDTH, FILTERS, EMBEDDED = 5, 16, 8
PLACEHOLDER = "[secret]"


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every match of a known form that is long enough."""
    return [(m.start(), m.end(), kind) for kind, pattern, group, least in FORMS
            for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]


def candidate_spans(text: str, known: list) -> list[tuple[int, int]]:
    """Long runs of key characters; known spans are cut out of them."""
    out, known = [], sorted(known)
    for m in CANDIDATE.finditer(text):
        parts, at = [], m.start()
        for start, end, _ in known:
            if start < m.end() and end > at:
                parts.append((at, start))
                at = end
        out += [(a, b) for a, b in [*parts, (at, m.end())] if b - a >= LEAST]
    return out


def reading_windows(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Overlapping stretches that cover a candidate, each as long as the network reads at once."""
    if end - start <= INSIDE:
        return [(start, end)]
    starts = [*range(start, end - INSIDE, INSIDE // 2), end - INSIDE]
    return [(a, a + INSIDE) for a in starts]


def _codes(examples: list[tuple[str, str, str]]) -> np.ndarray:
    """Characters before, inside and after as codes 0 to 97; 0 is padding, 1 not ASCII.

    Of a candidate longer than the window, both ends are read.
    """
    rows = []
    for before, inside, after in examples:
        if len(inside) > INSIDE:
            inside = inside[: INSIDE // 2] + inside[-INSIDE // 2 :]
        rows.append(before[-BEFORE:].rjust(BEFORE, "\0") + inside.ljust(INSIDE, "\0") + after[:AFTER].ljust(AFTER, "\0"))
    points = np.array(rows, f"U{BEFORE + INSIDE + AFTER}").view(np.uint32).reshape(len(rows), -1) if rows else np.zeros((0, BEFORE + INSIDE + AFTER), np.uint32)
    return np.where(points == 0, 0, np.where(points < 128, np.maximum(points.astype(np.int64) - 30, 1), 1))


@dataclass
class SecretModel:
    """Character embedding, one convolution, maximum and mean over positions, one output."""

    embedding: np.ndarray
    filters: np.ndarray
    output: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)  # calibration: slope and intercept of the log odds
    threshold: float = 0.5

    def _forward(self, codes: np.ndarray) -> tuple:
        x = self.embedding[codes]
        windows = np.lib.stride_tricks.sliding_window_view(x, WIDTH, axis=1).reshape(len(x), -1, WIDTH * EMBEDDED)
        active = np.maximum(windows @ self.filters, 0)
        top = active.argmax(1)
        pooled = np.concatenate([active.max(1), active.mean(1), np.ones((len(x), 1))], 1)
        return windows, active, top, pooled, pooled @ self.output

    def probabilities(self, examples: list[tuple[str, str, str]]) -> np.ndarray:
        if not examples:
            return np.zeros(0)
        slope, intercept = self.scale
        return 1 / (1 + np.exp(-np.clip(slope * self._forward(_codes(examples))[-1] + intercept, -50, 50)))


def train(examples: list[tuple[str, str, str]], labels: list[int], recall: float = 0.98, strictest: float = 0.99,
          epochs: int = 10, seed: int = 5) -> SecretModel:
    """Fit, calibrate on a held-out fifth, and set the highest threshold up to ``strictest`` with the wanted recall there."""
    rng = np.random.default_rng(seed)
    codes, truth = _codes(examples), np.array(labels, float)
    order = rng.permutation(len(codes))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    model = SecretModel(rng.normal(0, 0.5, (98, EMBEDDED)), rng.normal(0, 0.3, (WIDTH * EMBEDDED, FILTERS)), rng.normal(0, 0.3, 2 * FILTERS + 1))
    parameters = [model.embedding, model.filters, model.output]
    first, second, i = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(used), max(1, len(used) // 128)):
            i += 1
            for p, g, m, v in zip(parameters, _gradients(model, codes[rows], truth[rows]), first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**i)) / (np.sqrt(v / (1 - 0.99**i)) + 1e-8)
    odds = model._forward(codes[held])[-1]
    slope, intercept = 1.0, 0.0
    for _ in range(300):
        error = 1 / (1 + np.exp(-np.clip(slope * odds + intercept, -50, 50))) - truth[held]
        slope, intercept = slope - 0.05 * (error * odds).mean(), intercept - 0.05 * error.mean()
    model.scale = (max(slope, 1e-3), intercept)
    found = np.sort(1 / (1 + np.exp(-np.clip(model.scale[0] * odds[truth[held] == 1] + intercept, -50, 50))))
    model.threshold = min(strictest, float(found[int((1 - recall) * len(found))])) if len(found) else strictest
    return model


def _gradients(model: SecretModel, codes: np.ndarray, truth: np.ndarray) -> list:
    """Gradients of the mean logistic loss."""
    windows, active, top, pooled, odds = model._forward(codes)
    error = (1 / (1 + np.exp(-np.clip(odds, -50, 50))) - truth) / len(codes)
    back = error[:, None] * model.output[: 2 * FILTERS]
    to_active = np.repeat(back[:, None, FILTERS:] / active.shape[1], active.shape[1], 1)
    np.put_along_axis(to_active, top[:, None], np.take_along_axis(to_active, top[:, None], 1) + back[:, None, :FILTERS], 1)
    to_active *= active > 0
    to_windows = (to_active @ model.filters.T).reshape(len(codes), -1, EMBEDDED, WIDTH)
    to_characters = np.zeros((*codes.shape, EMBEDDED))
    for j in range(WIDTH):
        to_characters[:, j : j + active.shape[1]] += to_windows[..., j]
    to_embedding = np.stack([np.bincount(codes.ravel(), to_characters[..., e].ravel(), len(model.embedding)) for e in range(EMBEDDED)], 1)
    return [to_embedding, np.einsum("npi,npf->if", windows, to_active, optimize=True), pooled.T @ error]


def made_up_findings(n: int = 4000, seed: int = 11) -> tuple[list, list]:
    """Labelled findings invented by rule: random keys, and long runs that are none."""
    rng = np.random.default_rng(seed)

    def pick(characters, least, most):
        return "".join(rng.choice(list(characters), rng.integers(least, most + 1)))

    def word():
        return "".join(pick("bcdfghklmnprstvw", 1, 1) + pick("aeiou", 1, 2) for _ in range(rng.integers(1, 5)))

    def long_word():
        """As in languages that join words, with any consonants together."""
        parts = ["".join(pick("bcdfghklmnprstwz", 0, 2) + pick("aeiou", 1, 1) + pick("bdhlmnrst", 0, 2)) for _ in range(14)]
        end = int(rng.integers(LEAST, 46))
        written = "".join(parts)[:end].ljust(LEAST, "e")
        return written.upper() if rng.random() < 0.2 else written.title() if rng.random() < 0.3 else written

    mixed, links = string.ascii_letters + string.digits, ["credential", "auth", "private key", "bearer", "key", "login", "access", "pwd"]
    secret = [
        lambda: pick(mixed, 20, 48), lambda: pick(mixed + "+/", 24, 60) + "=" * int(rng.integers(3)),
        lambda: pick(string.ascii_lowercase, 2, 4) + "_" + pick(mixed, 20, 40), lambda: pick(mixed + "-_", 24, 44),
        lambda: pick(string.ascii_uppercase + string.digits, 20, 32), lambda: pick(string.ascii_letters, 24, 48),
    ]
    plain = [
        lambda: "-".join(word() for _ in range(4)) + f"-{rng.integers(1, 3000)}", lambda: "/".join(word() for _ in range(4)) + f"/{rng.integers(1, 99)}",
        lambda: f"{word()}_{word()}_{word()}_{rng.integers(1, 99)}", lambda: "-" * int(rng.integers(10, 30)) + str(rng.integers(1, 9)) + "-" * 8,
        lambda: f"20{rng.integers(10, 30)}-{rng.integers(10, 13)}-{rng.integers(10, 29)}-{word()}-{word()}", lambda: (word() + word() + word()).ljust(16, "a") + str(rng.integers(1, 2030)),
        lambda: f"{rng.integers(10**7, 10**8)}-{rng.integers(10**7, 10**8)}-{rng.integers(1, 99)}", lambda: "".join(word().title() for _ in range(5)) + str(rng.integers(1, 9)),
        long_word, long_word, long_word, long_word, lambda: str(rng.choice(list("-_=/+x0"))) * int(rng.integers(LEAST, 60)), lambda: pick(string.digits, LEAST, 30),
        lambda: str(rng.choice(["-", "/", "_", "="])).join(word() for _ in range(6)).ljust(LEAST, "a"), lambda: "".join(word().title() for _ in range(6)).ljust(LEAST, "a"),
    ]
    examples, labels = [], []
    for i in range(n):
        label = i % 2
        before = " ".join(word() for _ in range(4)) + " "
        if rng.random() < (0.6 if label else 0.1):
            before += str(rng.choice(links)) + str(rng.choice([": ", "=", " ", ' = "']))
        after = str(rng.choice(['"', " ", ".", "\n", ", "])) + word()
        make = secret if label else plain
        examples.append((before, make[rng.integers(len(make))](), after))
        labels.append(label)
    return examples, labels


def scan_texts(texts: list[str], model: SecretModel) -> list[list[tuple[int, int, str]]]:
    """All spans of each text, by start and then kind."""
    spans = [known_spans(text) for text in texts]
    where = [(i, run, a, b) for i, text in enumerate(texts) for run in candidate_spans(text, spans[i])
             for a, b in reading_windows(text, *run)]
    found = set()
    for lo in range(0, len(where), 1024):
        part = where[lo : lo + 1024]
        scores = model.probabilities([(texts[i][max(0, a - BEFORE) : a], texts[i][a:b], texts[i][b : b + AFTER]) for i, _, a, b in part])
        found |= {(i, run) for (i, run, *_), score in zip(part, scores, strict=True) if score >= model.threshold}
    for i, (a, b) in found:
        spans[i].append((a, b, OTHER))
    return [sorted(s, key=lambda x: (x[0], KINDS.index(x[2]))) for s in spans]


def _written(spans: list) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def scan_secrets(documents: DataFrame, model: SecretModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the secrets of every whole text.

    Returns one row per document: ``doc_id``, the number of spans of each known
    form (``n_assign``, ``n_access``, ``n_hex``), ``base_sha256`` of those
    spans and ``spans``, all spans as ``kind:start:end`` in characters. Null
    and empty texts have none. Repeated rows each give a row. Other columns are
    not carried.
    """
    documents = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    fields = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    schema = T.StructType([documents.schema["doc_id"], *T._parse_datatype_string(fields).fields])

    def scan(batches):
        for batch in small_batches(batches, 1):
            found = scan_texts([t or "" for t in batch.column(1).to_pylist()], shared.value)
            base = [[s for s in spans if s[2] != OTHER] for spans in found]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), *(pa.array([sum(s[2] == kind for s in spans) for spans in base], pa.int64()) for kind in KINDS[:3]),
                pa.array([hashlib.sha256(_written(s).encode()).hexdigest() for s in base], pa.string()),
                pa.array([_written(s) for s in found], pa.string()),
            ], schema.names)

    return documents.mapInArrow(scan, schema)


def redact(text: str, spans: list) -> str:
    """Put a placeholder for every span; of overlapping spans, one for all."""
    out, end = [], 0
    for a, b, _ in spans:
        if a >= end:
            out += [text[end:a], PLACEHOLDER]
        end = max(end, b)
    return "".join(out) + text[end:]


def redact_secrets(documents: DataFrame, model: SecretModel, text: str = "text") -> DataFrame:
    """The same rows and columns, with a placeholder for every secret in ``text``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    at = documents.columns.index(text)

    def clean(batches):
        for batch in small_batches(batches, at):
            texts = batch.column(at).to_pylist()
            found = scan_texts([t or "" for t in texts], shared.value)
            new = [t if not spans else redact(t, spans) for t, spans in zip(texts, found, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:at], pa.array(new, batch.column(at).type), *batch.columns[at + 1 :]], batch.schema.names)

    return documents.mapInArrow(clean, documents.schema)
