"""Language identification by a bidirectional gated recurrent network over bytes.

Two small recurrent layers read the bytes of a text from both sides, every
position gets a probability for each language, and a document's probabilities
are the mean over its positions. The network is trained in numpy by
backpropagation through time on a bounded sample of labelled excerpts, and
applied inside Spark tasks to whole texts: long texts are cut into stretches
that are read side by side, each with some bytes of context before and after.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.llm.wordhash import small_batches, utf8

UNDETERMINED = "und"
HIDDEN = 8
STRETCH = 240  # bytes labelled in one go
CONTEXT = 16  # bytes read before and after them
LANES = 2048  # stretches read side by side
EXCERPT_CHARS = 256
TRAINED_BYTES = 48


def _gates(a: np.ndarray) -> np.ndarray:
    """Logistic function of twice the input, in place; weights are stored halved."""
    np.tanh(a, out=a)
    a += 1
    a *= 0.5
    return a


@dataclass
class Direction:
    """One gated recurrent layer: input weights per byte and recurrent weights.

    Rows are update gate, reset gate and new state. States are stored with one
    column per text, so that every operation runs over long rows.
    """

    inputs: np.ndarray
    recurrent: np.ndarray

    def step(self, byte: np.ndarray, state: np.ndarray) -> tuple:
        h = len(state)
        x, u = np.take(self.inputs, byte, axis=1, mode="clip"), self.recurrent @ state
        gates = x[: 2 * h]
        gates += u[: 2 * h]
        _gates(gates)
        new = u[2 * h :] * gates[h:]
        new += x[2 * h :]
        np.tanh(new, out=new)
        out = state - new
        out *= gates[:h]
        out += new
        return out, (state, gates, u[2 * h :], new)

    def gradients(self, columns: np.ndarray, steps: list, wanted: list) -> list:
        """Backpropagation through time; ``wanted`` is the loss gradient of each state."""
        h = self.recurrent.shape[1]
        to_recurrent, to_sums = np.zeros_like(self.recurrent), []
        carried = np.zeros_like(wanted[0])
        for (state, gates, u, new), direct in zip(reversed(steps), reversed(wanted), strict=True):
            carried = carried + direct
            z, r = gates[:h], gates[h:]
            d_new = carried * (1 - z) * (1 - new * new)
            d_gates = np.concatenate([carried * (state - new), d_new * u]) * gates * (1 - gates) * 2
            to_sums.append(np.concatenate([d_gates, d_new]))
            d_u = np.concatenate([d_gates, d_new * r])
            to_recurrent += d_u @ state.T
            carried = carried * z + self.recurrent.T @ d_u
        byte = columns[::-1].ravel()
        order = np.argsort(byte, kind="stable")
        seen, first = np.unique(byte[order], return_index=True)
        to_inputs = np.zeros_like(self.inputs)
        to_inputs[:, seen] = np.add.reduceat(np.concatenate(to_sums, 1)[:, order], first, axis=1)
        return [to_inputs, to_recurrent]


@dataclass
class LanguageModel:
    """Both directions and the output weights; ``languages`` names the outputs."""

    languages: list
    forward: Direction | None = None
    backward: Direction | None = None
    output: np.ndarray | None = None  # for forward states, backward states and a constant
    losses: list = field(default_factory=list)

    def _parameters(self) -> list:
        return [self.forward.inputs, self.forward.recurrent, self.backward.inputs, self.backward.recurrent, self.output]

    def position_probabilities(self, columns: np.ndarray, skip: int = 0) -> np.ndarray:
        """Probabilities (position, language, text) of each byte of ``columns`` (time, text).

        The first and last ``skip`` positions are read as context only.
        """
        n, lanes = columns.shape
        h = self.recurrent_size
        ahead, behind = np.ascontiguousarray(self.output[:, :h]), np.ascontiguousarray(self.output[:, h : 2 * h])
        scores = np.empty((n - 2 * skip, len(self.languages), lanes), np.float32)
        state = np.zeros((h, lanes), np.float32)
        for t in range(n - skip):
            state, _ = self.forward.step(columns[t], state)
            if t >= skip:
                np.matmul(ahead, state, out=scores[t - skip])
        state = np.zeros((h, lanes), np.float32)
        for t in range(n - 1, skip - 1, -1):
            state, _ = self.backward.step(columns[t], state)
            if t < n - skip:
                p = scores[t - skip]
                p += behind @ state
                p += self.output[:, 2 * h :]
                p -= p.max(0)
                np.exp(p, out=p)
                p /= p.sum(0)
        return scores

    @property
    def recurrent_size(self) -> int:
        return self.forward.recurrent.shape[1]

    def document_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Mean language probabilities over all bytes of each text."""
        data, at = utf8(pc.utf8_lower(texts))
        size = np.diff(at)
        per = -(-size // STRETCH)
        doc = np.repeat(np.arange(len(size)), per)
        start = at[doc] + (np.arange(len(doc)) - np.repeat(np.cumsum(per) - per, per)) * STRETCH
        total = np.zeros((len(size), len(self.languages)))
        span = np.arange(-CONTEXT, STRETCH + CONTEXT)[:, None]
        for lo in range(0, len(doc), LANES):
            d, s = doc[lo : lo + LANES], start[lo : lo + LANES]
            where = s + span
            inside = (where >= at[d]) & (where < at[d + 1])
            columns = data[np.clip(where, 0, len(data) - 1)] * inside
            found = self.position_probabilities(columns, CONTEXT)
            found *= inside[CONTEXT:-CONTEXT, None, :]
            np.add.at(total, d, found.sum(0, dtype=np.float64).T)
        return total / np.maximum(size, 1)[:, None]


def train(texts: list, labels: list, hidden: int = HIDDEN, steps: int = 400, batch: int = 256, seed: int = 3) -> LanguageModel:
    """Fit the network to labelled excerpts, each language equally often."""
    model = LanguageModel(sorted(set(labels)))
    if not model.languages:
        return model
    rng = np.random.default_rng(seed)
    k = len(model.languages)

    def layer():
        return Direction(rng.normal(0, 0.1, (3 * hidden, 256)).astype(np.float32),
                         rng.normal(0, 0.5 / hidden**0.5, (3 * hidden, hidden)).astype(np.float32))

    model.forward, model.backward = layer(), layer()
    model.output = rng.normal(0, 0.1, (k, 2 * hidden + 1)).astype(np.float32)
    by_label = [[np.frombuffer(t.lower().encode().ljust(TRAINED_BYTES, b"\0"), np.uint8)
                 for t, x in zip(texts, labels, strict=True) if x == name] for name in model.languages]
    first, second = [np.zeros_like(p) for p in model._parameters()], [np.zeros_like(p) for p in model._parameters()]
    for i in range(1, steps + 1):
        truth = rng.integers(0, k, batch)
        rows = []
        for label in truth:
            text = by_label[label][rng.integers(len(by_label[label]))]
            cut = rng.integers(len(text) - TRAINED_BYTES + 1)
            rows.append(text[cut : cut + TRAINED_BYTES])
        loss, gradients = _loss(model, np.stack(rows, 1), truth)
        model.losses.append(loss)
        rate = 0.02 * min(1, 2 * (1 - i / (steps + 1)))
        for p, g, m, v in zip(model._parameters(), gradients, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9**i)) / (np.sqrt(v / (1 - 0.99**i)) + 1e-6)
    return model


def _loss(model: LanguageModel, columns: np.ndarray, truth: np.ndarray) -> tuple[float, list]:
    """Mean cross-entropy over all positions and its gradient."""
    n, lanes = columns.shape
    h = model.recurrent_size
    runs = []
    for layer, order in ((model.forward, columns), (model.backward, columns[::-1])):
        state, states, steps = np.zeros((h, lanes), np.float32), [], []
        for byte in order:
            state, kept = layer.step(byte, state)
            states.append(state)
            steps.append(kept)
        runs.append((states, steps))
    both = np.concatenate([np.stack(runs[0][0]), np.stack(runs[1][0][::-1]), np.ones((n, 1, lanes), np.float32)], 1)
    p = model.output @ both
    p -= p.max(1, keepdims=True)
    np.exp(p, out=p)
    p /= p.sum(1, keepdims=True)
    loss = float(-np.log(p[:, truth, np.arange(lanes)] + 1e-9).mean())
    p[:, truth, np.arange(lanes)] -= 1
    p /= n * lanes
    back = model.output.T @ p
    return loss, [
        *model.forward.gradients(columns, runs[0][1], list(back[:, :h])),
        *model.backward.gradients(columns[::-1], runs[1][1], list(back[::-1, h : 2 * h])),
        (p @ both.transpose(0, 2, 1)).sum(0),
    ]


def labelled_excerpts(documents: DataFrame, text: str = "text", label: str = "lang", per_label: int = 500) -> tuple[list, list]:
    """A repeatable sample: ``per_label`` excerpts of each language at most, or all if it has fewer texts.

    The different texts of each language are counted first, so that the sample
    is filtered while the texts are scanned; copies of a text count once.
    """
    known = documents.where(F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(text).alias("text"), F.col(label).cast("string").alias("label"), F.xxhash64(text).alias("h"))
    counts = known.groupBy("label").agg(F.countDistinct("h").alias("texts"))
    # Twice as many as wanted are drawn, so that chance leaves no language short.
    share = {r["label"]: min(1.0, 2 * per_label / r["texts"]) for r in counts.collect()}
    if not share:
        return [], []
    cut = F.create_map(*[x for k, v in share.items() for x in (F.lit(k), F.lit(v))])
    excerpt = F.substring(F.col("text"), F.lit(1) + F.pmod("h", F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(1))).cast("int"),
                          F.lit(EXCERPT_CHARS))
    chosen = known.where(F.pmod(F.xxhash64("h"), F.lit(1 << 20)) < cut[F.col("label")] * (1 << 20))
    # Copies of one text share a hash and would all be chosen; each excerpt counts once.
    once = chosen.select("label", "h", excerpt.alias("excerpt")).distinct()
    rank = F.row_number().over(Window.partitionBy("label").orderBy("h", "excerpt"))
    rows = once.withColumn("rank", rank).where(F.col("rank") <= per_label).orderBy("label", "rank").collect()
    return [r["excerpt"] for r in rows], [r["label"] for r in rows]


def identify_languages(documents: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns one row per document: ``doc_id``, ``lang_pred`` and ``score``, the
    mean probability of that language. Null texts and texts without a letter,
    and all texts if the model has learned no language, are ``und`` with score
    0. Repeated rows each give a row. Other columns are not carried.
    """
    documents = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                                 F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([documents.schema["doc_id"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def predict(batches):
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in small_batches(batches, 1):
            best, score = np.full(batch.num_rows, -1), np.zeros(batch.num_rows)
            rows = np.flatnonzero(batch.column(2).to_numpy(zero_copy_only=False))
            if len(rows) and model.languages:
                p = model.document_probabilities(batch.column(1).take(pa.array(rows)))
                best[rows], score[rows] = p.argmax(1), np.minimum(p.max(1), 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[best], pa.string()), pa.array(score)], schema.names)

    return documents.mapInArrow(predict, schema)
