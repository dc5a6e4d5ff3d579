"""Language identification with a small convolutional network over bytes.

The network slides filters of two, three and four bytes over a window of text,
keeps each filter's strongest response and turns these into a probability per
language. It is trained with numpy on a bounded sample of labelled texts, then
applied to every window of every text in batches of a fixed shape.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.tables import read_table

UNDETERMINED = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Labelled documents that the network is trained on, about, and pieces taken from each.
SAMPLE_DOCUMENTS = 4000
PIECES = 3
_BATCH_WINDOWS = 256


def _byte_classes() -> np.ndarray:
    """Class of each byte: 0 for signs and white space, letters regardless of case, others their own."""
    classes = np.zeros(256, "int32")
    for i in range(26):
        classes[[65 + i, 97 + i]] = 1 + i
    classes[128:] = 27 + np.arange(128)
    return classes


CLASSES = _byte_classes()
N_CLASSES = int(CLASSES.max()) + 1


def windows_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Byte classes in rows of ``WINDOW``, and the index of the text each row comes from."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    rows = np.array([-(-len(b) // WINDOW) for b in raw], "int64")
    padded = b"".join(b.ljust(n * WINDOW, b" ") for b, n in zip(raw, rows))
    return (CLASSES[np.frombuffer(padded, "uint8")].reshape(-1, WINDOW),
            np.repeat(np.arange(len(texts)), rows))


@dataclass
class LanguageModel:
    """Filter weights by width and byte position, their biases, and the output layer."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def __post_init__(self):
        # Two neighbouring bytes are looked up at once.
        pair = lambda w: (w[0][:, None] + w[1][None]).reshape(-1, FILTERS)
        self.pairs = [pair(self.filters[2]), pair(self.filters[3][:2]), pair(self.filters[4][:2]),
                      pair(self.filters[4][2:])]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each language for each window."""
        found = []
        for at in range(0, len(windows), _BATCH_WINDOWS):
            c = windows[at:at + _BATCH_WINDOWS]
            p = c[:, :-1] * N_CLASSES + c[:, 1:]
            two, three, four, four_more = self.pairs
            found.append(np.hstack([
                two[p].max(1),
                (three[p[:, :-1]] + self.filters[3][2][c[:, 2:]]).max(1),
                (four[p[:, :-2]] + four_more[p[:, 2:]]).max(1)]))
        hidden = np.maximum(np.concatenate(found) + self.bias, 0)
        return _softmax(hidden @ self.out + self.out_bias)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and probability of each whole text, averaged over its windows by their letters."""
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        result = [(UNDETERMINED, 0.0)] * len(texts)
        if known:
            windows, owner = windows_of([texts[i] for i in known])
            weight = (windows > 0).sum(1) + 1e-3
            total = np.zeros((len(known), len(self.languages)))
            np.add.at(total, owner, self.probabilities(windows) * weight[:, None])
            share = total / total.sum(1, keepdims=True)
            for i, best, score in zip(known, share.argmax(1), share.max(1)):
                result[i] = self.languages[best], float(min(score, 1.0))
        return result


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 6, batch: int = 64, rate: float = 0.01,
          seed: int = 7) -> LanguageModel | None:
    """Train on labelled texts; null without any. The same input gives the same model."""
    if not texts:
        return None
    languages = sorted(set(labels))
    windows, owner = windows_of(texts)
    target = np.searchsorted(languages, labels)[owner]
    rng = np.random.default_rng(seed)
    sizes = [(sum(WIDTHS), N_CLASSES, FILTERS), (len(WIDTHS) * FILTERS,),
             (len(WIDTHS) * FILTERS, len(languages)), (len(languages),)]
    weights = [rng.normal(0, 0.1, s).astype("float32") if len(s) > 1 else np.zeros(s, "float32") for s in sizes]
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    starts = np.cumsum([0, *WIDTHS])
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), batch):
            c, y = windows[order[at:at + batch]], target[order[at:at + batch]]
            n, conv, bias, out, out_bias = len(c), *weights
            tops, places = [], []
            for width, first in zip(WIDTHS, starts):
                heat = sum(conv[first + j][c[:, j:WINDOW - width + 1 + j]] for j in range(width))
                places.append(heat.argmax(1))
                tops.append(np.take_along_axis(heat, places[-1][:, None], 1)[:, 0])
            hidden = np.maximum(np.hstack(tops) + bias, 0)
            error = _softmax(hidden @ out + out_bias)
            error[np.arange(n), y] -= 1
            error /= n
            back = (error @ out.T) * (hidden > 0)
            slopes = [np.zeros_like(conv), back.sum(0), hidden.T @ error, error.sum(0)]
            for k, (width, first) in enumerate(zip(WIDTHS, starts)):
                part = back[:, k * FILTERS:(k + 1) * FILTERS]
                for j in range(width):
                    byte = c[np.arange(n)[:, None], places[k] + j]
                    np.add.at(slopes[0][first + j], (byte, np.arange(FILTERS)[None]), part)
            step += 1
            for w, m, v, g in zip(weights, mean, spread, slopes):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    conv, bias, out, out_bias = weights
    return LanguageModel(languages, {w: conv[s:s + w] for w, s in zip(WIDTHS, starts)}, bias, out, out_bias)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of the ids, by checksum."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
        sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel | None:
    """Train on about ``sample_documents`` labelled texts, a few short pieces of each.

    Which texts are taken depends on a hash of the text alone, so the rows' order
    and partitions don't matter. Rows without text or label are left out.
    """
    text = F.col(text_col)
    usable = labelled.where(text.isNotNull() & F.col(lang_col).isNotNull())
    share = min(1.0, sample_documents / max(1, usable.count()))
    pieces = F.array(*[F.substring(text, F.pmod(F.xxhash64(text, F.lit(i)), F.greatest(
        F.length(text) - WINDOW, F.lit(1))).cast("int") + 1, F.lit(WINDOW)) for i in range(PIECES)])
    rows = (usable.where(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < int(share * 1_000_000))
            .select(F.col(lang_col).alias("lang"), F.explode(pieces).alias("piece"))
            .where("length(piece) > 0").toPandas().sort_values(["lang", "piece"]))
    return train(rows["piece"].tolist(), rows["lang"].tolist())


def identify(spark: SparkSession, model: LanguageModel | None, text: Column) -> Column:
    """A struct of ``lang_pred`` and ``score`` for a text column.

    A null text, one without a letter, or a missing model gives ``und`` and 0.
    """
    shipped = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shipped.value
        for batch in batches:
            rows = []
            for at in range(0, len(batch), 500):
                texts = batch.iloc[at:at + 500].tolist()
                rows += model.predict(texts) if model else [(UNDETERMINED, 0.0)] * len(texts)
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    return predicted(text)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, root, "documents")
    model = fit(docs.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), identify(spark, model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", "found.*"))
