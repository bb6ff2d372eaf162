"""Language identification by averaged hashed subword embeddings and a linear softmax.

A text becomes the average embedding of the 3- and 4-byte pieces of its words,
each piece hashed to one of a fixed number of rows.  A linear layer and a
softmax turn the average into language probabilities.  Embeddings and layer are
trained together by stochastic gradient descent on a bounded sample of labelled
texts.  A temperature fitted on texts kept out of training makes the probability
of the best language honest, so that a text can be rejected when the model would
more likely be wrong than right.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.llm.common import carried, limit_batches

UNKNOWN = "und"
MILLION = 1_000_000
LETTER = re.compile(r"[^\W\d_]")
BUCKETS = 1 << 16
SPACE = 32
# ASCII bytes that are no letters become spaces; bytes of other characters stay.
LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else SPACE for b in range(256))
# Odd multipliers that spread the bytes of a piece over 32 bits.
SPREAD = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], dtype=np.uint32)


def has_letter(text: str | None) -> bool:
    """Whether a text has a letter; fractions, raised and circled digits are none."""
    return any(match[0].isalpha() for match in LETTER.finditer(text or ""))


def pieces(text: str | None) -> np.ndarray:
    """Hashed rows of all 3- and 4-byte pieces inside the words of a text, ends marked by spaces."""
    if not has_letter(text):
        return np.empty(0, dtype=np.uint32)
    letters = text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY)
    codes = np.frombuffer(b" " + letters + b" ", dtype=np.uint8)
    inner = codes != SPACE
    wide = codes.astype(np.uint32)
    three = wide[:-2] * SPREAD[0] + wide[1:-1] * SPREAD[1] + wide[2:] * SPREAD[2]
    four = three[:-1] + wide[3:] * SPREAD[3]
    found = np.concatenate([three[inner[1:-1]], four[inner[1:-2] & inner[2:-1]]])
    found >>= 16
    return found


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """Languages and, for every hashed piece, its contribution to each language's score."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def scores(self, text: str | None) -> np.ndarray | None:
        """Uncalibrated scores per language; None for a text without a letter."""
        found = pieces(text)
        return np.full(len(found), 1 / len(found), np.float32) @ self.table.take(found, axis=0) + self.bias if len(found) else None

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language with its calibrated probability; ``und`` and 0 without a letter or a known language."""
        scores = self.scores(text) if self.languages else None
        if scores is None:
            return UNKNOWN, 0.0
        chances = softmax(scores / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def fit(
    texts: list[str], languages: list[str], size: int = 16, epochs: int = 6, rate: float = 2.0, seed: int = 7
) -> LanguageModel:
    """Train on labelled texts; every fifth text only fits the temperature.

    Fewer than 50 texts are all trained on and fit the temperature as well, which
    then overrates the model's certainty.  Texts without letters are skipped; if
    none is left, the model knows no language.  With a single language every
    prediction is that language.
    """
    known = sorted({name for text, name in zip(texts, languages, strict=True) if has_letter(text)})
    if not known:
        return LanguageModel([], np.zeros((BUCKETS, 0), dtype=np.float32), np.zeros(0, dtype=np.float32))
    rows = [(pieces(t), name) for t, name in zip(texts, languages, strict=True)]
    rows = [(np.unique(found, return_counts=True), known.index(name)) for found, name in rows if len(found)]
    random = np.random.default_rng(seed)
    order = random.permutation(len(rows))
    kept_out = [rows[i] for i in order[::5]] if len(rows) >= 50 else rows
    training = [rows[i] for k, i in enumerate(order) if k % 5 or len(rows) < 50]

    embeddings = random.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    layer = np.zeros((size, len(known)), dtype=np.float32)
    bias = np.zeros(len(known), dtype=np.float32)
    steps, done = epochs * len(training), 0
    for _ in range(epochs):
        for i in random.permutation(len(training)):
            (found, counts), label = training[i]
            share = (counts / counts.sum()).astype(np.float32)
            mean = share @ embeddings[found]
            error = softmax(mean @ layer + bias)
            error[label] -= 1
            pace = rate * (1 - done / steps)
            back = layer @ error
            layer -= pace * np.outer(mean, error)
            bias -= 0.1 * pace * error
            # Scaled by the number of distinct pieces, as each gets only its share of the step.
            embeddings[found] -= pace * len(found) ** 0.5 * np.outer(share, back)
            done += 1

    model = LanguageModel(known, embeddings @ layer, bias)
    scores = np.array([(c / c.sum()) @ model.table[f] + bias for (f, c), _ in kept_out])
    labels = np.array([label for _, label in kept_out])
    loss = {
        t: -np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
        for t in np.geomspace(1, 50, 60)
    }
    model.temperature = float(min(loss, key=loss.get))
    return model


def training_sample(
    labelled: DataFrame, text: str, language: str, per_language: int, longest: int
) -> list[tuple[str, str]]:
    """The first ``longest`` characters of at most ``per_language`` distinct texts of each language, picked by hash."""
    rows = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.substring(text, 1, longest).alias("text"), F.col(language).alias("language"), F.xxhash64(text).alias("pick")
    )
    # Hashes alone are counted first, to find a cut that leaves a little more than is wanted.
    sizes = rows.groupBy("language").agg(F.approx_count_distinct("pick").alias("n")).collect()
    if not sizes:
        return []
    cuts = F.create_map(*(
        F.lit(x) for r in sizes for x in (r["language"], math.ceil(MILLION * 1.3 * per_language / max(r["n"], 1)))
    ))
    near = rows.where(F.pmod("pick", F.lit(MILLION)) < cuts[F.col("language")])
    few = near.dropDuplicates(["language", "pick"]).collect()
    by_language: dict[str, list] = {}
    for row in sorted(few, key=lambda r: (r["language"], r["pick"])):
        by_language.setdefault(row["language"], []).append(row["text"])
    return [(t, name) for name, texts in by_language.items() for t in texts[:per_language]]


def train(
    labelled: DataFrame, text: str = "text", language: str = "lang", per_language: int = 1000, longest: int = 100_000
) -> LanguageModel:
    """Fit a model on at most ``per_language`` distinct texts of each language in ``labelled``.

    Of each text the first ``longest`` characters teach, which bounds what the
    driver holds.  Rows with a null text or language teach nothing.  From a table
    without a labelled text that has letters comes a model without languages.
    """
    sample = training_sample(labelled, text, language, per_language, longest)
    return fit([t for t, _ in sample], [name for _, name in sample])


def predicted(model: LanguageModel, text: Column) -> Column:
    """Struct (language, probability) for every text, computed in batches on the executors."""

    @F.arrow_udf("language string, probability double")
    def apply(texts: pa.Array) -> pa.Array:
        guesses = [model.predict(t.as_py()) for t in texts]
        columns = [pa.array([g[0] for g in guesses], pa.string()), pa.array([g[1] for g in guesses], pa.float64())]
        return pa.StructArray.from_arrays(columns, ["language", "probability"])

    return apply(text)


def identify(df: DataFrame, model: LanguageModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to every row.

    ``accepted`` is false where the calibrated probability of the best language
    is under ``least`` and for texts that are null or have no letter, which get
    ``und`` and score 0.  A model without languages answers ``und`` to every text
    and accepts those with a letter, as it can't reject any.  Repeated rows get equal answers; an empty table gives
    an empty result.  Input columns named like an added one are replaced.
    """
    limit_batches(df.sparkSession)
    guess = df.withColumn("_guess", predicted(model, F.col(text)))
    accepted = F.col("_guess.probability") >= least if model.languages else F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return guess.select(
        *(F.col(f"`{c}`") for c in carried(df, ["lang_pred", "score", "accepted", "_guess"])),
        F.col("_guess.language").alias("lang_pred"),
        F.col("_guess.probability").alias("score"),
        accepted.alias("accepted"),
    )
