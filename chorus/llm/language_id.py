"""Tells the language of a text: first its family, then the language within it.

Closely related languages are hard to tell apart among all others at once.  So
one set of linear support vector machines decides between language families,
and within each family another set decides between its languages, one machine
for each pair, by majority of the duels.

Features are the hashed byte trigrams of the whole text, A-Z lower-cased.  The
machines are fitted in parallel tasks, one for each pair, on a sample of at most
`sample_per_language` distinct labelled texts per language.

A null text, or one without a letter, is `und` with score 0.  Null labels teach
nothing.  Without any labelled text everything is `und`.  Languages that
`FAMILIES` does not list are families of their own.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.llm.words import buffer

FEATURES = 2_048
ROWS_AT_ONCE, BYTES_AT_ONCE = 1_000, 4 << 20
UNKNOWN = "und"

# Language families by ISO 639-1 code.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fo", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"],
    "turkic": ["az", "kk", "ky", "tk", "tr", "tt", "uz"],
    "uralic": ["et", "fi", "hu"],
    "semitic": ["am", "ar", "he", "mt"],
}


def family(lang: str) -> str:
    return next((name for name, members in FAMILIES.items() if lang in members), lang)


def text_features(texts: pa.Array) -> np.ndarray:
    """Trigram shares of each text as a vector of length 1; long texts are read in parts."""
    data, offsets = buffer(texts)
    out = np.zeros((len(texts), FEATURES), np.float32)
    lower = np.arange(256, dtype=np.uint32)
    lower[0x41:0x5B] += 0x20
    for at in range(int(offsets[0]), int(offsets[-1]), BYTES_AT_ONCE):
        stop = min(at + BYTES_AT_ONCE, int(offsets[-1]))
        codes = lower[data[at:min(stop + 2, int(offsets[-1]))]]
        if len(codes) < 3:
            continue
        grams = codes[:-2] | (codes[1:-1] << np.uint32(8)) | (codes[2:] << np.uint32(16))
        places = (grams * np.uint32(2654435761)) >> np.uint32(32 - FEATURES.bit_length() + 1)
        start = np.arange(at, at + len(grams))
        rows = np.searchsorted(offsets, start, side="right") - 1
        inside = start + 2 < offsets[rows + 1]
        first, last = int(rows[0]), int(rows[-1])
        found = np.bincount((rows[inside] - first) * FEATURES + places[inside], minlength=(last - first + 1) * FEATURES)
        out[first:last + 1] += found.reshape(-1, FEATURES)
    out = np.sqrt(out)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Weights and bias of a linear SVM with squared hinge loss, classes
    weighing the same, by accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    w = ahead = np.zeros(x.shape[1])
    rate = 1 / (2 * 2.0 + penalty)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * x.T @ (share * y * slack))
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w


@dataclass
class LanguageModel:
    languages: list[str]
    duels: list[tuple[str, str, bool]]  # first, second, whether they are families
    weights: np.ndarray                 # one column for each duel, the bias last

    def _winner(self, margins: np.ndarray, names: list[str], families: bool) -> tuple[np.ndarray, np.ndarray]:
        """The name that wins most duels (ties: by total margin), and its least margin."""
        votes, least = np.zeros((len(margins), len(names))), np.full((len(margins), len(names)), np.inf)
        for i, (a, b, kind) in enumerate(self.duels):
            if kind == families and a in names and b in names:
                for name, margin in ((a, margins[:, i]), (b, -margins[:, i])):
                    at = names.index(name)
                    votes[:, at] += (margin > 0) + 1e-3 * np.tanh(margin)
                    least[:, at] = np.minimum(least[:, at], margin)
        best = votes.argmax(axis=1)
        return best, least[np.arange(len(best)), best]

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        margins = features @ self.weights[:-1] + self.weights[-1] if self.duels else np.zeros((len(features), 0))
        groups = sorted({family(x) for x in self.languages})
        chosen, least = self._winner(margins, groups, True)
        names = np.empty(len(features), object)
        for i, group in enumerate(groups):
            mine = np.flatnonzero(chosen == i)
            members = [x for x in self.languages if family(x) == group]
            best, inner = self._winner(margins[mine], members, False)
            names[mine] = np.array(members, object)[best]
            least[mine] = np.minimum(least[mine], inner)
        return names, 1 / (1 + np.exp(-4 * np.clip(least, -100, 100)))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def training_sample(labelled: DataFrame, sample_per_language: int) -> DataFrame:
    """At most so many distinct texts of each language, chosen by their hash."""
    labelled = labelled.select("text", "lang").filter(F.col("lang").isNotNull() & has_letter(F.col("text")))
    counts = labelled.groupBy("lang").count()
    # Twice the share that is needed, so that few texts are ranked.
    share = F.least(F.lit(1.0), 2.0 * sample_per_language / F.col("count"))
    chosen = (labelled.withColumn("_hash", F.xxhash64("text")).join(F.broadcast(counts), "lang")
              .filter(F.pmod("_hash", F.lit(1_000_000)) < share * 1_000_000).dropDuplicates(["lang", "_hash"]))
    ranked = chosen.withColumn("_rank", F.row_number().over(Window.partitionBy("lang").orderBy("_hash")))
    return ranked.filter(F.col("_rank") <= sample_per_language).select("text", "lang")


def fit(labelled: DataFrame, sample_per_language: int = 1_500) -> LanguageModel:
    """Learn from the columns text and lang."""
    languages = sorted(r["lang"] for r in labelled.filter(F.col("lang").isNotNull() & has_letter(F.col("text"))).select("lang").distinct().collect())
    duels = [(a, b, True) for a, b in combinations(sorted({family(x) for x in languages}), 2)]
    duels += [(a, b, False) for a, b in combinations(languages, 2) if family(a) == family(b)]
    if not duels:
        return LanguageModel(languages, [], np.zeros((FEATURES + 1, 0)))
    sides = [(i, x, 1 if (family(x) if kind else x) == a else -1)
             for i, (a, b, kind) in enumerate(duels) for x in languages if (family(x) if kind else x) in (a, b)]

    def machine(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["lang", "text"])  # the same sums whatever order rows arrive in
        weights = fit_svm(text_features(pa.array(rows["text"], pa.string())), rows["side"].to_numpy())
        return pd.DataFrame({"duel": rows["duel"].iloc[:1], "weights": [weights.tolist()]})

    pairs = labelled.sparkSession.createDataFrame(sides, "duel int, lang string, side int")
    fitted = (training_sample(labelled, sample_per_language).join(F.broadcast(pairs), "lang")
              .groupBy("duel").applyInPandas(machine, "duel int, weights array<double>").collect())
    weights = np.zeros((FEATURES + 1, len(duels)))
    for row in fitted:
        weights[:, row["duel"]] = row["weights"]
    return LanguageModel(languages, duels, weights)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`docs` with the columns lang_pred and score (0 to 1), from `text` alone."""
    if not model.languages:
        return docs.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))

    @F.arrow_udf("struct<name:string,score:double>")
    def guess(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for at in range(0, len(texts), ROWS_AT_ONCE):
            name, score = model.predict(text_features(texts.slice(at, ROWS_AT_ONCE)))
            names.append(name)
            scores.append(score)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(names) if names else [], pa.string()),
                                           pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["name", "score"])

    readable = has_letter(F.col("text"))
    return (docs.withColumn("_guess", guess("text"))
            .withColumn("lang_pred", F.when(readable, F.col("_guess.name")).otherwise(UNKNOWN))
            .withColumn("score", F.when(readable, F.col("_guess.score")).otherwise(0.0)).drop("_guess"))
