"""Toxicity of texts by a weighted finite-state grammar over clauses.

Small transducers each follow one thing through a clause: whether speech is being reported,
whether a negation still reaches, and whether someone was named as the target. Their composition
is one automaton; an insult or threat it reads adds its weight to a pattern such as "insult at a
target" or "negated insult". The insults and their weights come from labelled texts, and so do
the weights of the patterns, by logistic regression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.sinks.stored import stored

#: Labelled texts that the model is fitted on at most, and insults it keeps at most.
TRAINING_TEXTS = 20_000
LEXICON = 5_000
#: Least likelihood ratio of a word between toxic and other texts to count as an insult.
EVIDENCE = 14.0
TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n\"]")

INSULT, THREAT, TARGET, NEGATION, REPORT, WORD, END = range(7)
#: Words of the closed classes, in English, German, French and Spanish.
CLASSES = {
    THREAT: "kill hurt destroy beat burn töten schlagen vernichten tuer frapper détruire matar golpear destruir",
    TARGET: "you your he she they him her them du dich dein ihr sie tu toi ton vous elle tú tu usted ustedes él ella",
    NEGATION: "not never no nobody hardly nicht nie kein keine pas jamais aucun nunca jamás ningún",
    REPORT: "said says wrote writes quoted called sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
#: Words after a negation or a target that it still reaches.
REACH = 4

PATTERNS = ["insult", "insult at a target", "negated insult", "reported insult", "threat", "threat at a target", "negated threat", "reported threat", "any"]


def _countdown(trigger: int) -> dict[tuple[int, int], int]:
    """A transducer whose state is how many more words the last ``trigger`` reaches."""
    return {(state, symbol): 0 if symbol == END else REACH if symbol == trigger else max(state - 1, 0)
            for state, symbol in product(range(REACH + 1), range(7))}


def _held(trigger: int) -> dict[tuple[int, int], int]:
    """A transducer that stays on from ``trigger`` to the end of the clause."""
    return {(state, symbol): int(symbol != END and (state or symbol == trigger)) for state, symbol in product(range(2), range(7))}


def composed() -> tuple[list[list[int]], list[list[int]]]:
    """Next state and emitted pattern (-1: none) of the composed transducers, by state and symbol."""
    parts = (_held(REPORT), _countdown(NEGATION), _countdown(TARGET))
    states = {(0, 0, 0): 0}
    queue, moves, emits = [(0, 0, 0)], [], []
    for state in queue:
        row, out = [], []
        for symbol in range(7):
            after = tuple(part[own, symbol] for part, own in zip(parts, state, strict=True))
            if after not in states:
                states[after] = len(states)
                queue.append(after)
            row.append(states[after])
            reported, negated, aimed = state
            kind = 3 if reported else 2 if negated else 1 if aimed else 0
            out.append(kind + 4 * (symbol == THREAT) if symbol in (INSULT, THREAT) else -1)
        moves.append(row)
        emits.append(out)
    return moves, emits


MOVES, EMITS = composed()


@dataclass
class ToxicityModel:
    insults: dict[str, float]
    weights: np.ndarray  # one per pattern, then the constant

    def __post_init__(self) -> None:
        self.symbols = {word: kind for kind, words in CLASSES.items() for word in words.split()}
        self.symbols |= dict.fromkeys(self.insults, INSULT) | dict.fromkeys('.!?;:\n"', END)
        self.alarming = {w for w, kind in self.symbols.items() if kind in (INSULT, THREAT)}

    def patterns(self, text: str) -> np.ndarray:
        """The weight found of each pattern, on a logarithmic scale; "any" carries those rare in training."""
        found = np.zeros(len(PATTERNS))
        tokens = TOKEN.findall(text.lower())
        if not self.alarming.isdisjoint(tokens):
            state, symbol_of = 0, self.symbols.get
            for token in tokens:
                symbol = symbol_of(token, WORD)
                if symbol <= THREAT:
                    found[EMITS[state][symbol]] += self.insults.get(token, 1.0)
                state = MOVES[state][symbol]
        found[-1] = found.sum()
        return np.log1p(found)

    def score(self, found: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(found @ self.weights[:-1] + self.weights[-1], -30, 30)))


def _words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = [(w, t) for text, t in zip(frame["text"], frame["toxic"], strict=True) for w in {*TOKEN.findall(text.lower())} if len(w) > 2]
        yield pd.DataFrame(rows, columns=["word", "toxic"]).astype({"toxic": "int32"})


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from at most TRAINING_TEXTS labelled texts, chosen by a hash of their id.

    Only labels 0 and 1 count. Without any toxic text every text scores low.
    """
    marks = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("toxic"))
    # The share keeps the number near the bound without sorting the labels.
    share = min(1.0, TRAINING_TEXTS / max(marks.count(), 1))
    marks = marks.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select(id_col, F.col(text_col).alias("text")).where("text IS NOT NULL")
    # the labels are bounded by TRAINING_TEXTS, so they go to the texts
    rows = stored(rows.join(F.broadcast(marks), id_col).select("text", "toxic"), "labelled-texts")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return ToxicityModel({}, np.array([0.0] * len(PATTERNS) + [-3.0]))
    counts = rows.mapInPandas(_words, "word string, toxic int").groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"))
    bad, seen, rate = F.col("bad"), F.col("all"), toxic / (toxic + clean)
    good = seen - bad
    ratio = 2 * (bad * F.log(bad / (seen * rate)) + F.when(good > 0, good * F.log(good / (seen * (1 - rate)))).otherwise(0))
    weight = F.log((bad + 0.5) / (toxic + 1)) - F.log((good + 0.5) / (clean + 1))
    learned = (counts.where((bad > 0) & (bad > seen * 0.5)).withColumn("ratio", ratio).where(F.col("ratio") >= EVIDENCE)
               .orderBy(F.desc("ratio"), "word").limit(LEXICON).select("word", weight.alias("weight")).collect())
    model = ToxicityModel({r["word"]: float(r["weight"]) for r in learned}, np.zeros(len(PATTERNS) + 1))

    def found(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"found": [model.patterns(t) for t in frame["text"]], "toxic": frame["toxic"]})

    sample = rows.mapInPandas(found, "found array<double>, toxic int").toPandas()
    x = np.column_stack([np.stack(sample["found"]), np.ones(len(sample))])
    y = sample["toxic"].to_numpy(dtype=float)
    order = np.lexsort((*x.T, y))
    x, y, w = x[order], y[order], np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        ridge = np.diag([1.0] * (len(PATTERNS) - 1) + [0.05, 1e-3])
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (y - p) - ridge @ w)
    model.weights = w
    return model


def toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of a text column; a null text scores as an empty one."""
    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.array([model.patterns(t or "") for t in texts]).reshape(-1, len(PATTERNS))
            yield pd.Series(model.score(found))
    return run(text)
